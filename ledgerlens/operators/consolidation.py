"""Merging the copies that repeated loads leave in a warehouse.

Rows are merged by what they say, nulls equal to nulls, and the smallest key of
equal rows stands for all of them.  Groups are reduced by partial aggregates and
joined back, and a group of equal lines is ranked a stretch of keys at a time,
so no task gathers a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import range_buckets
from ledgerlens.session import materialize

LINE_CONTENT = ["description", "quantity", "unit_price", "amount"]


def kept_keys(table: DataFrame, key: str, same: list[str]) -> DataFrame:
    """``key`` and ``kept``, the smallest key among the rows equal in ``same``."""
    rows = table.select(key, F.struct(*same).alias("same"))
    kept = rows.groupBy("same").agg(F.min(key).alias("kept"))
    return rows.join(kept, "same").groupBy(key).agg(F.min("kept").alias("kept"))


def kept_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that stand for their copies."""
    return table.join(keys.where(F.col(key) == F.col("kept")), key, "left_semi")


def redirect(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``table`` with each ``key`` replaced by the one kept; unknown keys stay."""
    return (table.join(keys, key, "left").withColumn(key, F.coalesce("kept", key)).drop("kept"))


def without_copied_lines(lines: DataFrame) -> DataFrame:
    """Of equal lines under one ``kept`` invoice, as many as the merged invoice
    (``invoice_id``) with most of them has, those of the smallest line_item_id."""
    low, high = lines.agg(F.min("line_item_id"), F.max("line_item_id")).first()
    rows = range_buckets(lines.withColumn("same", F.struct("kept", *LINE_CONTENT)), "line_item_id",
                         low or 0, high or 0, "stretch")
    most = (rows.groupBy("same", "invoice_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("same").agg(F.max("n").alias("most")))
    earlier = Window.partitionBy("same").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    room = (rows.groupBy("same", "stretch").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(most, "same").select("same", "stretch", (F.col("most") - F.col("before")).alias("room")))
    place = F.row_number().over(Window.partitionBy("same", "stretch").orderBy("line_item_id"))
    return (rows.withColumn("place", place).join(room, ["same", "stretch"])
            .where(F.col("place") <= F.col("room")).drop("same", "stretch", "place", "room"))


def consolidate(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four warehouse tables without copies, keys pointing to what is kept.

    Vendors merge by name, customers by name and address, invoices by file and
    number.  A repeated copy of an invoice adds no lines, while equal lines
    within one invoice all stay, as do lines without a header."""
    vendors = kept_keys(tables["vendors"], "vendor_id", ["name"])
    customers = kept_keys(tables["customers"], "customer_id", ["name", "address"])
    invoices = materialize(kept_keys(tables["invoices"], "invoice_id", ["file_name", "invoice_number"]))
    headers = kept_rows(tables["invoices"], invoices, "invoice_id")
    placed = materialize(tables["line_items"].join(invoices, "invoice_id", "left"))
    lines = without_copied_lines(placed.where("kept IS NOT NULL")).unionByName(placed.where("kept IS NULL"))
    return {
        "vendors": kept_rows(tables["vendors"], vendors, "vendor_id"),
        "customers": kept_rows(tables["customers"], customers, "customer_id"),
        "invoices": redirect(redirect(headers, vendors, "vendor_id"), customers, "customer_id"),
        "line_items": lines.withColumn("invoice_id", F.coalesce("kept", "invoice_id")).drop("kept"),
    }
