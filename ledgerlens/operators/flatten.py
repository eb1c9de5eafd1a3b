"""Flattening invoices to one row per line item (no shuffle: every step is a
projection or a generator over one file's row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_text, parse_money

# Flat column, source section, key in that section.
SECTION_COLUMNS = [
    ("vendor_name", "vendor", "name"),
    ("vendor_address", "vendor", "address"),
    ("vendor_gstin", "vendor", "gstin"),
    ("buyer_name", "buyer", "name"),
    ("buyer_address", "buyer", "address"),
    ("buyer_email", "buyer", "email"),
    ("buyer_phone", "buyer", "phone"),
    ("buyer_website", "buyer", "website"),
    ("totals_subtotal", "totals", "subtotal"),
    ("totals_discount", "totals", "discount"),
    ("totals_taxes", "totals", "taxes"),
    ("totals_total_amount", "totals", "total_amount"),
    ("bank_name", "bank_info", "name"),
    ("bank_address", "bank_info", "address"),
    ("bank_city", "bank_info", "city"),
    ("bank_state", "bank_info", "state"),
    ("bank_zip", "bank_info", "zip"),
    ("bank_country", "bank_info", "country"),
]
SECTION_PREFIXES = [("vendor", "vendor_"), ("buyer", "buyer_"), ("totals", "totals_"),
                    ("bank_info", "bank_")]
SECTION_NAMES = [section for section, _ in SECTION_PREFIXES]
MONEY_TEXT_COLUMNS = ["totals_subtotal", "totals_discount", "totals_taxes", "totals_total_amount",
                      "quantity", "unit_price", "amount"]
TOTAL_FIELDS = ["subtotal", "discount", "taxes", "total_amount"]

FLAT_COLUMNS = (["file_name", "line_pos", "invoice_id", "invoice_number", "invoice_date",
                 "due_date"] + [c for c, _, _ in SECTION_COLUMNS]
                + ["notes", "terms", "line_item_id", "description", "quantity", "unit_price",
                   "amount"])
ITEM_COLUMNS = ["file_name", "line_pos", "invoice_id", "invoice_number", "line_item_id",
                "description", "quantity", "unit_price", "amount"]


def section_columns(invoices: DataFrame) -> list:
    return [F.try_element_at(F.col(section), F.lit(key)).alias(name)
            for name, section, key in SECTION_COLUMNS]


def flatten_sections(invoices: DataFrame) -> DataFrame:
    """One row per invoice file with the known section keys as columns."""
    return invoices.select("file_name", *section_columns(invoices))


def explode_line_items(invoices: DataFrame) -> DataFrame:
    """One row per line item with its 0-based position; invoices without a
    non-empty list give no row."""
    exploded = invoices.select(
        "file_name", F.col("id").alias("invoice_id"), "invoice_number",
        F.posexplode("line_items").alias("line_pos", "item"))
    return exploded.select(
        "file_name", F.col("line_pos").cast("int"), "invoice_id", "invoice_number",
        F.col("item.id").alias("line_item_id"), F.col("item.description").alias("description"),
        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"),
        F.col("item.amount").alias("amount"))


def _is_object(column: str) -> Column:
    """Was the money value of a line's column a JSON object?"""
    place = (F.lit(column.removeprefix("totals_")) if column.startswith("totals_")
             else F.concat(F.col("line_pos").cast("string"), F.lit(f".{column}")))
    return F.array_contains("money_objects", place)


def flatten_headers(invoices: DataFrame) -> DataFrame:
    """One row per invoice file: header and section fields as columns, amounts as
    cleaned text (see ``money_text``), beside its unread line items."""
    headers = invoices.select(
        "file_name", F.col("id").alias("invoice_id"), "invoice_number", "invoice_date",
        "due_date", *section_columns(invoices), "notes", "terms", "money_objects", "line_items")
    return headers.withColumns({c: money_text(c, _is_object(c)) for c in MONEY_TEXT_COLUMNS
                                if c.startswith("totals_")})


def flatten_lines(headers: DataFrame) -> DataFrame:
    """One row per line item of ``flatten_headers``, with the header fields repeated.

    The items are exploded with their outer rows, which are dropped again: for a plain
    explode Spark first reads all items once more, to skip files that have none."""
    fields = [c for c in headers.columns if c != "line_items"]
    exploded = headers.select(*fields, F.posexplode_outer("line_items").alias("line_pos", "item"))
    flat = exploded.where(F.col("line_pos").isNotNull()).select(
        *fields, F.col("line_pos").cast("int").alias("line_pos"),
        F.col("item.id").alias("line_item_id"), F.col("item.description").alias("description"),
        F.col("item.quantity").alias("quantity"), F.col("item.unit_price").alias("unit_price"),
        F.col("item.amount").alias("amount"))
    flat = flat.withColumns({c: money_text(c, _is_object(c)) for c in MONEY_TEXT_COLUMNS
                             if not c.startswith("totals_")})
    return flat.select(*FLAT_COLUMNS)


def flatten_invoice_files(invoices: DataFrame) -> DataFrame:
    """One row per line item with header and section fields repeated; money
    and quantities as cleaned text (see ``money_text``)."""
    return flatten_lines(flatten_headers(invoices))


def discover_section_keys(invoices: DataFrame) -> DataFrame:
    """Every (section, key) seen, the flat column it would become and the
    number of files carrying it."""
    parts = [invoices.select(F.lit(section).alias("section"), F.lit(prefix).alias("_prefix"),
                             F.explode(F.map_keys(section)).alias("key"))
             for section, prefix in SECTION_PREFIXES]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return (keys.groupBy("section", "key", "_prefix").agg(F.count(F.lit(1)).alias("files"))
            .select("section", "key", F.concat("_prefix", "key").alias("column_name"), "files"))


def wide_lines(invoices: DataFrame) -> DataFrame:
    """One row per line item with a column for every section key that occurs in a file
    with lines, named as in ``discover_section_keys``, beside the header and item columns.

    The keys are found in a pass of their own.  Names that differ only in case are
    columns of their own, so the session must be case-sensitive."""
    with_lines = invoices.where(F.size("line_items") > 0)
    keys = discover_section_keys(with_lines).select("column_name", "section", "key").collect()
    header = ["invoice_id", "invoice_number", "invoice_date", "due_date", "notes", "terms"]
    item = ["description", "quantity", "unit_price", "amount"]
    found = sorted((k["column_name"], k["section"], k["key"]) for k in keys)
    exploded = with_lines.withColumnRenamed("id", "invoice_id").select(
        "file_name", *header, *SECTION_NAMES, "money_objects", F.posexplode("line_items").alias("line_pos", "item"))
    lines = exploded.withColumns({c: F.col("item")[c] for c in item} | {"line_item_id": F.col("item.id")})
    return lines.select(
        "file_name", F.col("line_pos").cast("int").alias("line_pos"), *header, "line_item_id", "description",
        *[money_text(c, _is_object(c)).alias(c) for c in item[1:]],
        *[F.try_element_at(F.col(section), F.lit(key)).alias(name) for name, section, key in found])


def parse_money_fields(invoices: DataFrame) -> DataFrame:
    """One row per file (with totals) and total field: raw value, parsed
    number and the leftover text when it is not a number."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"),
                                F.try_element_at(F.col("totals"), F.lit(f)).alias("raw"))
                       for f in TOTAL_FIELDS])
    rows = invoices.where(F.col("totals").isNotNull()).select("file_name", "money_objects", F.inline(fields))
    parsed = rows.withColumn("_p", parse_money("raw", F.array_contains("money_objects", F.col("field"))))
    return parsed.select("file_name", "field", "raw", F.col("_p.value").alias("value"),
                         F.col("_p.text").alias("text"))
