"""Normalizing cleaned lines into vendors, customers, invoices and line items.

First-seen order is (file_name, line_pos).  Line keys come from the line counts
of the files before (``keys_by_group``); the keyed rows are checkpointed once, and
every dimension is then built from them:

* a dimension row is the group's first line (``min_by`` over the line key),
  a partial aggregate, so a vendor that issues a third of all invoices still
  shuffles one partial row per task;
* dimension keys rank the groups by their first line key (``rank_by_number``);
* nulls are values: grouping puts nulls together and joins use ``<=>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import keys_by_group, rank_by_number
from ledgerlens.session import materialize, stored

VENDOR_COLUMNS = ["vendor_id", "name", "address", "gstin"]
CUSTOMER_COLUMNS = ["customer_id", "name", "address", "email", "phone", "website"]
INVOICE_COLUMNS = ["invoice_id", "file_name", "invoice_number", "invoice_date", "due_date",
                   "vendor_id", "customer_id", "subtotal", "discount", "taxes", "total_amount",
                   "bank_name", "bank_address", "bank_city", "bank_state", "bank_zip",
                   "bank_country", "notes", "terms"]
LINE_ITEM_COLUMNS = ["line_item_id", "invoice_id", "description", "quantity", "unit_price",
                     "amount"]
LINE_KEY_COLUMNS = ["file_name", "line_pos", "line_item_id", "invoice_id", "vendor_id",
                    "customer_id"]
KEY_OF = {"vendors": "vendor_id", "customers": "customer_id", "invoices": "invoice_id",
          "line_items": "line_item_id"}

# Header fields an invoice takes from its first line: (warehouse column, flat column).
HEADER_FROM_FLAT = [
    ("file_name", "file_name"), ("invoice_date", "invoice_date"), ("due_date", "due_date"),
    ("subtotal", "totals_subtotal"), ("discount", "totals_discount"), ("taxes", "totals_taxes"),
    ("total_amount", "totals_total_amount"), ("bank_name", "bank_name"),
    ("bank_address", "bank_address"), ("bank_city", "bank_city"), ("bank_state", "bank_state"),
    ("bank_zip", "bank_zip"), ("bank_country", "bank_country"), ("notes", "notes"),
    ("terms", "terms"), ("vendor_name", "vendor_name"), ("buyer_name", "buyer_name"),
    ("buyer_address", "buyer_address"),
]


def key_lines(clean: DataFrame, start: int = 1) -> DataFrame:
    """Cleaned lines with ``line_item_id`` in first-seen order."""
    return keyed_lines(clean, start)[0]


def keyed_lines(clean: DataFrame, start: int = 1) -> tuple[DataFrame, tuple[int, int] | None]:
    """Keyed lines and the range their keys span (None when there are none).  The
    lines are stored first: they are counted, then keyed, and the invoice files are
    read and cleaned once for both."""
    lines = stored(clean.drop("line_item_id"), "lines-to-key")
    keyed, n = keys_by_group(lines, "file_name", "line_pos", "line_item_id", start)
    return materialize(keyed), ((start, start + n - 1) if n else None)


def _first_of_group(keyed: DataFrame, group_cols: list[str], take: list[tuple[str, str]],
                    key_col: str, start: int | Column,
                    bounds: tuple[int, int] | None) -> DataFrame:
    first = F.min_by(F.struct(*[F.col(src).alias(dst) for dst, src in take]), F.col("line_item_id"))
    groups = keyed.groupBy(*group_cols).agg(first.alias("_f"),
                                           F.min("line_item_id").alias("_first"))
    ranked = rank_by_number(groups, "_first", key_col, start, bounds=bounds)
    return ranked.select(key_col, *group_cols, *[F.col(f"_f.{dst}").alias(dst) for dst, _ in take])


def build_vendors(keyed: DataFrame, start: int | Column = 1,
                  bounds: tuple[int, int] | None = None) -> DataFrame:
    """One vendor per distinct vendor_name (null included).  ``bounds`` is
    the range of the line keys, when known."""
    v = _first_of_group(keyed, ["vendor_name"],
                        [("address", "vendor_address"), ("gstin", "vendor_gstin")],
                        "vendor_id", start, bounds)
    return v.withColumnRenamed("vendor_name", "name").select(*VENDOR_COLUMNS)


def build_customers(keyed: DataFrame, start: int | Column = 1,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """One customer per distinct (buyer_name, buyer_address), nulls equal."""
    c = _first_of_group(keyed, ["buyer_name", "buyer_address"],
                        [("email", "buyer_email"), ("phone", "buyer_phone"),
                         ("website", "buyer_website")], "customer_id", start, bounds)
    return (c.withColumnRenamed("buyer_name", "name").withColumnRenamed("buyer_address", "address")
            .select(*CUSTOMER_COLUMNS))


def invoice_heads(keyed: DataFrame, start: int | Column = 1,
                  bounds: tuple[int, int] | None = None, key: str = "invoice_number") -> DataFrame:
    """One header per distinct invoice_number (null included), fields from
    its first line, with the vendor name and buyer of that line.  With ``key``
    file_name every file has its own, whatever its number."""
    taken = [(dst, src) for dst, src in [("invoice_number", "invoice_number"), *HEADER_FROM_FLAT] if dst != key]
    return _first_of_group(keyed, [key], taken, "invoice_id", start, bounds)


def build_invoices(heads: DataFrame, vendors: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoice headers with vendor and customer keys looked up null-safely."""
    v = vendors.select("vendor_id", F.col("name").alias("_vname"))
    c = customers.select("customer_id", F.col("name").alias("_cname"),
                         F.col("address").alias("_caddr"))
    out = (heads.join(v, heads["vendor_name"].eqNullSafe(v["_vname"]), "left")
           .join(c, heads["buyer_name"].eqNullSafe(c["_cname"])
                 & heads["buyer_address"].eqNullSafe(c["_caddr"]), "left"))
    return out.select(*INVOICE_COLUMNS)


def build_line_items(keyed: DataFrame, heads: DataFrame, key: str = "invoice_number") -> DataFrame:
    """Every line with its key and the key of the invoice carrying its number."""
    return _with_invoice_id(keyed, heads, key).select(*LINE_ITEM_COLUMNS)


def _with_invoice_id(keyed: DataFrame, heads: DataFrame, key: str) -> DataFrame:
    """Join each line to the header of its invoice number (nulls match).  The
    flat ``invoice_id`` (the document's own 'id' text) gives way to the key."""
    lines = keyed.drop("invoice_id")
    h = heads.select("invoice_id", F.col(key).alias("_of"))
    return lines.join(h, lines[key].eqNullSafe(h["_of"]), "left").drop("_of")


def line_keys(keyed: DataFrame, heads: DataFrame, vendors: DataFrame,
              customers: DataFrame, key: str = "invoice_number") -> DataFrame:
    """Per line: its own key, its invoice's key and the keys of its own
    vendor name and buyer."""
    v = vendors.select("vendor_id", F.col("name").alias("_vname"))
    c = customers.select("customer_id", F.col("name").alias("_cname"),
                         F.col("address").alias("_caddr"))
    lines = _with_invoice_id(keyed, heads, key)
    out = (lines.join(v, lines["vendor_name"].eqNullSafe(v["_vname"]), "left")
           .join(c, lines["buyer_name"].eqNullSafe(c["_cname"])
                 & lines["buyer_address"].eqNullSafe(c["_caddr"]), "left"))
    return out.select(*LINE_KEY_COLUMNS)


def load_tables(clean: DataFrame, starts: dict[str, int] | None = None,
                store: Callable[[str, DataFrame], DataFrame] | None = None,
                key: str = "invoice_number") -> dict[str, DataFrame]:
    """All four tables plus the per-line keys (``line_keys``) of one load.
    ``starts`` gives each table's first key (1 by default); ``key`` is what
    makes lines one invoice: invoice_number or file_name.

    ``store(name, table)`` writes a table and returns it read back; when
    given, vendors, customers and invoices are stored before the tables that
    refer to them are built, so those read the stored rows instead of
    recomputing them."""
    starts = starts or {}
    keep = store or (lambda name, table: table)
    keyed, bounds = keyed_lines(clean, starts.get("line_items", 1))
    vendors = keep("vendors", build_vendors(keyed, starts.get("vendors", 1), bounds))
    customers = keep("customers", build_customers(keyed, starts.get("customers", 1), bounds))
    heads = invoice_heads(keyed, starts.get("invoices", 1), bounds, key)
    invoices = keep("invoices", build_invoices(heads, vendors, customers))
    numbers = invoices.select("invoice_id", key)
    return {
        "vendors": vendors,
        "customers": customers,
        "invoices": invoices,
        "line_items": keep("line_items", build_line_items(keyed, numbers, key)),
        "line_keys": line_keys(keyed, numbers, vendors, customers, key),
    }


def key_check(table: DataFrame, key: str) -> DataFrame:
    """One row: row count, distinct keys, smallest and largest key."""
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"),
                     F.min(key).alias("min_key"), F.max(key).alias("max_key"))


def orphan_lines(line_items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Line items whose invoice_id is missing from the invoices table."""
    return line_items.join(invoices.select("invoice_id"), "invoice_id", "left_anti")


def load_summary(files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row: readable files, lines, vendors, customers and invoices."""
    parts = [files.agg(F.count(F.lit(1)).alias("files"))]
    counts = {name: tables[name].agg(F.count(F.lit(1))).scalar()
              for name in ("line_items", "vendors", "customers", "invoices")}
    return parts[0].select("files", counts["line_items"].alias("lines"),
                           counts["vendors"].alias("vendors"),
                           counts["customers"].alias("customers"),
                           counts["invoices"].alias("invoices"))
