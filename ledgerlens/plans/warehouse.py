"""Warehouse jobs: delivered invoice files -> flat lines -> cleaned lines ->
vendors, customers, invoices and line items."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.variants import accept_repeated_keys
from ledgerlens.operators import audit as A
from ledgerlens.operators import clean as C
from ledgerlens.operators import flatten as FL
from ledgerlens.operators import warehouse as W
from ledgerlens.operators.ranking import keys_by_group
from ledgerlens.sources import invoices as INV
from ledgerlens.sources.reports import read_csv, write_csv
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.warehouse_store import (batch_writer, finish_batch, last_keys, read_warehouse,
                                                table_writer, write_warehouse_batch)
from ledgerlens.session import case_sensitive, work_path

log = logging.getLogger(__name__)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_docs")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return INV.read_invoice_files(_docs(spark, tables_dir))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.flatten_invoice_files(_files(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_invoice_files(_files(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return INV.with_parsed_body(INV.latest_deliveries(_docs(spark, tables_dir)))


def _log_skipped(parsed: DataFrame) -> None:
    counts = parsed.agg(F.count(F.lit(1)).alias("files"),
                        F.count_if(~F.col("readable")).alias("skipped")).first()
    log.info("invoice files: %s distinct, %s skipped as unreadable", counts["files"],
             counts["skipped"])


def _write_counted(spark: SparkSession, tables_dir: str, build, out_dir: str) -> DataFrame:
    """Parse the latest deliveries once (kept in memory, then disk), log the
    skipped ones, write ``build(readable invoice files)`` and read it back."""
    parsed = _parsed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _log_skipped(parsed)
        build(INV.invoice_fields(parsed.where(F.col("readable")))) \
            .write.mode("overwrite").parquet(out_dir)
    finally:
        parsed.unpersist()
    return spark.read.parquet(out_dir)


def read_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file whose latest delivery is a JSON object; logs how many
    files were skipped."""
    _log_skipped(_parsed(spark, tables_dir))
    return _files(spark, tables_dir).select(*INV.INVOICE_FILE_COLUMNS)


def invoice_read_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files, readable files and skipped files."""
    return INV.read_summary(_docs(spark, tables_dir))


def explode_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.explode_line_items(_files(spark, tables_dir))


def flatten_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.flatten_sections(_files(spark, tables_dir))


def discover_section_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.discover_section_keys(_files(spark, tables_dir))


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.parse_money_fields(_files(spark, tables_dir))


def wide_invoice_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the line table with a column for every section key in use under
    ``out_dir``, and return how many lines have a value in each column.  Two keys may
    differ only in case; read the table in a session from ``case_sensitive`` then."""
    out_dir = out_dir or work_path(spark, "wide-lines")
    strict = case_sensitive(spark)
    accept_repeated_keys(strict)
    parsed = _parsed(strict, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        FL.wide_lines(INV.invoice_fields(parsed.where(F.col("readable")))).write.mode("overwrite").parquet(out_dir)
    finally:
        parsed.unpersist()
    wide = strict.read.parquet(out_dir)
    numbered = wide.toDF(*[f"_{i}" for i in range(len(wide.columns))])
    filled = numbered.agg(*[F.count(c) for c in numbered.columns]).first()
    return spark.createDataFrame(list(zip(wide.columns, filled, strict=True)), "column_name string, filled long")


def flatten_invoice_files(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Read the delivered files (explicit schema, unreadable ones skipped and
    counted), write the flat line table under ``out_dir`` and return it."""
    out_dir = out_dir or work_path(spark, "flat-lines")
    return _write_counted(spark, tables_dir, FL.flatten_invoice_files, out_dir)


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = _flat(spark, tables_dir)
    return C.normalize_whitespace(flat).select("file_name", "line_pos", *C.WHITESPACE_COLUMNS)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = _flat(spark, tables_dir)
    return C.coerce_numeric(flat).select("file_name", "line_pos", *C.NUMERIC_COLUMNS)


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = _flat(spark, tables_dir)
    return C.standardize_dates(flat).select("file_name", "line_pos", *C.DATE_COLUMNS)


def clean_invoice_lines(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The cleaned, typed flat line table, written under ``out_dir`` and
    read back."""
    out_dir = out_dir or work_path(spark, "clean-lines")
    return _write_counted(spark, tables_dir,
                          C.clean_invoice_files,
                          out_dir)


def assign_keys(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Dense keys over the cleaned lines in (file_name, line_pos) order."""
    lines = _clean(spark, tables_dir).select("file_name", "line_pos")
    return keys_by_group(lines, "file_name", "line_pos", "key", start)[0]


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return W.load_tables(_clean(spark, tables_dir))


def build_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.build_vendors(W.key_lines(_clean(spark, tables_dir)))


def build_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.build_customers(W.key_lines(_clean(spark, tables_dir)))


def build_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir)["invoices"]


def build_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = W.key_lines(_clean(spark, tables_dir))
    return W.build_line_items(keyed, W.invoice_heads(keyed))


def check_keys(tables: dict[str, DataFrame], starts: dict[str, int] | None = None) -> dict[str, int | None]:
    """Raise unless every table's keys are unique and dense and every line
    has its invoice.  Returns the largest key of each table."""
    starts = starts or {}
    largest = {}
    for name, key in W.KEY_OF.items():
        row = W.key_check(tables[name], key).first()
        first = starts.get(name, 1)
        if row["rows"] and (row["distinct_keys"] != row["rows"] or row["min_key"] != first
                            or row["max_key"] != first + row["rows"] - 1):
            raise ValueError(f"{name}: keys are not dense and unique: {row.asDict()}")
        largest[name] = row["max_key"]
    orphans = W.orphan_lines(tables["line_items"], tables["invoices"]).limit(1).count()
    if orphans:
        raise ValueError("line items without an invoice")
    return largest


def load_clean(spark: SparkSession, clean: DataFrame, out_dir: str,
               starts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Write a fresh warehouse of ``clean`` under ``out_dir`` (replacing what
    was there), check its keys and return the stored tables and line keys."""
    tables = W.load_tables(clean, starts, store=table_writer(spark, out_dir, "overwrite"))
    check_keys(tables, starts)
    return tables


def load_warehouse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the delivered invoices into a fresh warehouse under ``out_dir``
    (replacing what was there), check the keys, log the counts, and return
    the per-line keys."""
    out_dir = out_dir or work_path(spark, "warehouse")
    # The parsed files feed both the cleaned lines and the file count; keep
    # them so the JSON bodies are parsed once.
    files = INV.read_invoice_files(_docs(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = C.clean_invoice_files(files)
        tables = load_clean(spark, clean, out_dir)
        summary = W.load_summary(files.select("file_name"), tables).first()
    finally:
        files.unpersist()
    log.info("warehouse load: %s", summary.asDict())
    return tables["line_keys"]


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, vendors, customers and invoices of one load."""
    tables = _tables(spark, tables_dir)
    return W.load_summary(_files(spark, tables_dir).select("file_name"), tables)


def duplicate_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers carried by several files, and the file whose header is kept."""
    return A.duplicate_invoice_numbers(_clean(spark, tables_dir))


def warehouse_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Load twice into the same place in overwrite mode, open the tables for
    SQL and report each table's row count and largest key."""
    out_dir = out_dir or work_path(spark, "warehouse")
    for _ in range(2):
        load_clean(spark, _clean(spark, tables_dir), out_dir)
    read_warehouse(spark, out_dir, register=True)
    return spark.sql("""
        SELECT 'vendors' AS table_name, count(*) AS row_count, max(vendor_id) AS max_key
        FROM vendors
        UNION ALL SELECT 'customers', count(*), max(customer_id) FROM customers
        UNION ALL SELECT 'invoices', count(*), max(invoice_id) FROM invoices
        UNION ALL SELECT 'line_items', count(*), max(line_item_id) FROM line_items""")


def append_warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          batch_id: str = "invoice_docs") -> DataFrame:
    """Append the delivered files as a new load to a warehouse that starts as
    the stored wh_* tables, continuing every key sequence; return the new
    lines' keys.  Rerunning the same batch replaces its own rows only."""
    out_dir = out_dir or work_path(spark, "warehouse")
    existing = {"vendors": "wh_vendors", "customers": "wh_customers", "invoices": "wh_invoices",
                "line_items": "wh_lines"}
    base = {name: read_table(spark, tables_dir, table) for name, table in existing.items()}
    write_warehouse_batch(base, out_dir, "existing")
    return append_batch(spark, out_dir, _clean(spark, tables_dir), batch_id)


def append_batch(spark: SparkSession, warehouse_dir: str, clean: DataFrame,
                 batch_id: str) -> DataFrame:
    """Load ``clean`` as batch ``batch_id`` into the batch-partitioned
    warehouse at ``warehouse_dir``; keys continue after the largest key of the
    other batches, whose tables are neither read nor copied.  Returns the new
    lines' keys."""
    offsets = last_keys(spark, warehouse_dir, batch_id)
    starts = {name: off + 1 for name, off in offsets.items()}
    tables = W.load_tables(clean, starts, store=batch_writer(spark, warehouse_dir, batch_id))
    finish_batch(spark, warehouse_dir, batch_id, check_keys(tables, starts))
    log.info("appended batch %s after keys %s", batch_id, offsets)
    return tables["line_keys"]


# DuckDB: a lossless round trip gives back the stored rows.
CSV_ROUND_TRIP_SQL = """
SELECT invoice_id, file_name, invoice_number, invoice_date, due_date, vendor_id, customer_id,
       subtotal, discount, taxes, total_amount, bank_zip, notes
FROM wh_invoices
"""

CSV_ROUND_TRIP_COLUMNS = ["invoice_id", "file_name", "invoice_number", "invoice_date", "due_date",
                          "vendor_id", "customer_id", "subtotal", "discount", "taxes",
                          "total_amount", "bank_zip", "notes"]


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write wh_invoices as CSV with a header and read it back with the
    table's own schema."""
    out_dir = out_dir or work_path(spark, "csv")
    invoices = read_table(spark, tables_dir, "wh_invoices")
    write_csv(invoices, f"{out_dir}/invoices")
    back = read_csv(spark, f"{out_dir}/invoices", invoices.schema)
    return back.select(*CSV_ROUND_TRIP_COLUMNS)


# DuckDB statements for the reading queries.  A file is readable when its
# latest delivery is strict JSON holding one object (DuckDB alone would also
# accept a trailing comma); DuckDB prints numbers as a JSON reader does.
READABLE_INVOICE_FILES_SQL = """
SELECT file_name, try_cast(body AS JSON) AS j
FROM (SELECT file_name, body FROM invoice_docs
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, body DESC) = 1)
WHERE coalesce(try(json_valid(body)), false) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
  AND NOT regexp_matches(body, ',[ \\t\\r\\n]*[]}]')
"""

INVOICE_READ_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT file_name) FROM invoice_docs) AS files,
       count(*) AS readable,
       (SELECT count(DISTINCT file_name) FROM invoice_docs) - count(*) AS skipped
FROM ({READABLE_INVOICE_FILES_SQL})
"""

EXPLODE_LINE_ITEMS_SQL = f"""
WITH lists AS (
  SELECT file_name, j ->> '$.id' AS invoice_id, j ->> '$.invoice_number' AS invoice_number,
         j -> '$.line_items' AS items
  FROM ({READABLE_INVOICE_FILES_SQL}) WHERE json_type(j -> '$.line_items') = 'ARRAY'),
positions AS (
  SELECT *, unnest(range(json_array_length(items)::BIGINT)) AS p FROM lists)
SELECT file_name, p::INTEGER AS line_pos, invoice_id, invoice_number,
       json_extract(items, p::BIGINT) ->> '$.id' AS line_item_id,
       json_extract(items, p::BIGINT) ->> '$.description' AS description,
       json_extract(items, p::BIGINT) ->> '$.quantity' AS quantity,
       json_extract(items, p::BIGINT) ->> '$.unit_price' AS unit_price,
       json_extract(items, p::BIGINT) ->> '$.amount' AS amount
FROM positions
"""

_SECTION_KEYS_SQL = f"""
SELECT file_name, s.section, s.prefix, unnest(json_keys(j -> ('$.' || s.section))) AS key
FROM ({READABLE_INVOICE_FILES_SQL}),
     (VALUES ('vendor', 'vendor_'), ('buyer', 'buyer_'), ('totals', 'totals_'),
             ('bank_info', 'bank_')) s(section, prefix)
WHERE json_type(j -> ('$.' || s.section)) = 'OBJECT'
"""

DISCOVER_SECTION_KEYS_SQL = f"""
SELECT section, key, prefix || key AS column_name, count(*) AS files
FROM ({_SECTION_KEYS_SQL}) GROUP BY section, key, prefix
"""


def _section_member_sql(section: str, key: str) -> str:
    return (f"CASE WHEN json_type(j -> '$.{section}') = 'OBJECT' "
            f"THEN json_extract_string(j -> '$.{section}', ['{key}'])[1] END")


FLATTEN_SECTIONS_SQL = (
    "SELECT file_name, "
    + ", ".join(f"{_section_member_sql(section, key)} AS {name}"
                for name, section, key in FL.SECTION_COLUMNS)
    + f" FROM ({READABLE_INVOICE_FILES_SQL})")

# Unicode white space plus the separators 0x1c-0x1f, as stripped from money text.
WHITE_SPACE_SQL = (r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
           r"\x{205f}\x{3000}]")
_DECIMAL_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSE_MONEY_SQL = f"""
WITH fields AS (
  SELECT file_name, f.field, j -> '$.totals' -> ('$.' || f.field) AS v
  FROM ({READABLE_INVOICE_FILES_SQL}),
       (VALUES ('subtotal'), ('discount'), ('taxes'), ('total_amount')) f(field)
  WHERE json_type(j -> '$.totals') = 'OBJECT'),
typed AS (
  SELECT file_name, field, v, json_type(v) AS t,
         CASE WHEN json_type(v) = 'VARCHAR' THEN
           regexp_replace(regexp_replace(v ->> '$', '[$,]', '', 'g'),
                          '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') END AS stripped
  FROM fields)
SELECT file_name, field,
       CASE WHEN t IS NULL OR t = 'NULL' THEN NULL ELSE v ->> '$' END AS raw,
       CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (v ->> '$')::DOUBLE
            WHEN t = 'OBJECT' THEN
              (SELECT coalesce(sum(CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                        THEN (x ->> '$')::DOUBLE ELSE 0 END), 0)
               FROM (SELECT unnest(json_extract(v, '$.*')) AS x))
            WHEN t = 'VARCHAR' AND regexp_full_match(stripped, '{_DECIMAL_SQL}')
              THEN stripped::DOUBLE END AS value,
       CASE WHEN t = 'VARCHAR' AND NOT regexp_full_match(stripped, '{_DECIMAL_SQL}')
              THEN stripped END AS text
FROM typed
"""


# DuckDB statements for the flat and cleaned line tables, written from the
# rules: money text, white space, numbers, dates, then the whole cleaning.
def _money_text_sql(v: str) -> str:
    """Money text of JSON value ``v``: an object sums its numbers; other
    values lose '$', ',' and outer white space."""
    object_sum = ("(SELECT coalesce(sum(CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                  "THEN (x ->> '$')::DOUBLE ELSE 0 END), 0)::DOUBLE::VARCHAR "
                  f"FROM (SELECT unnest(json_extract({v}, '$.*')) AS x))")
    stripped = (f"regexp_replace(regexp_replace({v} ->> '$', '[$,]', '', 'g'), "
                f"'^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')")
    return (f"CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
            f"WHEN json_type({v}) = 'OBJECT' THEN {object_sum} ELSE {stripped} END")


def _section_value_sql(section: str, key: str) -> str:
    return (f"(CASE WHEN json_type(j -> '$.{section}') = 'OBJECT' "
            f"THEN json_extract(j -> '$.{section}', ['{key}'])[1] END)")


def _flat_column_sql(name: str, value: str) -> str:
    if name in FL.MONEY_TEXT_COLUMNS:
        return f"{_money_text_sql(value)} AS {name}"
    return f"{value} ->> '$' AS {name}"


_ITEM_SQL = "json_extract(items, p::BIGINT)"
_FLAT_SELECT_SQL = ", ".join(
    ["file_name", "p::INTEGER AS line_pos", "j ->> '$.id' AS invoice_id"]
    + [f"j ->> '$.{c}' AS {c}" for c in ("invoice_number", "invoice_date", "due_date")]
    + [_flat_column_sql(name, _section_value_sql(section, key))
       for name, section, key in FL.SECTION_COLUMNS]
    + ["j ->> '$.notes' AS notes", "j ->> '$.terms' AS terms",
       f"{_ITEM_SQL} ->> '$.id' AS line_item_id",
       f"{_ITEM_SQL} ->> '$.description' AS description"]
    + [_flat_column_sql(f, f"({_ITEM_SQL} -> '$.{f}')")
       for f in ("quantity", "unit_price", "amount")])

FLATTEN_INVOICE_FILES_SQL = f"""
WITH lists AS (
  SELECT file_name, j, j -> '$.line_items' AS items
  FROM ({READABLE_INVOICE_FILES_SQL}) WHERE json_type(j -> '$.line_items') = 'ARRAY'),
positions AS (SELECT *, unnest(range(json_array_length(items)::BIGINT)) AS p FROM lists)
SELECT {_FLAT_SELECT_SQL} FROM positions
"""


def _normalize_ws_sql(c: str) -> str:
    return f"trim(regexp_replace({c}, '{WHITE_SPACE_SQL}+', ' ', 'g'), ' ')"


def _coerce_numeric_sql(c: str) -> str:
    kept = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    value = (f"CASE WHEN regexp_full_match({c}, '{_DECIMAL_SQL}') "
             f"THEN abs(try_cast({c} AS DOUBLE)) "
             f"WHEN regexp_full_match({kept}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
             f"THEN try_cast({kept} AS DOUBLE) END")
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


# Month abbreviations in calendar order.
_MONTHS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_DMY_SQL = "([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})"
_YMD_SQL = "([0-9]{4})-([0-9]{2})-([0-9]{2})"


def _standardize_date_sql(c: str) -> str:
    def part(form: str, i: int) -> str:
        return f"regexp_extract({c}, '{form}', {i})"
    month = f"nullif(list_position({_MONTHS_SQL}, lower({part(_DMY_SQL, 2)})), 0)"
    return (f"CASE WHEN regexp_full_match({c}, '{_DMY_SQL}') THEN try(make_date("
            f"{part(_DMY_SQL, 3)}::BIGINT, {month}::BIGINT, {part(_DMY_SQL, 1)}::BIGINT)) "
            f"WHEN regexp_full_match({c}, '{_YMD_SQL}') THEN try(make_date("
            f"{part(_YMD_SQL, 1)}::BIGINT, {part(_YMD_SQL, 2)}::BIGINT, "
            f"{part(_YMD_SQL, 3)}::BIGINT)) END")


def stated_total_sql(document: str) -> str:
    """The cleaned total amount that a JSON document states."""
    value = f"(CASE WHEN json_type({document} -> '$.totals') = 'OBJECT' THEN {document} -> '$.totals' -> '$.total_amount' END)"
    return _coerce_numeric_sql(f"({_money_text_sql(value)})")


def _select_over_flat_sql(columns: list[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM ({FLATTEN_INVOICE_FILES_SQL})"


NORMALIZE_WHITESPACE_SQL = _select_over_flat_sql(
    ["file_name", "line_pos"] + [f"{_normalize_ws_sql(c)} AS {c}" for c in C.WHITESPACE_COLUMNS])
COERCE_NUMERIC_SQL = _select_over_flat_sql(
    ["file_name", "line_pos"] + [f"{_coerce_numeric_sql(c)} AS {c}" for c in C.NUMERIC_COLUMNS])
STANDARDIZE_DATES_SQL = _select_over_flat_sql(
    ["file_name", "line_pos"] + [f"{_standardize_date_sql(c)} AS {c}" for c in C.DATE_COLUMNS])


def _clean_column_sql(c: str) -> str:
    if c in ("file_name", "line_pos"):
        return c
    if c in C.WHITESPACE_COLUMNS:
        return f"nullif({_normalize_ws_sql(c)}, '') AS {c}"
    if c in C.NUMERIC_COLUMNS:
        return f"{_coerce_numeric_sql(c)} AS {c}"
    if c in C.DATE_COLUMNS:
        return f"{_standardize_date_sql(c)} AS {c}"
    return f"nullif({c}, '') AS {c}"


CLEAN_INVOICE_LINES_SQL = _select_over_flat_sql([_clean_column_sql(c) for c in FL.FLAT_COLUMNS])

DUPLICATE_INVOICE_NUMBERS_SQL = f"""
SELECT invoice_number, count(DISTINCT file_name) AS files, count(*) AS lines,
       min(file_name) AS kept_file
FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY invoice_number HAVING count(DISTINCT file_name) >= 2
"""


# DuckDB statements for the warehouse keys and tables.  Cleaned lines numbered in first-seen order (file name by code point, then position).
_ORDERED_LINES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY file_name, line_pos) AS rn FROM ({CLEAN_INVOICE_LINES_SQL})
"""


def _firsts_sql(group_cols: list[str]) -> str:
    """The first row of each group of ``o`` (nulls equal), numbered 1, 2, ...
    in first-seen order."""
    keys = ", ".join(group_cols)
    return (f"SELECT o.*, row_number() OVER (ORDER BY o.rn) AS id "
            f"FROM o JOIN (SELECT {keys}, min(rn) AS first FROM o GROUP BY {keys}) g "
            f"ON o.rn = g.first")


ASSIGN_KEYS_SQL = f"SELECT file_name, line_pos, rn AS key FROM ({_ORDERED_LINES_SQL})"

_TABLES_SQL = f"""
WITH o AS ({_ORDERED_LINES_SQL}),
v AS ({_firsts_sql(["vendor_name"])}),
c AS ({_firsts_sql(["buyer_name", "buyer_address"])}),
i AS ({_firsts_sql(["invoice_number"])})
"""

BUILD_VENDORS_SQL = _TABLES_SQL + """
SELECT id AS vendor_id, vendor_name AS name, vendor_address AS address, vendor_gstin AS gstin
FROM v
"""

BUILD_CUSTOMERS_SQL = _TABLES_SQL + """
SELECT id AS customer_id, buyer_name AS name, buyer_address AS address, buyer_email AS email,
       buyer_phone AS phone, buyer_website AS website
FROM c
"""

BUILD_INVOICES_SQL = _TABLES_SQL + """
SELECT i.id AS invoice_id, i.file_name, i.invoice_number, i.invoice_date, i.due_date,
       v.id AS vendor_id, c.id AS customer_id, i.totals_subtotal AS subtotal,
       i.totals_discount AS discount, i.totals_taxes AS taxes,
       i.totals_total_amount AS total_amount, i.bank_name, i.bank_address, i.bank_city,
       i.bank_state, i.bank_zip, i.bank_country, i.notes, i.terms
FROM i
JOIN v ON i.vendor_name IS NOT DISTINCT FROM v.vendor_name
JOIN c ON i.buyer_name IS NOT DISTINCT FROM c.buyer_name
      AND i.buyer_address IS NOT DISTINCT FROM c.buyer_address
"""

BUILD_LINE_ITEMS_SQL = _TABLES_SQL + """
SELECT o.rn AS line_item_id, i.id AS invoice_id, o.description, o.quantity, o.unit_price, o.amount
FROM o JOIN i ON o.invoice_number IS NOT DISTINCT FROM i.invoice_number
"""

LOAD_WAREHOUSE_SQL = _TABLES_SQL + """
SELECT o.file_name, o.line_pos, o.rn AS line_item_id, i.id AS invoice_id, v.id AS vendor_id,
       c.id AS customer_id
FROM o
JOIN i ON o.invoice_number IS NOT DISTINCT FROM i.invoice_number
JOIN v ON o.vendor_name IS NOT DISTINCT FROM v.vendor_name
JOIN c ON o.buyer_name IS NOT DISTINCT FROM c.buyer_name
      AND o.buyer_address IS NOT DISTINCT FROM c.buyer_address
"""

LOAD_SUMMARY_SQL = _TABLES_SQL + f"""
SELECT (SELECT count(*) FROM ({READABLE_INVOICE_FILES_SQL})) AS files,
       (SELECT count(*) FROM o) AS lines, (SELECT count(*) FROM v) AS vendors,
       (SELECT count(*) FROM c) AS customers, (SELECT count(*) FROM i) AS invoices
"""
