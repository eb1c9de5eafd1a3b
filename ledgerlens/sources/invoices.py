"""Reading delivered invoice files (table of file_name, received_at, body).

A file can be delivered several times; the latest delivery wins (latest
received_at, ties broken by the greater body).  Bodies are parsed once into
Spark's VARIANT type with ``try_parse_json``; fields are then read from the
variant with ``try_variant_get``, so a malformed or oddly typed value turns
into null instead of failing the job, and nothing leaves the JVM.  Values are
kept as text the way a JSON reader prints them (see ``variant_text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.variants import is_object, parse_json

ITEM_FIELDS = ["id", "description", "quantity", "unit_price", "amount"]
ITEM_TYPE = "struct<" + ",".join(f"{f}:string" for f in ITEM_FIELDS) + ">"
HEADER_FIELDS = ["id", "invoice_number", "invoice_date", "due_date", "notes", "terms"]
SECTIONS = ["vendor", "buyer", "totals", "bank_info"]
SECTION_VARIANT_TYPE = "map<string,variant>"
OBJECT_START = r"^[ \t\r\n]*\{"
# Integral decimals of at most 18 digits: Spark reads a whole-number token as
# BIGINT, so such a DECIMAL was written with a fraction ('17.0', '3.00').
WRITTEN_WITH_FRACTION = r"^DECIMAL\(([1-9]|1[0-8]),0\)$"

INVOICE_FILE_COLUMNS = ["file_name", "id", "invoice_number", "invoice_date", "due_date",
                        "vendor", "buyer", "totals", "bank_info", "line_items", "notes", "terms"]
MONEY_ITEM_FIELDS = ["quantity", "unit_price", "amount"]


def latest_deliveries(docs: DataFrame) -> DataFrame:
    """One row per file_name: the body of its latest delivery.

    A partial aggregate (max_by) combines repeated deliveries map-side, so a
    file re-sent many times costs one row per task in the shuffle."""
    latest = F.max_by(F.struct("received_at", "body"), F.struct("received_at", "body"))
    return (docs.groupBy("file_name").agg(latest.alias("_d"))
            .select("file_name", F.col("_d.received_at").alias("received_at"),
                    F.col("_d.body").alias("body")))


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON value and that value is an object."""
    return F.coalesce(body.rlike(OBJECT_START) & parse_json(body).isNotNull(),
                      F.lit(False))


def with_parsed_body(latest: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed body ``doc`` (VARIANT, null when not
    a JSON object)."""
    body = F.col("body")
    # Exploded from a list of one: Spark would parse a plain column once more for
    # every filter on it.
    doc = F.explode(F.array(F.when(body.rlike(OBJECT_START), parse_json(body))))
    return latest.select("*", doc.alias("doc")).withColumn("readable", F.col("doc").isNotNull())


def variant_text(v: Column, body: Column | None = None, path: Column | None = None) -> Column:
    """Text of one JSON value: strings verbatim, numbers as a JSON reader
    prints them (17 -> '17', 17.0 -> '17.0', 1.50 -> '1.5', 1e2 -> '100.0'),
    objects and lists as compact JSON text, JSON null as null.

    Spark trims a decimal's trailing zeros when it parses, so a value written
    with a fraction that turned out whole gets its '.0' back here.  A VARIANT
    object keeps its keys sorted; given the body and the value's JSON path,
    objects and lists are instead copied from the body, keys in written
    order (only these nested values are read twice).  Where a key holds a
    character that no path can (an apostrophe), the keys inside stay sorted."""
    text = F.try_variant_get(v, "$", "string")
    kind = F.schema_of_variant(v)
    as_it_is = ~kind.rlike(f"{WRITTEN_WITH_FRACTION}|^(OBJECT|ARRAY)")  # most values: ask for their kind once
    out = F.when(as_it_is, text).when(kind.rlike(WRITTEN_WITH_FRACTION), F.concat(text, F.lit(".0")))
    if body is not None:
        out = out.when(kind.rlike("^(OBJECT|ARRAY)"),
                       F.coalesce(F.call_function("get_json_object", body, path), text))
    return out.otherwise(text)


def _key_path(*parts: Column | str) -> Column:
    """A JSON path from literal pieces and key columns ($['a']['b'])."""
    pieces = [F.lit("$")]
    for p in parts:
        pieces += [F.lit("['"), F.lit(p) if isinstance(p, str) else p, F.lit("']")]
    return F.concat(*pieces)


def _section_text(body: Column, section: str):
    def text(key: Column, value: Column) -> Column:
        return variant_text(value, body, _key_path(section, key))
    return text


def _item_text(body: Column):
    def text(item: Column, pos: Column) -> Column:
        at = F.concat(F.lit("$['line_items']["), pos.cast("string"), F.lit("]"))
        fields = F.struct(*[variant_text(F.try_variant_get(item, f"$.{f}", "variant"), body,
                                         F.concat(at, F.lit(f"['{f}']"))).alias(f)
                            for f in ITEM_FIELDS])
        return F.when(item.isNotNull(), fields).otherwise(F.lit(None).cast(ITEM_TYPE))
    return text


def _money_objects(totals: Column, items: Column) -> Column:
    """Where the body has a JSON object as a money value: 'taxes' for a key of the
    totals, '0.amount' for a field of a line item.  As text an object looks like a
    string of the same characters, and only the object is a sum."""
    def of_item(item: Column, pos: Column) -> Column:
        return F.array_compact(F.array(*[
            F.when(is_object(F.try_variant_get(item, f"$.{f}", "variant")),
                   F.concat(pos.cast("string"), F.lit(f".{f}"))) for f in MONEY_ITEM_FIELDS]))
    none = F.array().cast("array<string>")
    return F.concat(F.coalesce(F.map_keys(F.map_filter(totals, lambda _, v: is_object(v))), none),
                    F.coalesce(F.flatten(F.transform(items, of_item)), none))


def invoice_fields(parsed: DataFrame) -> DataFrame:
    """Typed invoice columns from the parsed body: header scalars as text,
    sections as maps of text, line items as structs of text; and ``money_objects``,
    the money values that are JSON objects."""
    doc, body = F.col("doc"), F.col("body")
    cols = [F.col("file_name")]
    cols += [variant_text(F.try_variant_get(doc, f"$.{f}", "variant"), body,
                          _key_path(f)).alias(f)
             for f in HEADER_FIELDS]
    cols += [F.transform_values(F.try_variant_get(doc, f"$.{s}", SECTION_VARIANT_TYPE),
                                _section_text(body, s)).alias(s)
             for s in SECTIONS]
    items = F.try_variant_get(doc, "$.line_items", "array<variant>")
    totals = F.try_variant_get(doc, "$.totals", SECTION_VARIANT_TYPE)
    cols += [F.transform(items, _item_text(body)).alias("line_items"),
             _money_objects(totals, items).alias("money_objects")]
    return parsed.select(*cols).select(*INVOICE_FILE_COLUMNS, "money_objects")


def read_invoice_files(docs: DataFrame) -> DataFrame:
    """One row per file whose latest delivery is a JSON object."""
    parsed = with_parsed_body(latest_deliveries(docs)).where(F.col("readable"))
    return invoice_fields(parsed)


def read_summary(docs: DataFrame) -> DataFrame:
    """One row: distinct files, readable files and skipped files."""
    parsed = with_parsed_body(latest_deliveries(docs))
    return parsed.agg(F.count(F.lit(1)).alias("files"),
                      F.count_if("readable").alias("readable"),
                      F.count_if(~F.col("readable")).alias("skipped"))
