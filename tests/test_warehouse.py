"""Invoice files -> cleaned lines -> warehouse, against a row-by-row Python
statement of the same rules, on the smallest scale and on the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.warehouse import keyed_lines
from ledgerlens.plans import warehouse as W
from tests.reference_invoices import clean_lines, warehouse_keys

CLEAN_COLUMNS = ["file_name", "line_pos", "invoice_id", "invoice_number", "invoice_date",
                 "due_date", "vendor_name", "vendor_address", "vendor_gstin", "buyer_name",
                 "buyer_address", "buyer_email", "buyer_phone", "buyer_website",
                 "totals_subtotal", "totals_discount", "totals_taxes", "totals_total_amount",
                 "bank_name", "bank_address", "bank_city", "bank_state", "bank_zip",
                 "bank_country", "notes", "terms", "line_item_id", "description", "quantity",
                 "unit_price", "amount"]
# Text columns whose values can be JSON numbers, rendered differently by the
# two parsers (5.00 as '5' or '5.0'); compared as numbers when both parse.
NUMERIC_TEXT = {"invoice_id", "invoice_number", "line_item_id", "bank_zip"}


def _same(col, a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)
    if a != b and col in NUMERIC_TEXT and a is not None and b is not None:
        try:
            return float(a) == float(b)
        except ValueError:
            return False
    return a == b


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_clean_invoice_lines_match_reference(spark, tables):
    got = {(r["file_name"], r["line_pos"]): r.asDict()
           for r in W.clean_invoice_lines(spark, tables).collect()}
    want = {(r["file_name"], r["line_pos"]): r for r in clean_lines(tables)}
    assert set(got) == set(want)
    for key, row in want.items():
        for col in CLEAN_COLUMNS:
            assert _same(col, got[key][col], row[col]), (key, col, got[key][col], row[col])


def test_warehouse_keys_match_reference(spark, tables):
    rows = clean_lines(tables)
    want, sizes = warehouse_keys(rows)
    got = {(r["file_name"], r["line_pos"]): (r["line_item_id"], r["invoice_id"], r["vendor_id"],
                                             r["customer_id"])
           for r in W.load_warehouse(spark, tables).collect()}
    assert got == want
    summary = W.load_summary(spark, tables).first()
    assert (summary["lines"], summary["vendors"], summary["customers"], summary["invoices"]) == (
        sizes["line_items"], sizes["vendors"], sizes["customers"], sizes["invoices"])


def test_dimension_tables_take_first_rows(spark, small):
    rows = sorted(clean_lines(small), key=lambda r: (r["file_name"], r["line_pos"]))
    first_vendor = {}
    for r in rows:
        first_vendor.setdefault(r["vendor_name"], (r["vendor_address"], r["vendor_gstin"]))
    vendors = {r["name"]: (r["address"], r["gstin"]) for r in W.build_vendors(spark, small).collect()}
    assert vendors == first_vendor
    invoices = W.build_invoices(spark, small).collect()
    ids = sorted(r["invoice_id"] for r in invoices)
    assert ids == list(range(1, len(ids) + 1))
    first_file = {}
    for r in rows:
        first_file.setdefault(r["invoice_number"], r["file_name"])
    assert {r["invoice_number"]: r["file_name"] for r in invoices} == first_file
    lines = W.build_line_items(spark, small).collect()
    assert len(lines) == len(rows) and all(r["invoice_id"] is not None for r in lines)


def test_duplicate_numbers_and_round_trips(spark, small, scratch_dir):
    rows = clean_lines(small)
    groups = {}
    for r in rows:
        groups.setdefault(r["invoice_number"], set()).add(r["file_name"])
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["invoice_number"]: (r["files"], r["kept_file"])
           for r in W.duplicate_invoice_numbers(spark, small).collect()}
    assert got == want
    trip = {r["table_name"]: (r["row_count"], r["max_key"])
            for r in W.warehouse_round_trip(spark, small, scratch_dir + "/wh").collect()}
    _, sizes = warehouse_keys(rows)
    assert trip == {name: (n, n) for name, n in sizes.items()}


def test_append_continues_key_sequences(spark, small, scratch_dir):
    keys = W.append_warehouse_load(spark, small, scratch_dir + "/wh").collect()
    rows = clean_lines(small)
    want, _ = warehouse_keys(rows)
    import duckdb
    con = duckdb.connect()
    offs = {t: con.sql(f"SELECT coalesce(max({k}), 0) FROM read_parquet('{small}/{t}.parquet')")
            .fetchall()[0][0]
            for t, k in [("wh_lines", "line_item_id"), ("wh_invoices", "invoice_id"),
                         ("wh_vendors", "vendor_id"), ("wh_customers", "customer_id")]}
    got = {(r["file_name"], r["line_pos"]): (r["line_item_id"], r["invoice_id"], r["vendor_id"],
                                             r["customer_id"]) for r in keys}
    shifted = {k: (a + offs["wh_lines"], b + offs["wh_invoices"], c + offs["wh_vendors"],
                   d + offs["wh_customers"]) for k, (a, b, c, d) in want.items()}
    assert got == shifted
    # running the same batch again leaves it in the tables once
    W.append_batch(spark, scratch_dir + "/wh", W.clean_invoice_lines(spark, small), "invoice_docs")
    stored = spark.read.parquet(scratch_dir + "/wh/line_items")
    assert stored.count() == con.sql(
        f"SELECT count(*) FROM read_parquet('{small}/wh_lines.parquet')").fetchall()[0][0] + len(rows)


def test_appends_go_on_from_the_list_of_loads_and_hide_unfinished_ones(spark, small, scratch_dir):
    from ledgerlens.sources import warehouse_store as store

    # Tables of one row, whose made-up keys give them away.
    def tables(key):
        stored = {name: spark.read.parquet(f"{small}/wh_{name.replace('line_items', 'lines')}.parquet")
                  for name in store.KEY_OF}
        return {name: t.limit(1).withColumn(store.KEY_OF[name], F.lit(key).cast("long")) for name, t in stored.items()}

    where = scratch_dir + "/loads"
    store.write_warehouse_batch(tables(70), where, "007")
    store.write_warehouse_batch(tables(50), where, "7")
    assert store.last_keys(spark, where, "7") == dict.fromkeys(store.KEY_OF, 70)
    assert store.last_keys(spark, where, "007") == dict.fromkeys(store.KEY_OF, 50)
    # A load that stopped after its first table: nobody sees it, and its keys are given out again.
    store.batch_writer(spark, where, "stopped")("vendors", tables(90)["vendors"])
    assert store.last_keys(spark, where, "next")["vendors"] == 70
    seen = store.read_warehouse(spark, where, register=False)["vendors"]
    assert {(r.vendor_id, r.load_batch) for r in seen.collect()} == {(70, "007"), (50, "7")}
    clean = W.clean_invoice_lines(spark, small)
    first = W.append_batch(spark, where, clean, "stopped").agg(F.min("vendor_id"), F.min("line_item_id")).first()
    assert tuple(first) == (71, 71)
    seen = store.read_warehouse(spark, where, register=False)["vendors"]
    assert {r.load_batch for r in seen.collect()} == {"007", "7", "stopped"}


def test_batches_stored_without_a_list_of_loads_are_listed_first(spark, scratch_dir):
    from ledgerlens.sources import warehouse_store as store

    where = scratch_dir + "/unlisted"
    assert store.last_keys(spark, where, "a") == dict.fromkeys(store.KEY_OF, 0)
    for batch, key in (("a", 5), ("b", 9)):
        vendors = spark.range(1).select(*[F.lit(key if c == "vendor_id" else None).cast("long").alias(c)
                                          for c in store.WAREHOUSE_COLUMNS["vendors"]])
        store.batch_writer(spark, where, batch)("vendors", vendors)
    assert store.last_keys(spark, where, "b") == dict.fromkeys(store.KEY_OF, 0) | {"vendors": 5}
    assert store.last_keys(spark, where, "c")["vendors"] == 9


def test_csv_round_trip_keeps_values(spark, small, scratch_dir):
    back = W.csv_round_trip(spark, small, scratch_dir + "/csv")
    source = spark.read.parquet(f"{small}/wh_invoices.parquet").select(*back.columns)
    norm = [c if t != "string" else f"nullif({c}, '') AS {c}" for c, t in back.dtypes]
    assert back.selectExpr(*norm).exceptAll(source.selectExpr(*norm)).count() == 0
    assert source.selectExpr(*norm).exceptAll(back.selectExpr(*norm)).count() == 0


def test_values_read_as_text_the_way_a_json_reader_prints_them(spark):
    from datetime import datetime

    from ledgerlens.sources.invoices import read_invoice_files

    # Made-up deliveries: a whole number written with a fraction, trimmed
    # decimals, an exponent, a nested object with unsorted keys, a list, a
    # later re-delivery and a body with a trailing comma.
    body = ('{"id": 7, "notes": {"b": 1, "a": [2.50, "x"]}, '
            '"totals": {"subtotal": 17.0, "discount": 1.50, "taxes": {"z": 1.0, "y": 2}, '
            '"total_amount": 1e2, "currency": null}, '
            '"line_items": [{"quantity": 3.00, "amount": 40}, "oops"]}')
    docs = spark.createDataFrame(
        [("a.json", datetime(2024, 1, 1), '{"id": 1}'), ("a.json", datetime(2024, 1, 2), body),
         ("b.json", datetime(2024, 1, 1), '{"id": 2,}')],
        "file_name string, received_at timestamp, body string")
    rows = read_invoice_files(docs).collect()
    assert [r.file_name for r in rows] == ["a.json"]
    r = rows[0]
    assert r.id == "7"
    assert r.notes == '{"b":1,"a":[2.5,"x"]}'
    assert r.totals == {"subtotal": "17.0", "discount": "1.5", "taxes": '{"z":1.0,"y":2}',
                        "total_amount": "100.0", "currency": None}
    assert r.line_items[0].quantity == "3.0" and r.line_items[0].amount == "40"
    assert set(r.line_items[1]) == {None}  # an item that is no object has no fields


def test_lines_are_cleaned_once_to_be_counted_and_keyed(spark):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def clean(pos):
        cleaned.add(1)
        return pos

    lines = spark.range(6).select(F.concat(F.lit("f"), F.col("id") % 2).alias("file_name"), F.col("id").alias("line_pos"))
    keyed, bounds = keyed_lines(lines.where(clean.asNondeterministic()(F.col("line_pos").cast("int")) >= 0))
    assert bounds == (1, 6) and keyed.count() == 6 and cleaned.value == 6
