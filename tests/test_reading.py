"""Reading delivered invoices: kinds of JSON values, repeated keys, and every section key."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from ledgerlens.operators.clean import clean_invoice_files, clean_invoice_lines
from ledgerlens.operators.flatten import flatten_invoice_files, parse_money_fields
from ledgerlens.plans import warehouse
from ledgerlens.sources.invoices import read_invoice_files
from ledgerlens.streaming.ingest import run_ingest

DOCS = "file_name string, received_at timestamp, body string"


def delivered(spark, *bodies: dict | str):
    """Made-up deliveries 0.json, 1.json and so on."""
    rows = [(f"{i}.json", datetime(2024, 1, 1), b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DOCS)


def test_a_string_that_looks_like_an_object_stays_text(spark):
    looks, is_one = '{"a": 1}', {"a": 1, "b": 0.5, "c": "2"}
    docs = delivered(spark, {"totals": {"taxes": looks, "subtotal": is_one}, "line_items": [
        {"amount": looks, "quantity": is_one}, {"amount": is_one, "quantity": "$1,0"}]})
    files = read_invoice_files(docs)
    money = {r["field"]: (r["value"], r["text"]) for r in parse_money_fields(files).collect()}
    assert money == {"taxes": (None, looks), "subtotal": (1.5, None), "discount": (None, None), "total_amount": (None, None)}
    lines = flatten_invoice_files(files).orderBy("line_pos").collect()
    assert [(r.totals_taxes, r.totals_subtotal, r.amount, r.quantity) for r in lines] == [
        (looks, "1.5", looks, "1.5"), (looks, "1.5", "1.5", "10")]


def test_line_items_are_read_once_and_shared_fields_cleaned_as_on_each_line(spark, capsys):
    docs = delivered(spark, {"vendor": {"name": " a \n b "}, "invoice_date": "05-Oct-1999", "notes": "", "totals": {"taxes": "$1,0%"},
                             "line_items": [{"amount": "-2"}, "no object", {"description": " x  y "}]},
                     {"line_items": []}, {"notes": "no items"}, "not JSON")
    files = read_invoice_files(docs)
    lines = clean_invoice_files(files)
    lines.explain()
    filters = [step for step in capsys.readouterr().out.splitlines() if "Filter" in step]
    assert filters and not any("transform" in step for step in filters)
    rows = lines.orderBy("line_pos").collect()
    assert rows == clean_invoice_lines(flatten_invoice_files(files)).orderBy("line_pos").collect()
    assert [(r.vendor_name, str(r.invoice_date), r.notes, r.totals_taxes, r.amount, r.description) for r in rows] == [
        ("a b", "1999-10-05", None, 10.0, 2.0, None), ("a b", "1999-10-05", None, 10.0, None, None),
        ("a b", "1999-10-05", None, 10.0, None, "x y")]


def test_a_stream_in_a_fresh_session_reads_repeated_keys(spark, scratch_dir):
    fresh = spark.newSession()
    body = '{"invoice_number": "1", "invoice_number": "2", "line_items": [{"amount": 3, "amount": 4}]}'
    delivered(fresh, body).write.parquet(f"{scratch_dir}/landing")
    lines = run_ingest(fresh, f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").collect()
    assert [(r.invoice_number, r.amount) for r in lines] == [("2", 4.0)]


def test_every_section_key_is_a_column(spark, scratch_dir):
    item = {"description": "", "quantity": 2}
    docs = delivered(
        spark, {"id": 7, "vendor": {"name": "A", "Name": "B", "tax no. `1`": ""}, "bank_info": {"bank_name": "C", "name": "D"},
                "line_items": [item, item]},
        {"vendor": {"fax": None}, "buyer": None, "line_items": [item]},
        {"vendor": {"unused": "no lines"}, "line_items": []}, "no json")
    docs.write.parquet(f"{scratch_dir}/invoice_docs.parquet")
    found = {r.column_name: r.filled for r in warehouse.wide_invoice_lines(spark, scratch_dir, f"{scratch_dir}/wide").collect()}
    assert found == {
        "file_name": 3, "line_pos": 3, "invoice_id": 2, "invoice_number": 0, "invoice_date": 0, "due_date": 0, "notes": 0,
        "terms": 0, "line_item_id": 0, "description": 3, "quantity": 3, "unit_price": 0, "amount": 0, "vendor_name": 2,
        "vendor_Name": 2, "vendor_tax no. `1`": 2, "bank_bank_name": 2, "bank_name": 2, "vendor_fax": 0}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_wide_lines_agree_with_the_flat_ones(spark, folder, request, scratch_dir):
    tables = request.getfixturevalue(folder)
    found = {r.column_name: r.filled for r in warehouse.wide_invoice_lines(spark, tables, f"{scratch_dir}/wide").collect()}
    flat = warehouse.flatten_invoice_files(spark, tables, f"{scratch_dir}/flat")
    for column in set(flat.columns) & set(found):
        assert found[column] == flat.where(flat[column].isNotNull()).count(), column
    assert found["file_name"] == found["line_pos"] == flat.count()
    wide = spark.read.parquet(f"{scratch_dir}/wide")
    same = ["file_name", "line_pos", "quantity", "amount", "description", "vendor_name", "bank_city"]
    assert wide.select(same).exceptAll(flat.select(same)).count() == 0
