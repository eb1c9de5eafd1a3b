"""Jobs that follow single documents, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerlens.operators.clean import clean_invoice_lines
from ledgerlens.operators.deliveries import redelivery_changes
from ledgerlens.operators.flatten import flatten_invoice_files
from ledgerlens.operators.warehouse import load_tables
from ledgerlens.plans import learning
from ledgerlens.sources.invoices import read_invoice_files


def _bodies(spark, rows):
    at = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(name, at + dt.timedelta(days=day), body) for name, day, body in rows],
                                 "file_name string, received_at timestamp, body string")


def test_redeliveries_match_lines_whatever_their_place(spark):
    pen, ink = {"description": "pen", "amount": "2"}, {"description": "ink", "amount": "5"}

    def body(total, *items):
        return json.dumps({"totals": {"total_amount": total}, "line_items": list(items)})

    docs = _bodies(spark, [
        ("1.json", 0, body("$4.00", pen, pen)), ("1.json", 1, body("$4.00", pen, pen)),
        ("1.json", 2, "cut off {"), ("1.json", 3, body(7, ink, pen)), ("1.json", 4, body("9")),
        ("2.json", 0, body(1, pen)), ("3.json", 2, body(1, pen))])
    found = [(r["received_at"].day, r["previous_total"], r["total"], r["previous_lines"], r["lines"], r["kept_lines"])
             for r in redelivery_changes(docs).orderBy("received_at").collect()]
    assert found == [(4, 4.0, 7.0, 2, 2, 1), (5, 7.0, 9.0, 2, 0, 0)]


def test_objects_under_keys_with_an_apostrophe_are_kept(spark):
    docs = _bodies(spark, [("1.json", 0, '{"totals": {"buyer\'s tax": {"b": 1, "a": 2}, "taxes": {"b": 1, "a": 2}}}')])
    totals = read_invoice_files(docs).first()["totals"]
    assert json.loads(totals["buyer's tax"]) == {"a": 2, "b": 1}
    assert totals["taxes"] == '{"b":1,"a":2}'


def test_repeated_keys_and_odd_items_are_read(spark):
    docs = _bodies(spark, [
        ("1.json", 0, '{"id": 1, "id": 2, "totals": {"taxes": 3, "taxes": 4}, "line_items": []}'),
        ("2.json", 0, '{"line_items": ["see attachment", {"description": "pen", "amount": 1.50}]}'),
        ("3.json", 0, '{"id": 1,}'), ("4.json", 0, '["id"]')])
    found = {r["file_name"]: r for r in read_invoice_files(docs).collect()}
    assert sorted(found) == ["1.json", "2.json"]
    assert (found["1.json"]["id"], found["1.json"]["totals"]) == ("2", {"taxes": "4"})
    assert [(i["description"], i["amount"]) for i in found["2.json"]["line_items"]] == [(None, None), ("pen", "1.5")]


def test_a_warehouse_can_keep_files_apart(spark):
    item = '"line_items": [{"description": "pen"}, {"description": "ink"}]'
    docs = _bodies(spark, [("1.json", 0, f'{{"invoice_number": "7", {item}}}'), ("2.json", 0, f"{{{item}}}"),
                           ("3.json", 0, f'{{"invoice_number": "7", {item}}}'), ("4.json", 0, f"{{{item}}}")])
    tables = load_tables(clean_invoice_lines(flatten_invoice_files(read_invoice_files(docs))), key="file_name")
    headers = [tuple(r) for r in tables["invoices"].select("invoice_id", "file_name", "invoice_number").collect()]
    assert sorted(headers) == [(1, "1.json", "7"), (2, "2.json", None), (3, "3.json", "7"), (4, "4.json", None)]
    assert sorted(r["invoice_id"] for r in tables["line_items"].collect()) == [1, 1, 2, 2, 3, 3, 4, 4]


def test_screening_uses_the_saved_model_as_it_is(spark, small, tmp_path):
    def stamps():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, files in os.walk(f"{tmp_path}/model") for f in files}

    first = learning.screen_new_invoices(spark, small, str(tmp_path)).collect()
    saved = stamps()
    again = learning.screen_new_invoices(spark, small, str(tmp_path))
    assert sorted(again.collect()) == sorted(first) and saved and stamps() == saved
    assert again.where((F.col("pred_prob") > 0.5) != (F.col("pred_label") == "correct")).count() == 0
