"""Extraction statuses, lookups, streaming, and the classifier, on rows the
tests build plus the smallest stored scale."""

from __future__ import annotations

import datetime as dt
import json

from ledgerlens.operators import extraction as X
from ledgerlens.plans import evaluation as EV
from ledgerlens.plans import extraction as PX
from ledgerlens.plans import streams as ST


def test_extract_invoices_statuses(spark):
    # Invented record texts; the markers steer the stand-in model below.
    records = spark.createDataFrame(
        [("a.json", "GOOD invoice"), ("b.json", "     "), ("c.json", None),
         ("d.json", "FAIL please"), ("e.json", "PROSE only"), ("f.json", "BROKEN json"),
         ("g.json", "DEEP nesting")], "file_name string, raw_text string")

    def factory():
        def model(prompt, max_new_tokens):
            text = prompt.split("Invoice text:\n", 1)[1]
            if text.startswith("FAIL"):
                raise RuntimeError("model down")
            if text.startswith("PROSE"):
                return "I could not find an invoice."
            if text.startswith("BROKEN"):
                return "```json\n{'invoice_number': 'x'}\n```"
            if text.startswith("DEEP"):
                return '{"a": {"b": {"c": 1}}}'
            body = {"invoice_number": "INV-1", "vendor": None, "line_items": "none",
                    "totals": {"subtotal": 5}, "extra": 1}
            return "```json\n" + json.dumps(body) + "\n```"
        return model

    out = {r["file_name"]: r for r in X.extract_invoices(records, factory).collect()}
    assert {k: v["status"] for k, v in out.items()} == {
        "a.json": "ok", "b.json": "empty", "c.json": "empty", "d.json": "model_error",
        "e.json": "no_json", "f.json": "parse_error", "g.json": "ok"}
    inv = out["a.json"]["invoice"]
    assert inv["invoice_number"] == "INV-1" and inv["line_items"] == []
    assert inv["vendor"]["name"] == "" and inv["totals"]["subtotal"] == "5"
    assert out["a.json"]["matched_keys"] == 4 and out["g.json"]["matched_keys"] == 0
    assert out["a.json"]["raw_name"] == "a_raw.txt"


def test_model_output_summary_law(spark, small, scratch_dir):
    s = PX.extraction_summary(spark, small).first()
    assert s["processed"] + s["no_json"] + s["parse_error"] == s["found"]
    q = PX.write_quarantine(spark, small, scratch_dir).collect()
    assert len(q) == s["found"] - s["processed"]
    assert all(r["out_name"].endswith("_raw.txt") for r in q)


def test_stream_ingest_keeps_latest_delivery(spark, scratch_dir):
    # Invented deliveries: a file re-sent with other contents, an older copy
    # arriving late, and a newest delivery that is not readable.
    old = '{"invoice_number": "A", "line_items": [{"description": "one"}, {"description": "two"}]}'
    new = '{"invoice_number": "B", "line_items": [{"description": "three"}]}'
    batches = [
        [("x.json", dt.datetime(2024, 1, 2), new), ("y.json", dt.datetime(2024, 1, 1), old)],
        [("x.json", dt.datetime(2024, 1, 1), old), ("y.json", dt.datetime(2024, 1, 3), "{cut")],
        [("x.json", dt.datetime(2024, 1, 2), new)],
    ]
    landing = f"{scratch_dir}/landing"
    for i, rows in enumerate(batches):
        (spark.createDataFrame(rows, "file_name string, received_at timestamp, body string")
         .coalesce(1).write.parquet(f"{landing}/batch={i}"))
    out = ST.stream_invoice_ingest(spark, f"{landing}/*", f"{scratch_dir}/out",
                                   max_files_per_trigger=1)
    rows = [(r["file_name"], r["line_pos"], r["invoice_number"], r["description"])
            for r in out.collect()]
    assert rows == [("x.json", 0, "B", "three")]


def test_metrics_on_hand_built_scores(spark):
    # Five negative rows losing 10 each, two of them approved; three positives.
    rows = [(f"{i}.json", i, 0, 1 if i < 2 else 0, 0.9 if i < 2 else 0.2, 10.0) for i in range(5)]
    rows += [(f"p{i}.json", 10 + i, 1, 1, 0.8, 0.0) for i in range(3)]
    df = spark.createDataFrame(rows, "file_name string, line_item_id long, label_num int, "
                                     "pred_num int, pred_prob double, saving_loss double")
    from ledgerlens.operators import metrics as M
    assert M.leakage_cost(df).first().asDict() == {"leaked": 20.0, "possible": 50.0,
                                                    "avoided": 30.0, "avoided_share": 0.6}
    cov = M.approval_coverage(df).first()
    assert (cov["approved"], cov["false_positives"]) == (5, 2)
    auc = M.roc_auc(df).first()["auc"]
    assert abs(auc - (3 * 3 / 15)) < 1e-12
    roc = [(r["point"], r["fpr"], r["tpr"]) for r in M.roc_curve(df).orderBy("point").collect()]
    assert roc[0] == (0, 0.0, 0.0) and roc[-1][1:] == (1.0, 1.0)


def test_roc_curve_keeps_the_bends_across_score_buckets(spark):
    from itertools import groupby

    from ledgerlens.operators import metrics as M
    # Long stretches of one class, so that many points are on a line, and ties of both.
    rows = [(i / 1000, int(i % 97 < 60)) for i in range(1000)] + [(i / 100, i % 2) for i in range(0, 100, 7)]
    df = spark.createDataFrame(rows, "pred_prob double, label_num int").repartition(5)
    total = sum(label for _, label in rows)
    points, fp, tp = [(0, 0)], 0, 0
    for _, group in groupby(sorted(rows, reverse=True), key=lambda r: r[0]):
        labels = [label for _, label in group]
        fp, tp = fp + len(labels) - sum(labels), tp + sum(labels)
        points.append((fp, tp))
    bends = [b for k, (a, b, c) in enumerate(zip(points, points[1:], points[2:], strict=False))
             if k == 0 or (b[0] - a[0], b[1] - a[1]) != (c[0] - b[0], c[1] - b[1])]
    expected = [points[0], *bends, points[-1]]
    got = M.roc_curve(df).orderBy("point").collect()
    assert [r["point"] for r in got] == list(range(len(expected)))
    assert [(round(r["fpr"] * (len(rows) - total)), round(r["tpr"] * total)) for r in got] == expected


def test_folder_readers(spark, scratch_dir):
    import os
    from ledgerlens.operators.sampling import list_documents
    from ledgerlens.sources.files import read_document_files, read_invoice_json_files
    from ledgerlens.sources.invoices import read_invoice_files
    os.makedirs(f"{scratch_dir}/in/sub")
    # Invented files: one invoice, one cut-off body, a text file and an image.
    files = {"in/1.json": b'{"invoice_number": "X1", "line_items": [{"description": "a"}]}',
             "in/sub/2.json": b"{cut", "in/3.txt": b"hello", "in/4.PNG": b"\x89PNG..."}
    for name, data in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(data)
    docs = read_invoice_json_files(spark, f"{scratch_dir}/in")
    assert sorted(r["file_name"] for r in docs.collect()) == ["1.json", "2.json"]
    assert [r["invoice_number"] for r in read_invoice_files(docs).collect()] == ["X1"]
    listed = list_documents(read_document_files(spark, f"{scratch_dir}/in")).collect()
    assert [(r["file_name"], r["format"], bytes(r["content"])) for r in listed] == [
        ("4.PNG", "png", b"\x89PNG...")]


def test_write_reports(spark, small, scratch_dir):
    rows = {r["report"]: r["rows"] for r in EV.write_reports(spark, small, scratch_dir).collect()}
    n = spark.read.parquet(f"{small}/scored_lines.parquet").count()
    assert rows["predictions"] == n and rows["confusion_matrix"] == 4
    assert rows["metrics_summary"] == 1
    summary = spark.read.json(f"{scratch_dir}/metrics_summary").first()
    assert 0.0 <= summary["accuracy"] <= 1.0
