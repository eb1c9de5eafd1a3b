"""Values and situations that the stored tables hold rarely or not at all."""

from __future__ import annotations

import json
import math
import os
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import file_key
from ledgerlens.operators import audit as A
from ledgerlens.operators import extraction as X
from ledgerlens.operators import metrics as M
from ledgerlens.operators import sampling as S
from ledgerlens.plans import audit, documents, extraction, learning
from ledgerlens.plans.batch import STAGES, run_batch
from ledgerlens.streaming.ingest import ingest_batch, read_lines


def test_defaults_replace_nulls_but_not_nan(spark):
    columns = A.MONEY_COLUMNS + A.TEXT_DEFAULTS
    schema = ", ".join(f"{c} {'double' if c in A.MONEY_COLUMNS else 'string'}" for c in columns)
    rows = [tuple(v if c in A.MONEY_COLUMNS else None for c in columns) for v in (None, math.nan, 2.5)]
    found = [r[A.MONEY_COLUMNS[0]] for r in A.fill_defaults(spark.createDataFrame(rows, schema)).collect()]
    assert found[0] == 0.0 and math.isnan(found[1]) and found[2] == 2.5


def test_keys_are_lower_cased_by_character(spark):
    df = spark.createDataFrame([("ΟΔΟΣ.PDF",), ("Test_7.Png",)], "request string")
    assert [r[0] for r in df.select(file_key("request")).collect()] == ["οδοσ", "test_7"]


def test_quarantine_of_nothing_is_empty(spark, tmp_path):
    good = spark.createDataFrame([("1.json", '{"invoice_number": "7"}')], "file_name string, response string")
    good.write.parquet(f"{tmp_path}/model_outputs.parquet")
    assert extraction.write_quarantine(spark, str(tmp_path), f"{tmp_path}/rejects").collect() == []


def test_names_of_the_test_split_carry_its_prefix(spark, small):
    names = [r["file_name"] for r in documents.name_documents(spark, small, split="test").collect()]
    assert names and all(n.startswith("test_") for n in names)


def test_documents_are_drawn_by_id_before_content_is_read(spark, small):
    images = spark.read.parquet(f"{small}/scan_images.parquet")
    plan = S.sample_source_documents(images)._jdf.queryExecution().executedPlan().toString()
    reads = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(reads) > 1 and sum("content" in r for r in reads) == 1
    drawn = S.sample_source_documents(images, fraction=0.5).select("image_id", "content")
    assert drawn.exceptAll(images.select("image_id", "content")).count() == 0


def test_distinct_descriptions_are_exact_for_small_vendors(spark, small):
    exact = (spark.read.parquet(f"{small}/wh_lines.parquet")
             .join(spark.read.parquet(f"{small}/wh_invoices.parquet"), "invoice_id")
             .groupBy("vendor_id").agg(F.count_distinct("description")))
    expected = dict(tuple(r) for r in exact.collect())
    for r in audit.approx_distinct_descriptions(spark, small).collect():
        n = expected[r["vendor_id"]]
        assert abs(r["distinct_descriptions"] - n) <= 0.05 * n


def test_model_is_built_once_per_worker(spark, tmp_path):
    folder = str(tmp_path)

    def build():
        open(f"{folder}/{os.getpid()}-{time.time_ns()}", "w").close()
        return lambda prompt, most: f"{os.getpid()}"

    prompts = spark.range(400).repartition(40).select(F.col("id").cast("string").alias("prompt"))
    workers = {r["response"] for r in X.generate_text(prompts, "prompt", build).collect()}
    assert len(os.listdir(folder)) == len(workers) < 40


def test_prompts_go_to_the_model_in_batches_of_similar_length(spark, tmp_path):
    folder = str(tmp_path)

    def build():
        def answer(prompts: list[str], most: int) -> list[str]:
            with open(f"{folder}/{time.time_ns()}", "w") as file:
                file.write(" ".join(str(len(p)) for p in prompts))
            if any("bad" in p for p in prompts):
                raise ValueError("made up for the test")
            return [p.upper() for p in prompts]
        return answer

    prompts = ["x" * (i % 10 + 1) for i in range(40)] + ["bad"]
    df = spark.createDataFrame([(p,) for p in prompts], "prompt string").coalesce(1)
    found = X.generate_text(df, "prompt", build, batch_size=10).collect()
    assert [r["response"] for r in found] == [p.upper() for p in prompts[:-1]] + [None]
    assert [r["error"] for r in found] == [None] * 40 + ["ValueError: made up for the test"]
    calls = [open(f"{folder}/{name}").read().split() for name in sorted(os.listdir(folder))]
    batches = [c for c in calls if len(c) > 1]
    assert len(batches) == 4 and len(calls) - len(batches) == 1 + 10  # the last prompt, and a failed batch one by one
    assert all(int(c[-1]) - int(c[0]) <= 3 for c in batches)


def test_batch_carries_every_document_to_the_warehouse_and_resumes(spark, small, tmp_path, monkeypatch):
    # Made-up answers: every third document has no invoice, the others two lines and a number of their own.
    number = F.crc32(F.col("file_name"))
    item = '{"description": "paper", "quantity": 1, "unit_price": 2, "amount": 2}'
    body = F.concat(F.lit('{"invoice_number": "'), number, F.lit('", "totals": {"subtotal": 4, "discount": 0, "taxes": 0, "total_amount": '),
                    number % 2 + 3, F.lit('}, "line_items": [' + item + ", " + item + "]}"))

    def generate(prompts, step):
        answer = F.when(number % 3 == 0, "no invoice here").otherwise(body)
        return prompts.withColumn("response", answer if step == "second_pass" else F.lit("text")) \
                      .withColumn("error", F.lit(None).cast("string"))

    def run():
        readers = {f: lambda data: "an invented page" for f in ("png", "pdf")}
        return {r["file_name"]: (r["extracted"], r["lines"], r["invoice_id"])
                for r in run_batch(spark, small, f"{tmp_path}/batch", readers, generate).collect()}

    first = run()
    stems = {r["stem"] for r in documents.union_sources(spark, small).collect()}
    assert first.keys() == {f"{stem}.json" for stem in stems}
    for name, (extracted, lines, invoice) in first.items():
        found = zlib.crc32(name.encode()) % 3 != 0
        assert (extracted, lines, invoice is not None) == (found, 2 * found, found)
    stored = spark.read.parquet(f"{tmp_path}/batch/warehouse/line_items")
    assert stored.count() == sum(lines for _, lines, _ in first.values())
    written = {s: os.path.getmtime(f"{tmp_path}/batch/_stages/{s}") for s in STAGES}
    assert run() == first
    assert {s: os.path.getmtime(f"{tmp_path}/batch/_stages/{s}") for s in STAGES} == written

    def no_training(*_):
        raise AssertionError("a saved model is there")

    monkeypatch.setattr(learning, "train_bundle", no_training)
    assert learning.score_lines(spark, small, f"{tmp_path}/batch").count() > 0
    assert "leakage_cost" in os.listdir(f"{tmp_path}/batch/reports")


def test_audit_judges_a_file_by_its_headers_however_many_lines_one_has(spark):
    # Invented invoices: a.json is under-billed by 34.42, b.json right in one header and over-billed in the other.
    headers = spark.createDataFrame(
        [(1, "a.json", "A", 800.0, 22.72, 20.0, 762.86), (2, "b.json", "B", 10.0, 0.0, 1.0, 11.0),
         (3, "b.json", "C", 10.0, None, None, 12.0), (4, "c.json", "D", 1.0, 0.0, 0.0, 9.0)],
        "invoice_id long, file_name string, invoice_number string, subtotal double, discount double, taxes double, total_amount double")
    lines = spark.range(300).select(
        F.col("id").alias("line_item_id"), F.when(F.col("id") < 200, 1).otherwise(F.col("id") % 2 + 2).alias("invoice_id"),
        F.lit(None).cast("string").alias("description"), *[F.lit(1.0).alias(c) for c in ("quantity", "unit_price", "amount")])
    files = {r["file_name"]: r for r in A.underbilled_invoices(lines, headers).collect()}
    assert set(files) == {"a.json", "b.json"}  # c.json has no lines
    assert round(files["a.json"]["saving_loss"], 2) == 34.42 and files["a.json"]["corrected_total_amount"] == 797.28
    assert files["b.json"]["saving_loss"] == 0 and files["b.json"]["invoice_label"] == "not_correct"
    table = A.build_training_table(lines, headers, ratio=0.0)
    assert table.groupBy("file_name").count().collect() and table.count() == 300
    assert {(r["file_name"], r["label"]) for r in table.collect()} == {("a.json", "not_correct"), ("b.json", "not_correct")}
    corrected = A.build_training_table(lines, headers, ratio=1.0).where("file_name = 'a.json'")
    assert {(r["label"], r["saving_loss"]) for r in corrected.collect()} == {("correct", 0.0)}


def test_leakage_by_invoice_counts_each_loss_once(spark):
    rows = [("a", 34.42, 1, 0), ("a", 34.42, 0, 0), ("b", 10.0, 0, 0), ("b", 10.0, 0, 0), ("c", 0.0, 1, 1)]
    df = spark.createDataFrame(rows, "file_name string, saving_loss double, pred_num int, label_num int")
    found = M.leakage_cost(df, grain="invoice").first()
    assert (found["leaked"], found["possible"]) == (34.42, 44.42)


def test_line_items_of_model_answers_stay_whole(spark):
    answer = '{"line_items": [{"description": "paper", "sku": "K-7", "tax": {"rate": 5}}, "free text"]}'
    items = spark.createDataFrame([(answer,)], "span string").select(X.conform_invoice("span")["line_items"]).first()[0]
    assert json.loads(items[0]) == {"description": "paper", "sku": "K-7", "tax": {"rate": 5}} and items[1] == "free text"


def test_ingest_keeps_rejects_that_a_later_delivery_replaced(spark, tmp_path):
    good = '{"invoice_number": "7", "line_items": [{"description": "paper", "amount": 2}]}'
    batch = spark.createDataFrame([("1.json", 1, "{cut"), ("1.json", 1, "{cut"), ("1.json", 2, good)],
                                  "file_name string, at long, body string")
    batch = batch.select("file_name", F.timestamp_seconds("at").alias("received_at"), "body")
    ingest_batch(batch, 0, str(tmp_path))
    assert [r["body"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == ["{cut"]
    assert [r["amount"] for r in read_lines(spark, str(tmp_path)).collect()] == [2.0]


@pytest.mark.parametrize("tables", ["small", "odd", "medium"])
def test_classifier_is_no_worse_than_always_saying_the_commoner_class(spark, tables, tmp_path, request):
    scored = learning.train_underbilling_classifier(spark, request.getfixturevalue(tables), str(tmp_path))
    right, ones = scored.agg(F.avg((F.col("pred_num") == F.col("label_num")).cast("int")), F.avg("label_num")).first()
    assert right >= max(ones, 1 - ones)
