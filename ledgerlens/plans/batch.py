"""The whole batch, from scanned documents to published reports, as one
restartable run.

Stages run in order, each writing its output under ``out_dir/<stage>`` and
then a completion marker; a rerun skips every stage whose marker exists, so a
run stopped half way resumes at the first unfinished stage.  Each stage reads
what the previous stages wrote, never their lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import json_output_name
from ledgerlens.operators import extraction as X
from ledgerlens.operators import sampling as S
from ledgerlens.operators.clean import clean_invoice_files
from ledgerlens.plans import learning
from ledgerlens.plans.warehouse import load_clean
from ledgerlens.sources.invoices import invoice_fields, with_parsed_body
from ledgerlens.sources.model_store import load_bundle, save_bundle
from ledgerlens.sources.reports import write_reports
from ledgerlens.sources.tables import read_if_exists, read_table
from ledgerlens.sources.text_records import write_json_records
from ledgerlens.sources.warehouse_store import read_warehouse

log = logging.getLogger(__name__)

STAGES = ["text", "first_pass", "second_pass", "warehouse", "audit", "model", "evaluation"]


def _done(spark: SparkSession, out_dir: str, stage: str) -> bool:
    return read_if_exists(spark, f"{out_dir}/_stages/{stage}") is not None


def _mark(spark: SparkSession, out_dir: str, stage: str, rows: int) -> None:
    (spark.createDataFrame([(stage, rows)], "stage string, rows long").coalesce(1)
     .write.mode("overwrite").parquet(f"{out_dir}/_stages/{stage}"))


def run_batch(spark: SparkSession, tables_dir: str, out_dir: str,
              recognizers: dict[str, Callable[[bytes], str]], generate: Callable[[DataFrame, str], DataFrame],
              seed: int = 42) -> DataFrame:
    """Run (or resume) every stage; one row per document: was an invoice extracted, how
    many lines it has, and the key of its invoice in the warehouse.

    Of documents that share a stem the copy counts whose output survives.  It is read by
    the recogniser of its format, and its text goes through both passes of the language
    model: ``generate(prompts, pass)`` adds ``response`` and ``error`` to a table with
    ``file_name`` and ``prompt``, for the passes first_pass and second_pass.  The
    invoices found are all that the warehouse is loaded with."""
    out_dir = out_dir.rstrip("/")
    ran = {}

    def stage(name: str, work: Callable[[], int]) -> None:
        if _done(spark, out_dir, name):
            ran[name] = "skipped"
            return
        rows = work()
        _mark(spark, out_dir, name, rows)
        ran[name] = "ran"
        log.info("stage %s wrote %s rows", name, rows)

    def text() -> int:
        docs = S.list_documents(read_table(spark, tables_dir, "scan_images"))
        copies = S.survivors(docs.withColumn("_src", (F.col("origin") == "remote").cast("int")))
        docs = docs.join(copies.select(F.col("survivor_image_id").alias("image_id")), "image_id", "left_semi")
        X.extract_text(docs, recognizers).select("image_id", "file_name", "format", "text", "error") \
            .write.mode("overwrite").parquet(f"{out_dir}/text")
        return spark.read.parquet(f"{out_dir}/text").count()

    def first_pass() -> int:
        read = spark.read.parquet(f"{out_dir}/text").where(F.col("error").isNull())
        prompted = read.select("image_id", json_output_name("file_name").alias("file_name"),
                               X.render_prompt("text", X.FIRST_PASS_HEAD, X.FIRST_PASS_TAIL).alias("prompt"))
        answered = generate(prompted, "first_pass")
        answered.select("image_id", "file_name", F.col("response").alias("raw_text"), F.col("error").alias("first_error")) \
            .write.mode("overwrite").parquet(f"{out_dir}/raw_texts")
        return spark.read.parquet(f"{out_dir}/raw_texts").count()

    def second_pass() -> int:
        records = spark.read.parquet(f"{out_dir}/raw_texts")
        X.extract_with(records, lambda df: generate(df, "second_pass")).write.mode("overwrite").parquet(f"{out_dir}/invoices")
        return spark.read.parquet(f"{out_dir}/invoices").count()

    def warehouse() -> int:
        answers = spark.read.parquet(f"{out_dir}/invoices")
        found = answers.where("status = 'ok'")
        write_json_records(found.select("file_name", "invoice.*"), f"{out_dir}/conformed")
        (answers.where("status <> 'ok'").select("file_name", "status", F.col("raw_name").alias("out_name"), "cleaned", "error")
         .write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/quarantine"))
        # The objects as the model wrote them, so that numbers stay numbers.
        files = invoice_fields(with_parsed_body(found.select("file_name", F.col("span").alias("body"))))
        clean_invoice_files(files).write.mode("overwrite").parquet(f"{out_dir}/clean_lines")
        tables = load_clean(spark, spark.read.parquet(f"{out_dir}/clean_lines"), f"{out_dir}/warehouse")
        keys = tables["line_keys"].groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"), F.min("invoice_id").alias("invoice_id"))
        documents = spark.read.parquet(f"{out_dir}/text").select(json_output_name("file_name").alias("file_name"))
        (documents.join(found.select("file_name", F.lit(True).alias("extracted")), "file_name", "left")
         .join(keys, "file_name", "left")
         .select("file_name", F.coalesce("extracted", F.lit(False)).alias("extracted"),
                 F.coalesce("lines", F.lit(0)).alias("lines"), "invoice_id")
         .write.mode("overwrite").parquet(f"{out_dir}/documents"))
        return tables["line_items"].count()

    def audit() -> int:
        wh = read_warehouse(spark, f"{out_dir}/warehouse", register=False)
        splits = learning.write_labelled_splits(wh["line_items"], wh["invoices"],
                                                f"{out_dir}/audit", seed)
        return splits.count()

    def model() -> int:
        splits = spark.read.parquet(f"{out_dir}/audit/splits")
        bundle = learning.train_bundle(spark, splits, seed)
        save_bundle(spark, bundle, f"{out_dir}/model")
        return len(bundle.classifier)

    def evaluation() -> int:
        splits = spark.read.parquet(f"{out_dir}/audit/splits")
        bundle = load_bundle(spark, f"{out_dir}/model")
        test = splits.where(F.col("split") == "test")
        scored = learning.score_with(bundle, test).select(*learning.PREDICTION_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
        reports = write_reports(spark.read.parquet(f"{out_dir}/predictions"), f"{out_dir}/reports", business=True)
        return reports.agg(F.sum("rows")).first()[0]

    for name, work in zip(STAGES, [text, first_pass, second_pass, warehouse, audit, model, evaluation]):
        stage(name, work)

    log.info("batch: %s", ran)
    return spark.read.parquet(f"{out_dir}/documents")
