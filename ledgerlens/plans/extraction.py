"""Extraction jobs: scanned documents -> text -> raw_text records -> invoices.

The jobs that call a recogniser or a language model take it as an argument
(a callable, or a factory building one on each worker).  The jobs over stored
model answers and text records need none.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import json_output_name, reject_output_name
from ledgerlens.operators import extraction as X
from ledgerlens.operators.sampling import list_documents
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.text_records import read_json_records, write_json_records
from ledgerlens.session import materialize, work_path

log = logging.getLogger(__name__)


def output_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recognised document's invoice and reject file names."""
    blocks = read_table(spark, tables_dir, "ocr_blocks")
    return blocks.select("file_name", json_output_name("file_name").alias("json_name"),
                         reject_output_name("file_name").alias("raw_name"))


def assemble_ocr_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = read_table(spark, tables_dir, "ocr_blocks")
    return blocks.select("file_name", X.assemble_ocr_lines("blocks").alias("text"))


def read_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_text records with a missing text read as ''."""
    records = read_table(spark, tables_dir, "raw_texts")
    return records.select("file_name", F.coalesce("raw_text", F.lit("")).alias("raw_text"))


def render_prompt(spark: SparkSession, tables_dir: str, head: str = X.SECOND_PASS_HEAD,
                  tail: str = X.SECOND_PASS_TAIL) -> DataFrame:
    records = read_table(spark, tables_dir, "raw_texts")
    return records.select("file_name", X.render_prompt("raw_text", head, tail).alias("prompt"))


def drop_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'empty' or 'ready' per raw_text record; logs the count of empty ones."""
    records = read_table(spark, tables_dir, "raw_texts")
    checked = X.drop_blank_text(records, "raw_text").select("file_name", "status")
    counts = checked.agg(F.count(F.lit(1)).alias("found"),
                         F.count_if(F.col("status") == "empty").alias("failed")).first()
    log.info("text records: %s found, %s empty and counted as failed", counts["found"],
             counts["failed"])
    return checked


def strip_code_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = read_table(spark, tables_dir, "model_outputs")
    return X.conform_model_outputs(answers).select("file_name", "cleaned")


def extract_json_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = read_table(spark, tables_dir, "model_outputs")
    out = X.conform_model_outputs(answers)
    return out.select("file_name", "span", F.when(F.col("span").isNull(), F.lit("no_json"))
                      .otherwise(F.lit("found")).alias("status"))


def conform_model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model answers with their cleaned text, JSON span, status and
    conformed invoice."""
    answers = read_table(spark, tables_dir, "model_outputs")
    out = X.conform_model_outputs(answers)
    return out.withColumn("matched_keys", X.matched_keys("span")).withColumn(
        "invoice", F.when(F.col("status") == "ok", X.conform_invoice("span")))


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extraction_summary(conform_model_outputs(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the cleaned answer of every stored model output that gave no
    invoice, partitioned by status, and return the stored rows."""
    out_dir = out_dir or work_path(spark, "quarantine")
    rejects = conform_model_outputs(spark, tables_dir).where(F.col("status") != "ok").select(
        "file_name", "status", reject_output_name("file_name").alias("out_name"), "cleaned")
    rejects.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    stored = spark.read.schema("file_name string, out_name string, cleaned string, status string").parquet(out_dir)
    return stored.select("file_name", "status", "out_name", "cleaned")


def json_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store raw_text records as UTF-8 JSON Lines and read them back."""
    out_dir = out_dir or work_path(spark, "raw_text_json")
    records = read_table(spark, tables_dir, "raw_texts").select("file_name", "raw_text")
    write_json_records(records, out_dir)
    return read_json_records(spark, out_dir, "file_name string, raw_text string")


def extract_document_text(spark: SparkSession, tables_dir: str,
                          recognizers: dict[str, Callable[[bytes], str]]) -> DataFrame:
    """Every stored PNG or PDF document turned into text by the recogniser
    of its format, with per-document errors."""
    docs = list_documents(read_table(spark, tables_dir, "scan_images"))
    return X.extract_text(docs, recognizers).select("image_id", "file_name", "format", "text",
                                                    "error")


def generate_text(spark: SparkSession, tables_dir: str, model_factory: Callable[[], Callable],
                  max_new_tokens: int = 1024) -> DataFrame:
    """A response (or an error) per second-pass prompt of the raw_text records."""
    prompts = render_prompt(spark, tables_dir)
    return X.generate_text(prompts, "prompt", model_factory, max_new_tokens).select(
        "file_name", "response", "error")


def first_pass_raw_text(spark: SparkSession, tables_dir: str,
                        model_factory: Callable[[], Callable], out_dir: str | None = None,
                        max_new_tokens: int = 900) -> DataFrame:
    """Recognised lines -> first-pass prompt -> model answer -> raw_text
    records '<stem>.json', stored as JSON Lines and read back.  A failed
    answer leaves no record (only the second pass keeps failures)."""
    out_dir = out_dir or work_path(spark, "raw_texts")
    blocks = read_table(spark, tables_dir, "ocr_blocks")
    texts = blocks.select("file_name", X.assemble_ocr_lines("blocks").alias("text"))
    prompts = texts.withColumn("prompt", X.render_prompt("text", X.FIRST_PASS_HEAD,
                                                         X.FIRST_PASS_TAIL))
    answers = X.generate_text(prompts, "prompt", model_factory, max_new_tokens)
    records = answers.where(F.col("error").isNull()).select(
        json_output_name("file_name").alias("file_name"), F.col("response").alias("raw_text"))
    write_json_records(records, out_dir)
    return read_json_records(spark, out_dir, "file_name string, raw_text string")


def extract_invoices(spark: SparkSession, tables_dir: str, model_factory: Callable[[], Callable],
                     out_dir: str | None = None, max_new_tokens: int = 1024) -> DataFrame:
    """Second pass over the raw_text records: conformed invoices stored as
    JSON Lines, failed answers quarantined by status, counts logged.  Returns
    one row per record with its status."""
    out_dir = out_dir or work_path(spark, "extraction")
    records = read_raw_text(spark, tables_dir)
    result = materialize(X.extract_invoices(records, model_factory, max_new_tokens))
    ok = result.where(F.col("status") == "ok").select(
        F.col("json_name").alias("file_name"), "invoice.*")
    write_json_records(ok, f"{out_dir}/invoices")
    (result.where(F.col("status").isin("model_error", "no_json", "parse_error"))
     .select("file_name", "status", F.col("raw_name").alias("out_name"), "cleaned", "error")
     .write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/quarantine"))
    counts = result.groupBy("status").count().collect()
    log.info("extraction: %s", {r["status"]: r["count"] for r in counts})
    return result.select("file_name", "status", "matched_keys", "json_name", "raw_name", "error")


# ---------------------------------------------------------------- reference SQL
# DuckDB (RE2 regular expressions).  White space there is written out as
# [\s\p{Z}\x0b\x1c-\x1f\x85]: RE2's \s is ASCII only.

_WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
_STEM = "CASE WHEN regexp_matches({c}, '(?s)^(.*[^.].*)\\.[^.]*$') " \
        "THEN regexp_extract({c}, '(?s)^(.*[^.].*)\\.[^.]*$', 1) ELSE {c} END"
_CLEANED = (f"regexp_replace(replace(replace(response, '```json', ''), '```', ''), "
            f"'^{_WS}+|{_WS}+$', '', 'g')")
_SPAN = r"\{(?:[^{}]|\{[^{}]*\})*\}"

OUTPUT_NAME_SQL = f"""
SELECT file_name, {_STEM.format(c='file_name')} || '.json' AS json_name,
       {_STEM.format(c='file_name')} || '_raw.txt' AS raw_name
FROM ocr_blocks
"""

ASSEMBLE_OCR_LINES_SQL = """
SELECT file_name,
       coalesce(array_to_string(list_transform(list_filter(blocks, lambda b: b.BlockType = 'LINE'),
                                               lambda b: coalesce(b.Text, '') || chr(10)), ''), '')
         AS text
FROM ocr_blocks
"""

JSON_ROUND_TRIP_SQL = """
SELECT file_name, raw_text FROM raw_texts
"""

READ_RAW_TEXT_SQL = """
SELECT file_name, coalesce(raw_text, '') AS raw_text FROM raw_texts
"""

DROP_BLANK_TEXT_SQL = f"""
SELECT file_name,
       CASE WHEN raw_text IS NULL OR NOT regexp_matches(raw_text, '[^\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]')
            THEN 'empty' ELSE 'ready' END AS status
FROM raw_texts
"""

STRIP_CODE_FENCES_SQL = f"""
SELECT file_name, {_CLEANED} AS cleaned FROM model_outputs
"""

EXTRACT_JSON_OBJECT_SQL = f"""
SELECT file_name, nullif(regexp_extract({_CLEANED}, '{_SPAN}'), '') AS span,
       CASE WHEN nullif(regexp_extract({_CLEANED}, '{_SPAN}'), '') IS NULL THEN 'no_json'
            ELSE 'found' END AS status
FROM model_outputs
"""

# A response's status: no JSON span, a span that is not strict JSON (DuckDB
# alone would accept a trailing comma), or ok.
_STATUS_SQL = f"""
SELECT file_name, response,
       CASE WHEN span IS NULL THEN 'no_json'
            WHEN NOT coalesce(try(json_valid(span)), false)
                 OR regexp_matches(span, ',[ \\t\\r\\n]*[]}}]') THEN 'parse_error'
            ELSE 'ok' END AS status
FROM (SELECT file_name, response, nullif(regexp_extract({_CLEANED}, '{_SPAN}'), '') AS span
      FROM model_outputs)
"""

EXTRACTION_SUMMARY_SQL = f"""
SELECT count(*) AS found, count_if(status = 'ok') AS processed,
       count(*) - count_if(status = 'ok') AS failed,
       count_if(status = 'no_json') AS no_json, count_if(status = 'parse_error') AS parse_error
FROM ({_STATUS_SQL})
"""

WRITE_QUARANTINE_SQL = f"""
SELECT file_name, status, {_STEM.format(c='file_name')} || '_raw.txt' AS out_name,
       {_CLEANED} AS cleaned
FROM ({_STATUS_SQL}) WHERE status <> 'ok'
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


RENDER_PROMPT_SQL = f"""
SELECT file_name,
       {_sql_text(X.SECOND_PASS_HEAD)} || coalesce(raw_text, '') || {_sql_text(X.SECOND_PASS_TAIL)}
         AS prompt
FROM raw_texts
"""
