"""Streaming jobs over the stored tables, each run until every available
file has been processed (trigger availableNow).  Output and checkpoint
folders are fresh folders under the shared checkpoint root unless given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.common import stream_path
from ledgerlens.streaming.ingest import read_lines, run_ingest
from ledgerlens.streaming.lookups import run_lookups
from ledgerlens.streaming.status import run_status_counts


def stream_extraction_status(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Answers per extraction status over the streamed model_outputs."""
    out_dir = out_dir or work_path(spark, "extraction-status")
    return run_status_counts(spark, stream_path(tables_dir, "model_outputs"), f"{out_dir}/counts",
                             f"{out_dir}/checkpoint")


def stream_lookup_requests(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Streamed lookup_requests answered against invoice_docs and scored_lines."""
    out_dir = out_dir or work_path(spark, "lookups")
    docs = read_table(spark, tables_dir, "invoice_docs")
    scored = read_table(spark, tables_dir, "scored_lines")
    return run_lookups(spark, stream_path(tables_dir, "lookup_requests"), docs, scored,
                       f"{out_dir}/answers", f"{out_dir}/checkpoint")


def stream_invoice_ingest(spark: SparkSession, source: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the deliveries under ``source`` (a folder or glob of Parquet
    files) into the current cleaned line table."""
    out_dir = out_dir or work_path(spark, "ingest")
    return run_ingest(spark, source, f"{out_dir}/table", f"{out_dir}/checkpoint",
                      max_files_per_trigger)


def read_ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current line table of an ingest that wrote under ``out_dir``."""
    return read_lines(spark, f"{out_dir}/table")


def stream_invoice_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored invoice_docs table as one stream."""
    return stream_invoice_ingest(spark, stream_path(tables_dir, "invoice_docs"))
