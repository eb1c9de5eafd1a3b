"""Streaming ingest of delivered invoice files into a current, cleaned line
table, kept as a change log resolved on read.

Each micro-batch (``foreachBatch``) keeps, per file, the latest delivery
within the batch, cleans its lines, and writes those rows as the batch's own
partition of the change log: one row per file with the winning delivery
(received_at, body) and its cleaned lines (an empty list when the delivery is
unreadable or has no items).  A batch therefore costs work in proportion to
the batch, never to the size of the table.

Reading the table resolves, per file, the change-log row with the latest
(received_at, body) and explodes its lines: an older delivery arriving late
loses, a repeated row changes nothing, and a file whose newest delivery is
unreadable has no lines.  The resolution is a partial aggregate, so a file
delivered very many times still shuffles one row per task.

Restarts are safe: the stream's checkpoint replays an unfinished batch, and
the batch's partition is replaced (dynamic partition overwrite), so it is
applied once.  Unreadable deliveries also go to a quarantine table, one
partition per batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.clean import clean_invoice_files
from ledgerlens.sources.invoices import invoice_fields, is_json_object, latest_deliveries, with_parsed_body
from ledgerlens.streaming.common import overwrite_partitions, read_stream

log = logging.getLogger(__name__)

DOC_SCHEMA = "file_name string, received_at timestamp, body string"
LINE_COLUMNS = ["file_name", "line_pos", "invoice_number", "invoice_date", "vendor_name",
                "buyer_name", "totals_total_amount", "description", "quantity", "unit_price",
                "amount"]
LINE_FIELDS = [c for c in LINE_COLUMNS if c != "file_name"]
LINES_TYPE = ("array<struct<line_pos:int,invoice_number:string,invoice_date:date,"
              "vendor_name:string,buyer_name:string,totals_total_amount:double,"
              "description:string,quantity:double,unit_price:double,amount:double>>")


def _nested_lines(parsed: DataFrame) -> DataFrame:
    """Cleaned lines of each readable delivery, one sorted array per file (a
    file's lines come from its own body, so the array is bounded by one
    document)."""
    lines = clean_invoice_files(invoice_fields(parsed.where("readable")))
    row = F.struct(*LINE_FIELDS)
    return lines.groupBy("file_name").agg(F.sort_array(F.collect_list(row)).alias("lines"))


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append one batch's winning deliveries and their lines to the change log."""
    # Rejects are picked before the reduction to the latest deliveries, so that
    # how deliveries fall into batches does not decide which are kept.
    rejects = (batch.where(~is_json_object(F.col("body"))).select("file_name", "received_at", "body")
               .distinct().withColumn("batch_id", F.lit(batch_id)))
    overwrite_partitions(rejects, f"{out_dir}/quarantine", "batch_id")
    parsed = with_parsed_body(latest_deliveries(batch)).persist()
    empty = F.array().cast(LINES_TYPE)
    changes = (parsed.select("file_name", "received_at", "body")
               .join(_nested_lines(parsed), "file_name", "left")
               .withColumn("lines", F.coalesce("lines", empty))
               .withColumn("batch_id", F.lit(batch_id)))
    overwrite_partitions(changes, f"{out_dir}/changes", "batch_id")
    parsed.unpersist()
    log.info("ingest batch %s written", batch_id)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current line table: the lines of each file's latest delivery."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = F.max_by(F.col("lines"), F.struct("received_at", "body"))
    current = changes.groupBy("file_name").agg(latest.alias("lines"))
    return current.select("file_name", F.explode("lines").alias("l")).select(
        "file_name", *[F.col(f"l.{c}").alias(c) for c in LINE_FIELDS])


def run_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery available under ``source`` (a folder or glob of
    Parquet files with file_name, received_at, body) and return the line table."""
    stream = read_stream(spark, source, spark.createDataFrame([], DOC_SCHEMA).schema,
                         max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_lines(spark, out_dir)
