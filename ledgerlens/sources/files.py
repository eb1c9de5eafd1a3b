"""Reading documents and invoice files straight from a folder or object-store
prefix (any Hadoop URI), as the tables the jobs take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import last_path_segment


def read_document_files(spark: SparkSession, uri: str, source: str = "local",
                        split: str | None = None) -> DataFrame:
    """Every file under ``uri`` (recursively) as a listing row with its bytes:
    image_id, split, source, path, modification_time, length, content.
    Keeping PNG and PDF files is left to ``list_documents``, so a listing of
    other files is still visible.  ``image_id`` is a stable hash of the path."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri))
    return files.select(
        F.xxhash64("path").alias("image_id"), F.lit(split).cast("string").alias("split"),
        F.lit(source).alias("source"), "path", F.col("modificationTime").alias("modification_time"),
        "length", "content")


def read_invoice_json_files(spark: SparkSession, uri: str,
                            pattern: str = "*.json") -> DataFrame:
    """One delivery per JSON file under ``uri``: file_name (last path
    segment), received_at (the file's modification time) and body (the whole
    text).  Files are read as text, so an unreadable body is kept for the
    reader to skip and count rather than failing the scan."""
    texts = (spark.read.option("wholetext", "true").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").text(uri))
    return texts.select(
        last_path_segment(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"))
