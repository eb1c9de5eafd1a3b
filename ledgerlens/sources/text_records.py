"""Text records stored as UTF-8 JSON Lines (one object per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, UTF-8, null fields written as null."""
    (df.write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", "false")
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)
