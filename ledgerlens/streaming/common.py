"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.functions.variants import accept_repeated_keys


def stream_path(root: str, name: str) -> str:
    """A path a file stream can watch for table ``name`` under ``root``: the
    folder itself when the table is a folder of files, else a one-file glob
    (a file stream source needs a folder or a glob, not a plain file)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path) or "://" in path:
        return path
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (idempotent on replay)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
