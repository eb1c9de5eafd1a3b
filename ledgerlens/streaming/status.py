"""Running counts of extraction outcomes while model answers stream in.

A streaming aggregation (state kept by Spark's state store, checkpointed)
counts answers per status; each trigger's complete result replaces the
stored table, so a replayed batch writes the same counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.extraction import conform_model_outputs
from ledgerlens.streaming.common import read_stream

ANSWER_SCHEMA = "file_name string, response string"


def run_status_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the answers under ``source`` per status and return the counts."""
    schema = spark.createDataFrame([], ANSWER_SCHEMA).schema
    answers = read_stream(spark, source, schema, max_files_per_trigger)
    counts = (conform_model_outputs(answers).groupBy("status")
              .agg(F.count(F.lit(1)).alias("documents")))

    def store(df: DataFrame, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(out_dir)

    query = (counts.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_dir).select("status", "documents")
