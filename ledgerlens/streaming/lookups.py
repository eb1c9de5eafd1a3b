"""Answering lookup requests as they stream in, against the delivered
invoice files and the stored predictions (static tables).

Each micro-batch is answered by the batch lookup plan and written as its own
partition (dynamic partition overwrite), so a replayed batch replaces its
own answers and every request is answered once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.lookup import answer, build_index
from ledgerlens.session import materialize, work_path
from ledgerlens.streaming.common import overwrite_partitions, read_stream

REQUEST_SCHEMA = "request_id long, request string"
ANSWER_COLUMNS = ["request_id", "request", "status", "matched_file", "prediction_file",
                  "actual_label", "predicted_label"]


def run_lookups(spark: SparkSession, source: str, docs: DataFrame, scored: DataFrame,
                out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None, index_dir: str | None = None) -> DataFrame:
    """Answer every request under ``source``; return all stored answers.  ``index_dir``
    keeps the index of file names for the next run, which adds new names only."""
    schema = spark.createDataFrame([], REQUEST_SCHEMA).schema
    requests = read_stream(spark, source, schema, max_files_per_trigger)
    # The index is stored before the stream starts; each batch reads only the pieces
    # that its own requests ask for.
    index = build_index(docs, scored, index_dir or work_path(spark, "name-index"))
    index = replace(index, candidates=materialize(index.candidates), latest=materialize(index.latest))

    def respond(batch: DataFrame, batch_id: int) -> None:
        answers = answer(batch, index).select(*ANSWER_COLUMNS)
        overwrite_partitions(answers.withColumn("batch_id", F.lit(batch_id)), out_dir, "batch_id")

    query = (requests.writeStream.foreachBatch(respond)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_dir).select(*ANSWER_COLUMNS)
