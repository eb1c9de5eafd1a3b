"""Parsing JSON text into Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let an object repeat a key; the last value counts, as JSON readers have it.
    Spark knows that only as a setting of the session.  A stream works in a copy of
    its session, made when it starts, so it must be made before."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """The text's one JSON value, null when it is not strict JSON."""
    accept_repeated_keys(SparkSession.active())
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
