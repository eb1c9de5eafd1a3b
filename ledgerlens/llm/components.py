"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _pointed(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Replace each edge (u, v) by (v, smallest neighbour of u)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("centre"), F.least("u", "least").alias("least"))
    joined = edges.join(smallest, edges["u"] == smallest["centre"])
    if keep_larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            smallest.select(F.col("centre").alias("u"), F.col("least").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node
    that has a link (columns a, b) to another.

    Alternates two steps until the edges stay as they are: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours too.
    This takes a number of steps that grows with the logarithm of the longest
    chain.  Hubs are reduced by a partial ``min`` and joined back, so no task
    gathers a node's neighbours."""
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(_pointed(_pointed(both, True), False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
