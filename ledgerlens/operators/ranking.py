"""Distributed ranking, exact-size selection and running sums.

A global ``row_number()`` over an unpartitioned window sends every row to one
task.  The helpers here never do: rows are split into buckets whose order
agrees with the wanted order, each bucket is ranked by its own task, and a
bucket's offset is the running total over the bucket counts, a table whose size
is bounded by the number of buckets (so broadcasting it is safe at any scale).

* ``hash_rank``       uniform, seed-reproducible order (sampling, splits); the
                      hash prefix is the bucket, so buckets are balanced.
* ``split_by_hash``   the first k rows of that order, without ranking the rest.
* ``rank_by_number``  ascending order of a numeric column; buckets come from
                      approximate quantiles collected once to the driver.
* ``sequence_keys``   ascending order of any sortable columns; Spark's range
                      partitioner sorts globally, the sorted rows are
                      checkpointed to the shared checkpoint folder, and
                      per-partition counts give the offsets.
* ``keys_by_group``   keys in the order of a group's name and a place in the group;
                      only the names are sorted globally.
* ``bucket_positions`` running position and running sums within a bucketing.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, materialize

HASH_BUCKET_HEX_DIGITS = 3  # 16**3 = 4096 buckets for hash ranking
_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def times_fraction(n: Column, fraction: float) -> Column:
    """n * fraction in exact decimal arithmetic, so that floor and ceil of
    the product are those of the written fraction (0.2 * 15 is 3, not
    3.0000000000000004)."""
    return n.cast("decimal(20,0)") * F.lit(Decimal(repr(float(fraction))))


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """md5 hex of '<seed>:<key>' where key joins the key columns with ':'.

    The same function is easy to state in SQL (md5(seed || ':' || key)), so an
    independent engine can reproduce every draw."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    key = parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def _offsets(totals: DataFrame, bucket_col: str, count_cols: Sequence[str]) -> DataFrame:
    """Exclusive running totals over a small table with one row per bucket."""
    w = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    out = totals
    for c in count_cols:
        out = out.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(w), F.lit(0)))
    return out


def bucket_positions(df: DataFrame, bucket_col: str, order_cols: Sequence[Column | str],
                     pos_col: str = "pos", sum_cols: Sequence[str] = (),
                     cum_prefix: str = "cum_") -> DataFrame:
    """Add the 1-based position of each row in the global order
    (bucket_col, *order_cols) and, for each of ``sum_cols``, the running sum up
    to and including the row.  ``bucket_col`` must agree with the order."""
    w = Window.partitionBy(bucket_col).orderBy(*order_cols)
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    for c in sum_cols:
        ranked = ranked.withColumn(f"_cs_{c}", F.sum(c).over(wr))
    totals = df.groupBy(bucket_col).agg(  # of the input, so that nothing is sorted for them
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    offsets = _offsets(totals, bucket_col, ["_n"] + [f"_t_{c}" for c in sum_cols])
    offsets = offsets.select(bucket_col, "_n_before", *[f"_t_{c}_before" for c in sum_cols])
    out = ranked.join(F.broadcast(offsets), bucket_col)
    out = out.withColumn(pos_col, F.col("_n_before") + F.col("_rn"))
    for c in sum_cols:
        out = out.withColumn(f"{cum_prefix}{c}", F.col(f"_t_{c}_before") + F.col(f"_cs_{c}"))
    drop = ["_rn", "_n_before"] + [f"_cs_{c}" for c in sum_cols] + [f"_t_{c}_before" for c in sum_cols]
    return out.drop(*drop)


def hash_rank(df: DataFrame, key_cols: Sequence[str], seed: int | str,
              rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..n in the order of seeded_hash(seed, keys), ties by keys.

    The order depends only on the seed and the key values, never on
    partitioning or input order."""
    hashed = (df.withColumn("_h", F.coalesce(seeded_hash(seed, *key_cols), F.lit("g")))  # null keys last
              .withColumn("_hb", F.substring("_h", 1, HASH_BUCKET_HEX_DIGITS)))
    ranked = bucket_positions(hashed, "_hb", ["_h", *key_cols], pos_col=rank_col)
    return ranked.drop("_h", "_hb")


def ordered_buckets(df: DataFrame, col: str, bucket_col: str = "_ob",
                    n_buckets: int = 256) -> DataFrame:
    """Add a bucket number that never decreases as ``col`` increases.

    Split points are approximate quantiles of ``col``: a bounded list of
    ``n_buckets`` numbers computed by one aggregation and passed back as
    literals, so the bucketing is fixed for every later evaluation."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.select(F.col(col).cast("double").alias("_q")).where(
        F.col("_q").isNotNull() & ~F.isnan("_q")).approxQuantile("_q", probs, 1.0 / (4 * n_buckets))
    inner = sorted(set(q for q in qs if q not in (float("inf"), float("-inf"))))
    splits = [float("-inf")] + (inner or [0.0]) + [float("inf")]
    staged = df.withColumn("_bq", F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bq", outputCol=bucket_col,
                     handleInvalid="keep").transform(staged)
    return out.drop("_bq")


def range_buckets(df: DataFrame, col: str, low: int, high: int, bucket_col: str = "_ob",
                  n_buckets: int = 256) -> DataFrame:
    """Buckets of equal width over a known value range [low, high]; no pass
    over the data is needed to place them."""
    width = max(1, -(-(high - low + 1) // n_buckets))
    return df.withColumn(bucket_col, F.floor((F.col(col) - F.lit(low)) / F.lit(width)))


def rank_by_number(df: DataFrame, col: str, rank_col: str, start: int | Column = 1,
                   n_buckets: int = 256, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Dense keys start, start+1, ... in ascending order of a numeric column
    holding distinct values.  With ``bounds`` (the range the values lie in,
    such as the line keys of one load) the buckets are fixed ranges;
    otherwise they come from approximate quantiles."""
    if bounds is not None:
        bucketed = range_buckets(df, col, bounds[0], bounds[1], "_ob", n_buckets)
    else:
        bucketed = ordered_buckets(df, col, "_ob", n_buckets)
    ranked = bucket_positions(bucketed, "_ob", [col], pos_col="_pos")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranked.withColumn(rank_col, (start_col + F.col("_pos") - 1).cast("long"))
            .drop("_ob", "_pos"))


def sequence_keys(df: DataFrame, order_cols: Sequence[str], key_col: str,
                  start: int | Column = 1) -> DataFrame:
    """Dense keys start, start+1, ... in the global order of ``order_cols``
    (which should identify rows uniquely).

    Spark's sort range-partitions the rows, so a hot value of the first order
    column is still spread over tasks by the later ones.  The sorted rows are
    checkpointed (to the shared checkpoint folder) so that the partition
    boundaries are fixed before the per-partition counts are taken; the result
    is read back from that checkpoint and survives lost executors."""
    keyed, _ = sequence_keys_counted(df, order_cols, key_col, start)
    return keyed


def sequence_keys_counted(df: DataFrame, order_cols: Sequence[str], key_col: str,
                          start: int | Column = 1) -> tuple[DataFrame, int]:
    """``sequence_keys`` and the number of rows keyed.

    The per-partition row counts (one number per partition of the sort) become
    a table of offsets, which is joined by partition."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftrightunsigned(F.col("_mid"), _PARTITION_SHIFT)
    per_partition = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets, total = [], 0
    for p, n in sorted(per_partition.collect()):
        offsets.append((p, total))
        total += n
    before = spark.createDataFrame(offsets, "_pid long, _before long")
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mid") - F.shiftleft(pid, _PARTITION_SHIFT)
    keyed = (ordered.withColumn("_pid", pid).join(F.broadcast(before), "_pid")
             .withColumn(key_col, (start_col + F.col("_before") + local).cast("long"))
             .drop("_mid", "_pid", "_before"))
    return keyed, total


def keys_by_group(df: DataFrame, group: str, place: str, key_col: str, start: int = 1) -> tuple[DataFrame, int]:
    """``df`` with dense keys start, start+1, ... in the order of (group, place), null
    groups first, and the number of rows.

    Rows are counted per group and the counts added up in the order of the groups'
    names, so no row but a name and its count is sorted globally.  Within a group rows
    are numbered by place in one task: meant for groups such as the lines of a file."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    ordered = materialize(sizes.orderBy(group).withColumn("_stretch", F.spark_partition_id()))
    total = ordered.agg(F.sum("_n")).first()[0] or 0
    before = (bucket_positions(ordered, "_stretch", [group], "_pos", ["_n"]).where(F.col(group).isNotNull())
              .select(group, (F.col("cum__n") - F.col("_n")).alias("_before")))
    numbered = df.withColumn("_in_group", F.row_number().over(Window.partitionBy(group).orderBy(place)))
    key = F.lit(start - 1) + F.coalesce("_before", F.lit(0)) + F.col("_in_group")  # nothing lies before null
    keyed = numbered.join(before, group, "left").withColumn(key_col, key.cast("long"))
    return keyed.select(*df.columns, key_col), total


def split_by_hash(df: DataFrame, key_cols: Sequence[str], seed: int | str, size: Column, flag: str) -> DataFrame:
    """Add ``flag``: is the row among the first ``size`` (a scalar Column) in the order
    of ``hash_rank``?

    Rows are counted per stretch of the hash order; only the stretch in which the last
    chosen row lies, one in 4096, is sorted.  The others are chosen or not as a whole."""
    hashed = (df.withColumn("_h", F.coalesce(seeded_hash(seed, *key_cols), F.lit("g")))
              .withColumn("_hb", F.substring("_h", 1, HASH_BUCKET_HEX_DIGITS)))
    counts = _offsets(hashed.groupBy("_hb").agg(F.count(F.lit(1)).alias("_n")), "_hb", ["_n"])
    last = counts.where(F.col("_n_before") < size).agg(F.max(F.struct("_hb", "_n_before")).alias("_last"))
    edge = F.coalesce(last.select("_last._hb").scalar(), F.lit(""))
    wanted = size - last.select("_last._n_before").scalar()
    place = F.row_number().over(Window.partitionBy("_hb").orderBy("_h", *key_cols))
    whole = hashed.where(F.col("_hb") != edge).withColumn(flag, F.col("_hb") < edge)
    cut = hashed.where(F.col("_hb") == edge).withColumn(flag, place <= wanted)
    return whole.unionByName(cut).drop("_h", "_hb")
