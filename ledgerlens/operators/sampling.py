"""Document listing, exact-size sampling, naming and format assignment.

Exact sizes come from a seeded hash order (``split_by_hash``): the draw depends on
the seed and the row key only, never on partitioning, and a larger fraction's
sample contains a smaller one's.  Sizes are scalar subqueries over the input,
so nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import file_stem, last_path_segment
from ledgerlens.operators.ranking import hash_rank, rank_by_number, split_by_hash, times_fraction

DOCUMENT_FORMATS = ["png", "pdf"]


def read_dataset_split(images: DataFrame, split: str) -> DataFrame:
    """Rows of one named split (exact, case-sensitive match)."""
    return images.where(F.col("split") == F.lit(split))


def list_documents(images: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Rows whose file name ends in one of ``formats`` in any letter case,
    named by the last path segment, with ``format`` in lower case (``path``
    is kept for ordering copies)."""
    formats = formats or DOCUMENT_FORMATS
    name = last_path_segment("path")
    ext = F.lower(F.regexp_extract(name, r"(?s)\.([^./]*)$", 1))
    return (images.withColumn("file_name", name).withColumn("format", ext)
            .where(F.col("format").isin(*formats)
                   & F.col("file_name").rlike(r"(?s)\.[^./]*$"))
            .select("image_id", "file_name", F.col("source").alias("origin"), "format",
                    "content", "path"))


def sample_size(df: DataFrame, fraction: float, min_rows: int) -> Column:
    """min(n, max(min_rows, floor(n * fraction))) as a scalar subquery."""
    n = F.count(F.lit(1))
    size = F.least(n, F.greatest(F.lit(min_rows).cast("long"),
                                 F.floor(times_fraction(n, fraction)).cast("long")))
    return df.agg(size).scalar()


def sample_exact(df: DataFrame, key: str = "image_id", fraction: float = 0.01, min_rows: int = 1,
                 seed: int = 42) -> DataFrame:
    """Exactly min(n, max(min_rows, floor(n * fraction))) rows, uniformly,
    without replacement; ``_rank`` is the row's place in the seeded order."""
    drawn = split_by_hash(df, [key], seed, sample_size(df.select(key), fraction, min_rows), "_drawn")
    return hash_rank(drawn.where("_drawn").drop("_drawn"), [key], seed, "_rank")


def name_documents(df: DataFrame, prefix: str = "", order_col: str = "image_id",
                   extension: str = "png") -> DataFrame:
    """'<prefix><i>.<extension>' with i counting from 0 in ``order_col`` order."""
    ranked = rank_by_number(df, order_col, "_i", start=0)
    return ranked.withColumn("file_name", F.concat(F.lit(prefix), F.col("_i").cast("string"),
                                                   F.lit(f".{extension}"))).drop("_i")


def split_formats(df: DataFrame, key: str = "image_id", seed: int = 42) -> DataFrame:
    """Exactly floor(n/2) rows get 'pdf', the rest 'png', by seeded hash."""
    half = df.select(key).agg(F.floor(F.count(F.lit(1)) / 2)).scalar()
    halved = split_by_hash(df, [key], f"{seed}:format", half, "_pdf")
    return halved.withColumn("format", F.when(F.col("_pdf"), "pdf").otherwise("png")).drop("_pdf")


def sample_source_documents(images: DataFrame, split: str = "train", fraction: float = 0.01,
                            prefix: str = "", seed: int = 42) -> DataFrame:
    """Draw exactly max(1, floor(n * fraction)) images of a split, number them
    0..k-1 in the seeded order, give the first floor(k/2) numbers 'pdf' and
    the rest 'png', and name them '<prefix><number>.<format>'.  ``images`` must
    be read from files or a checkpoint, so that a scan repeats."""
    # Only ids are ranked; the content of the drawn rows is fetched by their place in the listing.
    rows = read_dataset_split(images, split).withColumn("_row", F.monotonically_increasing_id())
    ids = rows.select("image_id", "_row")
    k = sample_size(ids, fraction, 1)
    drawn = (sample_exact(ids, "image_id", fraction, 1, seed).select("_row", "_rank")
             .join(rows.select("_row", "image_id", "content"), "_row"))
    number = F.col("_rank") - 1
    fmt = F.when(number < F.floor(k / 2), F.lit("pdf")).otherwise(F.lit("png"))
    return drawn.select(
        "image_id",
        F.concat(F.lit(prefix), number.cast("string"), F.lit("."), fmt).alias("file_name"),
        fmt.alias("format"), "content")


def union_sources(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Append remote listings after local ones, keeping duplicates; per stem
    count the copies and name the copy whose output survives: the last in
    (local before remote, then path) order."""
    both = (local.withColumn("_src", F.lit(0)).unionByName(remote.withColumn("_src", F.lit(1))))
    return survivors(both)


def survivors(docs: DataFrame) -> DataFrame:
    """Per stem of ``file_name``: copies and the last copy in (``_src``,
    path, image_id) order."""
    order = F.struct("_src", "path", "image_id")
    last = F.max_by(F.struct("image_id", "origin", "path"), order)
    agg = docs.withColumn("stem", file_stem("file_name")).groupBy("stem").agg(
        F.count(F.lit(1)).alias("copies"), last.alias("_s"))
    return agg.select("stem", "copies", F.col("_s.image_id").alias("survivor_image_id"),
                      F.col("_s.origin").alias("survivor_origin"),
                      F.col("_s.path").alias("survivor_path"))
