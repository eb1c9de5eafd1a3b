"""Jobs over the scanned-image listing (table scan_images): splits, document
listing, exact samples, naming, format assignment and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import sampling as S
from ledgerlens.sources.tables import read_table
from ledgerlens.session import work_path

SEED = 42


STORED_DOCUMENT = "image_id long, file_name string, content binary, format string"


def name_prefix(split: str) -> str:
    """What the names of a split's documents start with."""
    return "test_" if split == "test" else ""


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scan_images")


def read_dataset_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """All rows of one split of the scanned-image dataset."""
    return S.read_dataset_split(_images(spark, tables_dir), split).select(
        "image_id", "split", "source", "path", "modification_time", "length", "content")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PNG and PDF documents from every store, named by their last path segment."""
    return S.list_documents(_images(spark, tables_dir)).select(
        "image_id", "file_name", "origin", "format", "content")


def sample_exact(spark: SparkSession, tables_dir: str, fraction: float = 0.01, min_rows: int = 1,
                 seed: int = SEED) -> DataFrame:
    """An exact-size seeded sample of the listing."""
    return S.sample_exact(_images(spark, tables_dir), "image_id", fraction, min_rows, seed).select(
        "image_id", "split", "path")


def name_documents(spark: SparkSession, tables_dir: str, split: str = "train",
                   prefix: str | None = None) -> DataFrame:
    """'<prefix><i>.png' per image of a split, i from 0 in image_id order."""
    prefix = name_prefix(split) if prefix is None else prefix
    rows = S.read_dataset_split(_images(spark, tables_dir), split).select("image_id")
    return S.name_documents(rows, prefix).select("image_id", "file_name")


def split_formats(spark: SparkSession, tables_dir: str, split: str = "train",
                  seed: int = SEED) -> DataFrame:
    """Half (rounded down) of a split's images as PDF, the rest PNG."""
    rows = S.read_dataset_split(_images(spark, tables_dir), split).select("image_id")
    return S.split_formats(rows, "image_id", seed).select("image_id", "format")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local and remote listings combined; per stem, the copy whose output
    survives."""
    docs = S.list_documents(_images(spark, tables_dir))
    local = docs.where(F.col("origin") != "remote")
    remote = docs.where(F.col("origin") == "remote")
    return S.union_sources(local, remote)


def sample_source_documents(spark: SparkSession, tables_dir: str, split: str = "train",
                            fraction: float = 0.01, prefix: str | None = None,
                            seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """The exact 1% sample of a split, named and assigned a format, stored
    as a table partitioned by format; returns the stored rows."""
    prefix = name_prefix(split) if prefix is None else prefix
    drawn = S.sample_source_documents(_images(spark, tables_dir), split, fraction, prefix, seed)
    out_dir = out_dir or work_path(spark, "documents")
    drawn.write.mode("overwrite").partitionBy("format").parquet(out_dir)
    stored = spark.read.schema(STORED_DOCUMENT).parquet(out_dir)
    return stored.select("image_id", "file_name", "format", "content")


def write_documents(spark: SparkSession, tables_dir: str, split: str = "train",
                    seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Store the drawn documents partitioned by format and read them back."""
    return sample_source_documents(spark, tables_dir, split, prefix="", seed=seed, out_dir=out_dir)


# ---------------------------------------------------------------- reference SQL

READ_DATASET_SPLIT_SQL = """
SELECT image_id, split, source, path, modification_time, length, content
FROM scan_images WHERE split = 'train'
"""

_NAMED = """
SELECT *, regexp_extract(path, '(?s)([^/]*)$', 1) AS file_name,
       lower(regexp_extract(regexp_extract(path, '(?s)([^/]*)$', 1), '(?s)\\.([^./]*)$', 1))
         AS format
FROM scan_images
"""

READ_DOCUMENTS_SQL = f"""
SELECT image_id, file_name, source AS origin, format, content
FROM ({_NAMED}) WHERE format IN ('png', 'pdf')
"""

NAME_DOCUMENTS_SQL = """
SELECT image_id, (row_number() OVER (ORDER BY image_id) - 1)::VARCHAR || '.png' AS file_name
FROM scan_images WHERE split = 'train'
"""

UNION_SOURCES_SQL = f"""
SELECT stem, count(*) AS copies,
       arg_max(image_id, (CASE WHEN origin = 'remote' THEN 1 ELSE 0 END, path, image_id))
         AS survivor_image_id,
       arg_max(origin, (CASE WHEN origin = 'remote' THEN 1 ELSE 0 END, path, image_id))
         AS survivor_origin,
       arg_max(path, (CASE WHEN origin = 'remote' THEN 1 ELSE 0 END, path, image_id))
         AS survivor_path
FROM (SELECT image_id, path, source AS origin,
             CASE WHEN regexp_matches(file_name, '(?s)^(.*[^.].*)\\.[^.]*$')
                  THEN regexp_extract(file_name, '(?s)^(.*[^.].*)\\.[^.]*$', 1)
                  ELSE file_name END AS stem
      FROM ({_NAMED}) WHERE format IN ('png', 'pdf'))
GROUP BY stem
"""

SPLIT_FORMATS_SQL = f"""
SELECT image_id, CASE WHEN r <= floor(n / 2) THEN 'pdf' ELSE 'png' END AS format FROM (
  SELECT image_id,
         row_number() OVER (ORDER BY md5('{SEED}:format:' || image_id::VARCHAR), image_id) AS r,
         count(*) OVER () AS n
  FROM scan_images WHERE split = 'train')
"""

SAMPLE_SOURCE_DOCUMENTS_SQL = f"""
WITH ranked AS (
  SELECT image_id, content,
         row_number() OVER (ORDER BY md5('{SEED}:' || image_id::VARCHAR), image_id) AS r,
         count(*) OVER () AS n
  FROM scan_images WHERE split = 'train'),
drawn AS (
  SELECT image_id, content, r - 1 AS number,
         CASE WHEN r - 1 < floor(least(n, greatest(1, floor(n * 0.01))) / 2) THEN 'pdf'
              ELSE 'png' END AS format
  FROM ranked WHERE r <= least(n, greatest(1, floor(n * 0.01))))
SELECT image_id, number::VARCHAR || '.' || format AS file_name, format, content FROM drawn
"""

WRITE_DOCUMENTS_SQL = SAMPLE_SOURCE_DOCUMENTS_SQL

SAMPLE_EXACT_SQL = f"""
SELECT image_id, split, path FROM (
  SELECT image_id, split, path,
         row_number() OVER (ORDER BY md5('{SEED}:' || image_id::VARCHAR), image_id) AS r,
         count(*) OVER () AS n
  FROM scan_images)
WHERE r <= least(n, greatest(1, floor(n * 0.01)))
"""
