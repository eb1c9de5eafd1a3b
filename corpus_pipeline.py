"""A text corpus from raw documents to token ids, in five stages.

Each stage takes all documents that the one before kept and returns the
documents that it keeps, with the columns of ``documents``; the last returns
their encoding.  Between stages the documents are written as Parquet and read
again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, exact_dedup, mixing, quality_rules, simhash
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table


def _rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents at the places of the scan that ``chosen`` (column row) lists."""
    own = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    placed = docs.select(own, F.monotonically_increasing_id().alias("row"))
    kept = placed.join(chosen.select("row"), "row", "left_semi")
    return kept.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; that of the largest doc_id."""
    return _rows(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that SimHash fingerprints link."""
    return _rows(docs, simhash.near_duplicates(docs, by_row=True).where("row = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each whole, as often as the weights of their sources ask for."""
    return mixing.take_mix(docs, whole_texts=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of what they decode to."""
    return byte_bpe.encode_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table.  The stages' tables go to a
    fresh folder under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    out = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
