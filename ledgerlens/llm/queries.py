"""The text operators over the ``documents`` table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, chat_format, collocations, exact_dedup, masked_scoring, mixing, periodic_runs,
                            personal_data, quality_rules, simhash, suffix_dedup, token_counts, window_dedup)
from ledgerlens.sources.tables import read_table


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every text, and which exceed a context of 4096."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text as byte-level BPE ids, and decoded again."""
    return byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without the passages of 20 words seen before."""
    return window_dedup.remove_repeated_windows(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups that they link."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every text."""
    return quality_rules.measure_quality(read_table(spark, tables_dir, "documents"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is, token by token, to a network trained on all."""
    return masked_scoring.score_documents(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without the 100-byte strings seen before."""
    return suffix_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def repeating_passages(docs: DataFrame) -> DataFrame:
    """Per document how often passages repeat themselves within it, the run that
    repeats most, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """Conversations as training text, read back: their turns, and what the loss covers."""
    formatted = chat_format.format_conversations(records)
    whole = formatted.select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                             F.filter("pieces", lambda p: p["learnt"]).alias("learnt"))
    read = whole.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        chat_format.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(F.transform("learnt", lambda p: chat_format.unescape(p["text"])), "").alias("learnt"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars")
