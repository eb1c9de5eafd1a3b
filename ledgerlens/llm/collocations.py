"""Phrases whose words go together more often than their parts apart.

Counts of all phrases up to ``longest`` words come from counts of the longest ones
alone.  Every word starts one window: the word and the next ones of its piece as
columns, null where the piece ends.  Distinct windows are counted once, and a ROLLUP
over the columns sums them for each shorter beginning, which is how often that phrase
occurs.

A phrase can't be more frequent than any part of it, and most pairs of words are rare.
So pairs are counted first, by hash, then the triples of frequent pairs, and windows
end where a rare one begins.  That changes no count that matters and leaves far fewer
windows.  The filters of frequent pairs and triples have a fixed size; a rare one that
they let pass only costs rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import parts, utf8
from ledgerlens.llm.word_buffers import WordBuffer, split_words
from ledgerlens.session import materialize

GAPS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase crosses these
BUCKETS = 1 << 27  # bits of the filter
_BITMAP_BITS = 32_768  # that Spark's bitmap functions put into one value
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass
class _Texts:
    """Words of some texts: a code and a hash per word, the word of each code, a code
    for each word's language, and whether no break lies between a word and the next."""

    words: WordBuffer
    codes: np.ndarray
    hashed: np.ndarray
    vocabulary: pa.Array
    lang: np.ndarray
    linked: np.ndarray


def _read(part: pa.RecordBatch) -> _Texts:
    words = split_words([t.translate(_LOWER) for t in utf8(part["text"])], GAPS, BREAKS)
    codes, vocabulary = words.codes()
    lang, names = pd.factorize(np.array(part["lang"].to_pylist(), object))
    lang = lang[words.text]
    hashed = pd.util.hash_array(np.array(vocabulary.to_pylist(), object), categorize=False)
    salt = pd.util.hash_array(names, categorize=False)
    return _Texts(words, codes, hashed[codes] + salt[lang], vocabulary, lang, words.piece[1:] == words.piece[:-1])


def _phrases(read: _Texts, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of two words, three words and so on, one size more than there are
    ``filters``: the hash of the phrase that each word starts, and whether it lies
    within a piece and all its parts, and it itself if its size has a filter, are
    frequent."""
    hashed, able = read.hashed, read.linked
    for size in range(2, len(filters) + 3):
        hashed = hashed[:-1] * _MIXER ^ read.hashed[size - 1:]
        if size > 2:
            able = able[:-1] & able[1:]
        if size < len(filters) + 2:
            bucket = hashed % np.uint64(BUCKETS)
            able = able & (filters[size - 2][bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield hashed, able


def _frequent(docs: DataFrame, least: int, filters: list[np.ndarray]) -> np.ndarray:
    """The filter for the next size of phrases, one bit per hash bucket, packed: does a
    phrase in it occur ``least`` times?  The driver receives these bits only, 16 MB at
    most."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                *_, (hashed, able) = _phrases(_read(part), shared.value)
                phrase, n = np.unique(hashed[able], return_counts=True)
                yield pa.record_batch([pa.array(phrase.view(np.int64)), pa.array(n, pa.int64())], ["phrase", "n"])

    counts = docs.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    bucket = F.col("phrase").bitwiseAND(F.lit(BUCKETS - 1))
    rows = (counts.where(F.col("n") >= least)
            .groupBy(F.floor(bucket / _BITMAP_BITS).alias("block"))
            .agg(F.bitmap_construct_agg(bucket % _BITMAP_BITS).alias("bits")).collect())
    bits = np.zeros(BUCKETS // 8, np.uint8)
    for row in rows:
        bits[row.block * _BITMAP_BITS // 8:][:_BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _windows(docs: DataFrame, filters: list[np.ndarray], longest: int) -> DataFrame:
    """Distinct windows per language with their number: w1 to w``longest``, null behind
    the end of the piece or where a rare phrase begins."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    columns = [f"w{i + 1}" for i in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                read = _read(part)
                codes, vocabulary, size = read.codes, read.vocabulary, len(read.codes)
                if not size:
                    continue
                window = read.lang * len(vocabulary) + codes
                ahead = [codes]
                for i, (_, able) in zip(range(1, longest), _phrases(read, shared.value)):
                    ahead.append(np.full(size, -1, np.int64))
                    ahead[i][:len(able)] = np.where(able, codes[i:], -1)
                    window = pd.factorize(window)[0] * (len(vocabulary) + 1) + ahead[i] + 1
                _, first, n = np.unique(window, return_index=True, return_counts=True)
                names = pa.array(part["lang"].to_pylist(), pa.string())
                yield pa.record_batch(
                    [names.take(pa.array(read.words.text[first])),
                     *[vocabulary.take(pa.array(a[first], pa.int64(), mask=a[first] < 0)).cast(pa.binary()).cast(pa.string())
                       for a in ahead], pa.array(n, pa.int64())], ["lang", *columns, "n"])

    schema = ", ".join(["lang string", *[f"{c} string" for c in columns], "n long"])
    return docs.mapInArrow(run, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _inside(words: Column, size: int) -> Column:
    """The phrases of ``size`` words within a longer one."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(F.size(words) > size, F.transform(starts, lambda i: _phrase(F.slice(words, i + 1, size)))) \
            .otherwise(F.array().cast("array<string>"))


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """lang, words (array) and n of every phrase of up to ``longest`` words that occurs
    at least ``least`` times in its language, overlaps included, and one row per
    language with an empty array for the number of all its words."""
    docs = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))
    filters: list[np.ndarray] = []
    while len(filters) < longest - 2:
        filters.append(_frequent(docs, least, filters))
    columns = [f"w{i + 1}" for i in range(longest)]
    rolled = (_windows(docs, filters, longest)
              .rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out")))
    # The columns summed over are the last ones; a phrase has a word in each of the others.
    size = longest - F.bit_count("left_out").cast("int")
    words = F.array_compact(F.array(*columns))
    return (rolled.withColumn("words", words).where((size >= 0) & (F.size("words") == size))
            .where((size == 0) | (F.col("n") >= least)).select("lang", "words", "n"))


def find_collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000,
                      covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language: lang, rank,
    phrase, a (its occurrences), l and r (those of its two parts), n (all words of the
    language) and score, floor(2000000 * a / (l + r)).

    A phrase is cut where its score is lowest, first such place.  Phrases that occur
    fewer than ``least`` times are left out, as are those that lie inside a longer one
    which occurs at least ``covered_percent`` as often.  Order: score, then a, both
    falling, then the phrase by its bytes.  Upper-case A-Z count as lower case, null
    texts are empty, a null language is ``und``.  Each row of ``docs`` counts, repeated
    ones too; other columns are ignored; an empty table gives no rows."""
    counted = materialize(count_phrases(docs, longest, least))
    phrases = counted.where(F.size("words") > 0)
    found = phrases.where(F.size("words") > 1).select("lang", "words", _phrase(F.col("words")).alias("phrase"),
                                                      F.col("n").alias("a"))

    # Every longer phrase names the phrases inside it.
    within = F.flatten(F.array(*[_inside(F.col("words"), size) for size in range(2, longest)],
                               F.array().cast("array<string>")))
    longer = found.select("lang", F.explode(within).alias("phrase"), F.col("a").alias("longer")) \
                  .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    found = (found.join(longer, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer"))

    parts = phrases.select("lang", _phrase(F.col("words")).alias("part"), F.col("n").alias("times"))
    cuts = found.select("lang", "phrase", "a", "words",
                        F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("part", _phrase(F.slice("words", 1, F.col("k"))))
            .join(parts.withColumnRenamed("times", "l"), ["lang", "part"])
            .withColumn("part", _phrase(F.slice("words", F.col("k") + 1, F.size("words"))))
            .join(parts.withColumnRenamed("times", "r"), ["lang", "part"]))
    # Whole numbers of 38 digits, and a division without remainder: nothing is rounded.
    score = F.expr("(cast(2000000 as decimal(18,0)) * cast(a as decimal(20,0))) div cast(l + r as decimal(20,0))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counted.where(F.size("words") == 0).select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
