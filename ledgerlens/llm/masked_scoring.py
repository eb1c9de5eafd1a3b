"""Scoring documents by masked pseudo-likelihood.

A small network predicts a token from the two before and the two after it.  The
sum of the log-probabilities it gives to all tokens of a document, each from its
own surroundings, is the document's score: text unlike the corpus scores low.

The network tells the most frequent words from each other and puts all others
into classes by their endings.  A word of a class has the probability of the
class times its own share of the class, by its count over all documents.  The
counts stay a Spark table, as long as the corpus has words.  Training covers all
documents too: every task trains a copy of the network on each token of its
share, masked once, and Spark averages the copies weighted by the tokens they saw.

Texts are split into words once.  What is kept of them, in the shared checkpoint
folder, is one row per part of a few megabytes of text: its distinct words, as
64-bit hashes, and the number of the word at each place.  Counting, training and
scoring all read those rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from ledgerlens.llm.common import parts, texts, utf8
from ledgerlens.llm.word_buffers import split_words
from ledgerlens.session import stored

FREQUENT = 192  # words with a token of their own
ENDINGS = 64  # tokens shared by all other words, by their last letters; a power of 2
TOKENS = FREQUENT + ENDINGS
OFFSETS = (-2, -1, 1, 2)
WIDTH = 24
BATCH = 1024
PARTS = "part long, doc_ids array<long>, lengths array<long>, words array<long>, times array<int>, places array<int>"
LOG_BITS, LOG_SCALE = 31, 1 << 25  # logarithms of counts (under 64) as whole numbers


@dataclass
class Network:
    """``before``: an embedding per side position and token (the last one stands
    for the edge of a text); ``after`` and ``bias``: the output layer."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 42) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (len(OFFSETS), TOKENS + 1, WIDTH)).astype(np.float32),
                   rng.normal(0, 0.1, (TOKENS, WIDTH)).astype(np.float32), np.zeros(TOKENS, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.before.ravel(), self.after.ravel(), self.bias])

    @classmethod
    def of(cls, flat: np.ndarray) -> Network:
        a, b = len(OFFSETS) * (TOKENS + 1) * WIDTH, TOKENS * WIDTH
        flat = flat.astype(np.float32)
        return cls(flat[:a].reshape(len(OFFSETS), TOKENS + 1, WIDTH), flat[a:a + b].reshape(TOKENS, WIDTH), flat[a + b:])

    def predict(self, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hidden layer, the odds of every token and their sum, from the tokens
        on both sides (one row per place)."""
        hidden = np.tanh(sum(self.before[k].take(sides[:, k], axis=0) for k in range(len(OFFSETS))))
        odds = hidden @ self.after.T
        odds += self.bias
        if (np.abs(self.after).sum(axis=1) + self.bias).max() > 80:  # else no odds are that high
            np.minimum(odds, 80, out=odds)
        np.exp(odds, out=odds)
        return hidden, odds, odds @ np.ones(TOKENS, np.float32)

    def learn(self, sides: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One gradient step on the masked tokens ``targets``."""
        hidden, error, total = self.predict(sides)
        step = np.float32(rate / len(targets))
        error *= (step / total)[:, None]
        error[np.arange(len(targets)), targets] -= step
        back = (error @ self.after) * (1 - hidden * hidden)
        self.after -= error.T @ hidden
        self.bias -= np.ones(len(targets), np.float32) @ error
        weights = back.ravel().astype(float)
        for k in range(len(OFFSETS)):
            cells = sides[:, k, None] * np.int64(WIDTH) + np.arange(WIDTH)
            moved = np.bincount(cells.ravel(), weights, minlength=self.before[k].size)
            self.before[k] -= moved.reshape(self.before[k].shape)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hashes of distinct words.  The lowest bits are the word's class, were it rare:
    a hash of its last three letters."""
    tails = pc.binary_slice(words, -3).dictionary_encode()
    classes = np.array([xxh32_intdigest(tail) % ENDINGS for tail in tails.dictionary.to_pylist()], np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words)).view(np.int64)
    return hashes & -ENDINGS | classes[tails.indices.to_numpy()]


def number_words(docs: DataFrame) -> DataFrame:
    """All texts as numbers, one row per part of them.

    part      the row number of its first document
    doc_ids, lengths   its documents and their lengths in words
    words     its distinct lower-cased words, hashed
    times     how often each occurs in the part
    places    the position in ``words`` of the word at each place, text after text"""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                buffer = split_words([text.lower() for text in utf8(part["text"])])
                places, words = buffer.codes()
                columns = [part["doc_id"], np.bincount(buffer.text, minlength=len(part)), hash_words(words),
                           np.bincount(places, minlength=len(words)).astype(np.int32), places.astype(np.int32)]
                yield pa.record_batch([part["row"][:1], *[pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns]],
                                      ["part", "doc_ids", "lengths", "words", "times", "places"])

    return stored(texts(docs, row=F.monotonically_increasing_id()).mapInArrow(run, PARTS), "numbered-words",
                  rows_per_group=2)


def count_words(numbered: DataFrame) -> DataFrame:
    """Every word of all documents: word and n."""
    each = numbered.select(F.inline(F.arrays_zip("words", "times")).alias("word", "n"))
    return stored(each.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame, n: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` most frequent words, ties by hash, and how often words of each
    class occur that are not among them."""
    top = counts.orderBy(F.desc("n"), "word").limit(n).collect()
    sizes = np.zeros(ENDINGS, np.int64)
    ending = F.col("word").bitwiseAND(ENDINGS - 1).alias("ending")
    for r in counts.groupBy(ending).agg(F.sum("n").alias("n")).collect():
        sizes[r["ending"]] = r["n"]
    for r in top:
        sizes[r["word"] % ENDINGS] -= r["n"]
    return np.array([r["word"] for r in top], np.int64), sizes


class Part:
    """One row of ``number_words`` as the network reads it.

    ``tokens`` has two of TOKENS, the edge of a text, around every text;
    ``places`` are the places of the words among them."""

    def __init__(self, batch: pa.RecordBatch, row: int, frequent: np.ndarray) -> None:
        def values(name: str) -> np.ndarray:
            return batch[name][row].values.to_numpy()

        words, self.lengths, self.numbers = values("words"), values("lengths"), values("places")
        order = np.argsort(frequent)
        near = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(frequent) - 1)]
        token = np.where(frequent[near] == words, near, FREQUENT + words % ENDINGS).astype(np.int16)
        self.places = np.arange(len(self.numbers)) + np.repeat(2 * np.arange(1, len(self.lengths) + 1), self.lengths)
        self.tokens = np.full(len(self.numbers) + 2 * len(self.lengths) + 2, TOKENS, np.int16)
        self.tokens[self.places] = token[self.numbers]

    def around(self, places: np.ndarray) -> np.ndarray:
        """The tokens on both sides, one row per place."""
        return np.stack([self.tokens[places + k] for k in OFFSETS], axis=1)


def train(numbered: DataFrame, frequent: np.ndarray, start: Network, rate: float = 2.0, seed: int = 42) -> Network:
    """One pass over all documents, in which every token is a target once; the
    order is drawn per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.of(start.flat()), 0
        rng = np.random.default_rng(seed)
        for batch in batches:
            for row in range(len(batch)):
                part = Part(batch, row, frequent)
                places = rng.permutation(part.places)
                for at in range(0, len(places), BATCH):
                    chosen = places[at:at + BATCH]
                    network.learn(part.around(chosen), part.tokens[chosen], rate)
                seen += len(places)
        if seen:
            yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([network.flat()], pa.list_(pa.float32()))],
                                  ["seen", "weights"])

    copies = numbered.select("lengths", "words", "places").mapInArrow(run, "seen long, weights array<float>")
    averaged = (copies.select("seen", F.posexplode("weights").alias("place", "weight")).groupBy("place")
                .agg((F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")).alias("weight")))
    weights = {r["place"]: r["weight"] for r in averaged.collect()}
    return Network.of(np.array([weights[i] for i in range(len(weights))])) if weights else start


def with_counts(numbered: DataFrame, counts: DataFrame) -> DataFrame:
    """``numbered`` with the logarithms of the counts, over all documents, of each part's
    words: ``known``, a list of numbers that hold a position in ``words`` and, in the
    last LOG_BITS, the logarithm.  Words that occur once are left out."""
    each = numbered.select("part", F.posexplode("words").alias("at", "word"))
    logs = counts.where("n > 1").select("word", F.round(F.log("n") * LOG_SCALE).cast("long").alias("log"))
    packed = F.shiftleft(F.col("at").cast("long"), LOG_BITS) + F.col("log")
    known = each.join(logs, "word").groupBy("part").agg(F.collect_list(packed).alias("known"))
    return numbered.select("part", "doc_ids", "lengths", "words", "places").join(known, "part", "left")


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, log_likelihood (summed over its tokens, 0
    for a text without words) and mean_log_likelihood (null for those).

    Null texts are empty.  Words are lower-cased and cut at white space."""
    numbered = number_words(docs)
    counts = count_words(numbered)
    frequent, sizes = vocabulary(counts)
    weights = docs.sparkSession.sparkContext.broadcast(train(numbered, frequent, Network.fresh()).flat())
    class_logs = np.r_[np.zeros(FREQUENT), np.log(np.maximum(sizes, 1))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.of(weights.value)
        for batch in batches:
            for row in range(len(batch)):
                part = Part(batch, row, frequent)
                own = np.zeros(len(batch["words"][row]))  # per word, the logarithm of its count
                if batch["known"][row].is_valid:
                    known = batch["known"][row].values.to_numpy()
                    own[known >> LOG_BITS] = (known & (1 << LOG_BITS) - 1) / LOG_SCALE
                found = np.zeros(len(part.places) + 1)
                for at in range(0, len(part.places), BATCH):
                    chosen = part.places[at:at + BATCH]
                    tokens = part.tokens[chosen]
                    _, odds, total = network.predict(part.around(chosen))
                    share = odds[np.arange(len(chosen)), tokens].astype(np.float64) / total
                    likely = np.log(np.maximum(share, 1e-30))
                    in_class = np.where(tokens < FREQUENT, 0, own[part.numbers[at:at + BATCH]] - class_logs[tokens])
                    found[at + 1:at + 1 + len(chosen)] = likely + in_class
                ends, sums = np.cumsum(part.lengths), np.cumsum(found)
                yield pa.record_batch([batch["doc_ids"][row].values, pa.array(part.lengths),
                                       pa.array(sums[ends] - sums[ends - part.lengths])],
                                      ["doc_id", "n_tokens", "log_likelihood"])

    scored = with_counts(numbered, counts).mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_tokens", F.lit(0)))
