"""Removing passages that occur earlier in the corpus.

Every window of ``width`` words gets a Rabin-Karp hash, and Spark brings equal
hashes together.  Documents are dealt to blocks by ranges of doc_id, so that
"earlier" means a lower block, or an earlier place within one.  A block sends
each of its distinct hashes once, packed by hash bucket; a bucket answers with
one bit per hash: whether it came more than once.  Equal hashes only make
windows suspects.  Of those the block sends a digest of the words themselves,
and learns which of them a lower block has too.  It then merges the repeated
windows into maximal runs of words and cuts them out.

A passage that a third of all documents share costs one hash and one digest per
window and block, and texts are shuffled once, whatever they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.common import NO_ID, texts, utf8
from ledgerlens.operators.ranking import ordered_buckets

DIGEST = 16  # bytes that stand for the words of a window
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have inverses modulo 2**64


class _WordNumbers(dict):
    """The words of a block, numbered as they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of each ``width`` consecutive values."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.uint64)

    def powers(of: int) -> np.ndarray:
        steps = np.full(n, of, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(pow(base, -1, 1 << 64)), out=sums[1:])
    return (sums[width:] - sums[:-width]) * powers(base)[:n - width + 1]


def _first_of_equals(windows: np.ndarray, places: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    """Which windows are the first with their words.  Equal hashes find the
    candidates, and the words at their places decide."""
    _, first, group = np.unique(windows, return_index=True, return_inverse=True)
    later = np.flatnonzero(first[group] != np.arange(len(windows)))
    here, there = places[later], places[first[group[later]]]
    unlike = np.zeros(len(later), bool)
    for k in range(width):
        unlike |= words[here + k] != words[there + k]
    if not unlike.any():
        return first
    # Other words under the same hash: these windows are told apart by their words alone.
    rows = words[here[unlike][:, None] + np.arange(width)]
    return np.sort(np.r_[first, later[unlike][np.unique(rows, axis=0, return_index=True)[1]]])


class Block:
    """The windows of a block's documents in the order (doc_id, text, place)."""

    def __init__(self, table: pa.Table, width: int, buckets: int, hash_bits: int = 64) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width = width
        numbers = _WordNumbers()
        found = [np.zeros(0, np.int32)]
        for text in self.texts():
            found.append(np.fromiter(map(numbers.__getitem__, text.split()), np.int32))
        self.n_words = np.array([len(f) for f in found[1:]], np.int64)
        words = np.concatenate(found)
        values = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))[words]
        ends = np.repeat(np.cumsum(self.n_words), self.n_words)
        whole = np.flatnonzero(np.arange(len(words)) + width <= ends)
        windows = rolling_hashes(values, width, BASES[0])[whole] if len(whole) else np.zeros(0, np.uint64)
        windows >>= np.uint64(64 - hash_bits)
        # The first place of each distinct window stands for it; all later ones are repeats.
        first = _first_of_equals(windows, whole, words, width)
        self.hashes, self.places = windows[first], whole[first]
        self.repeated = np.zeros(len(words) + 1, bool)
        self.repeated[whole] = True
        self.repeated[self.places] = False
        other = rolling_hashes(values, width, BASES[1])
        self.bucket = (other[self.places] >> np.uint64(20)) % np.uint64(buckets) if len(first) else np.zeros(0, np.uint64)

    def texts(self) -> Iterator[bytes]:
        for chunk in self.table["text"].chunks:
            yield from utf8(chunk)

    def digests(self, windows: np.ndarray) -> np.ndarray:
        """One row of DIGEST bytes for the words of each of these distinct windows."""
        order = np.argsort(self.places[windows])
        places = self.places[windows][order]
        ends = np.cumsum(self.n_words)
        upto = np.searchsorted(places, ends).tolist()
        found = bytearray()
        for text, start, i, j in zip(self.texts(), (ends - self.n_words).tolist(), [0, *upto], upto):
            words = text.split() if i < j else []
            for at in (places[i:j] - start).tolist():
                found += blake2b(b" ".join(words[at:at + self.width]), digest_size=DIGEST).digest()
        out = np.empty((len(windows), DIGEST), np.uint8)
        out[order] = np.frombuffer(found, np.uint8).reshape(-1, DIGEST)
        return out

    def by_bucket(self) -> list[np.ndarray]:
        """For each bucket in use, the distinct windows that belong to it."""
        order = np.argsort(self.bucket, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.bucket[order])) + 1) if len(order) else []

    def removed_words(self) -> np.ndarray:
        """Whether each word lies in a repeated window."""
        starts = np.flatnonzero(self.repeated)
        change = np.zeros(len(self.repeated) + self.width, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.width, -1)
        return np.cumsum(change)[:len(self.repeated) - 1] > 0


def _bits(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def remove_repeated_windows(docs: DataFrame, width: int = 20, with_text: bool = False,
                            hash_bits: int = 64) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 (of the kept words
    joined by spaces), n_spans (removed runs) and, with ``with_text``, kept_text.

    A word is removed when it lies in a window of ``width`` words that also
    starts earlier: in a document of smaller doc_id, or before it in the same.
    Windows are judged on the input, not on what is left.  Null ids come before
    all others, and rows that share an id count in the order of their texts.
    Null texts are empty.  Shorter hashes (``hash_bits``) give more suspects to
    look at and the same result.  There are as many blocks and buckets as shuffle
    partitions; choose those so that a partition's text fits a task."""
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    blocks = ordered_buckets(ids, "doc_id", "block", n).select("doc_id", "text", F.col("block").cast("int").alias("block"))

    def send(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table, width, n, hash_bits)
        packed = block.by_bucket()
        return pa.table({"bucket": pa.array([int(block.bucket[p[0]]) for p in packed], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
                         "hashes": pa.array([block.hashes[p].tobytes() for p in packed], pa.binary())})

    def suspect(key: tuple, table: pa.Table) -> pa.Table:
        """One bit per hash: whether it was sent more than once."""
        sent = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        together = np.concatenate(sent)
        order = np.argsort(together)
        equal = together[order[1:]] == together[order[:-1]]
        several = np.zeros(len(together), bool)
        several[order[1:]] = equal
        several[order[:-1]] |= equal
        bits = np.split(several, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "suspects": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    def describe(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, width, n, hash_bits)
        suspects = dict(zip(answers["bucket"].to_pylist(), answers["suspects"].to_pylist()))
        packed = [(b, p[_bits(suspects[b], len(p))]) for p in block.by_bucket() for b in [int(block.bucket[p[0]])]]
        packed = [(b, p) for b, p in packed if len(p)]
        digests = block.digests(np.concatenate([np.zeros(0, np.int64), *[p for _, p in packed]]))
        ends = np.cumsum([len(p) for _, p in packed]).tolist()
        return pa.table({"bucket": pa.array([b for b, _ in packed], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
                         "suspects": pa.array([suspects[b] for b, _ in packed], pa.binary()),
                         "digests": pa.array([digests[i:j].tobytes() for i, j in zip([0, *ends], ends)], pa.binary())})

    def confirm(key: tuple, table: pa.Table) -> pa.Table:
        """One bit per hash: whether a lower block has the same words."""
        table = table.sort_by("block")
        sent = [np.frombuffer(d, np.uint64).reshape(-1, 2) for d in table["digests"].to_pylist()]
        together = np.concatenate(sent)
        order = np.lexsort((together[:, 1], together[:, 0]))  # equal digests stay in the order of blocks
        known = np.zeros(len(together), bool)
        known[order[1:]] = (together[order[1:]] == together[order[:-1]]).all(axis=1)
        bits = []
        for suspects, own in zip(table["suspects"].to_pylist(), np.split(known, np.cumsum([len(s) for s in sent])[:-1])):
            among_all = _bits(suspects)
            among_all[among_all] = own
            bits.append(np.packbits(among_all).tobytes())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "known": pa.array(bits, pa.binary())})

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, width, n, hash_bits)
        known = dict(zip(answers["bucket"].to_pylist(), answers["known"].to_pylist()))
        for members in block.by_bucket():
            if bits := known.get(int(block.bucket[members[0]])):
                block.repeated[block.places[members]] |= _bits(bits, len(members))
        removed = block.removed_words()
        rows, start = [], 0
        for text, n_words in zip(block.texts(), block.n_words.tolist()):
            gone = removed[start:start + n_words]
            start += n_words
            words = text.split()
            kept = b" ".join([words[i] for i in np.flatnonzero(~gone)] if gone.any() else words)
            spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            rows.append((n_words, int(gone.sum()), hashlib.sha256(kept).hexdigest(), spans, kept if with_text else None))
        columns = list(zip(*rows)) or [()] * 5
        out = {"doc_id": block.table["doc_id"], "n_words": pa.array(columns[0], pa.int64()),
               "n_removed": pa.array(columns[1], pa.int64()), "kept_sha256": pa.array(columns[2], pa.string()),
               "n_spans": pa.array(columns[3], pa.int64())}
        if with_text:
            out["kept_text"] = pa.array(columns[4], pa.binary()).cast(pa.string())
        return pa.table(out)

    grouped = blocks.groupBy("block")
    hashes = grouped.applyInArrow(send, "bucket int, block int, hashes binary")
    suspects = hashes.groupBy("bucket").applyInArrow(suspect, "block int, bucket int, suspects binary")
    described = grouped.cogroup(suspects.groupBy("block")).applyInArrow(
        describe, "bucket int, block int, suspects binary, digests binary")
    answers = described.groupBy("bucket").applyInArrow(confirm, "block int, bucket int, known binary")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, n_spans long" + ", kept_text string" * with_text
    result = grouped.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
