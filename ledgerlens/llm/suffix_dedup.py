"""Removing byte strings that occur earlier in the corpus, by suffix arrays.

Two equal strings of ``width`` bytes have the same rarest 32-byte gram (that of
the lowest hash) at the same offset.  The strings of a document that share such
an anchor form one stretch of text, and all stretches with equal anchors meet in
one shard.  There a suffix array, built by induced sorting, puts equal strings
next to each other, and permuted common prefixes tell where 100 bytes agree; the
earliest of each run stays, all others are cut.

Identical stretches are folded before that: of each, only the earliest sends its
text, and of that only the strings whose half, left or right of the anchor, is
found in another text as well.

Where many documents go on differently after the same passage, one anchor has as
many unlike stretches as there are such documents.  A sample of the texts tells
these anchors.  Their strings are compared one by one, by a hash of their whole
content, which also deals them to the shards, so that no shard gathers them all.
What the sample misses costs balance and changes no result.

Documents are dealt to blocks
by ranges of doc_id, so that "earlier" means a lower block or an earlier place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import NO_ID, map_batches, texts, utf8
from ledgerlens.llm.window_dedup import BASES, rolling_hashes
from ledgerlens.operators.ranking import ordered_buckets

GRAM = 32
SLICE = 1 << 20  # starts looked at together
SAMPLED = 64  # one text in so many is searched for crowded anchors
CROWDED = 8  # unlike stretches in the sample from which an anchor counts as crowded
SLOT_BITS = 24  # crowded anchors are marked by their highest bits
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
COPY, LEFT, RIGHT = 1, 2, 4  # what other stretches share with one: all of it, or half a string


def suffix_array(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Positions of all suffixes in sorted order, in linear time.

    Suffixes are smaller (S) or larger (L) than the next one.  The substrings
    between leftmost smaller suffixes are sorted by inducing and named; if names
    repeat, the sequence of names is sorted by recursion.  Their order then
    induces that of all suffixes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    rises = np.r_[text[run_ends] < text[run_ends + 1], False]  # the last suffix is larger than the empty one
    smaller = np.repeat(rises, np.diff(np.r_[-1, run_ends, n - 1]))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    induce = _induced_by_bucket if alphabet <= 256 else _induced_one_by_one
    if len(leftmost) > 1:
        ends = np.full(n, -1)
        ends[leftmost] = np.r_[leftmost[1:], n]
        order = induce(text, alphabet, smaller, leftmost)
        order = order[ends[order] >= 0]
        data, width = text.tobytes(), text.itemsize
        pieces = [data[i:j] for i, j in zip((order * width).tolist(), ((ends[order] + 1) * width).tolist())]
        # A piece that ends the text is unlike any other.
        new = np.array([a != b for a, b in zip(pieces, pieces[1:])]) | (ends[order[1:]] == n) | (ends[order[:-1]] == n)
        names = np.zeros(n, np.int32)
        names[order] = np.r_[0, np.cumsum(new)]
        leftmost = order if new.all() else leftmost[suffix_array(names[leftmost], int(new.sum()) + 1)]
    return induce(text, alphabet, smaller, leftmost)


def _bucket_stops(text: np.ndarray, alphabet: int) -> np.ndarray:
    return np.cumsum(np.bincount(text, minlength=alphabet))


def _induced_by_bucket(text: np.ndarray, alphabet: int, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the sorted ``seeds`` (leftmost smaller ones)
    induce.  What one bucket induces is dealt out together; what falls into the
    same bucket again follows as its next part."""
    stops = _bucket_stops(text, alphabet)
    starts = np.r_[0, stops[:-1]]
    found = np.zeros(len(text), np.int64)

    def deal(suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes into their buckets, from ``free`` on up or down."""
        keys = text[suffixes]
        order = np.argsort(keys, kind="stable")
        counts = np.bincount(keys, minlength=alphabet)
        rank = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        found[np.repeat(free, counts) + step * rank] = suffixes[order]
        free += step * counts

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[smaller[previous] == kind]

    by_key = seeds[np.argsort(text[seeds], kind="stable")]
    seed_stops = _bucket_stops(text[seeds], alphabet)
    free = starts.copy()
    deal(np.array([len(text) - 1]), free, 1)
    for c in range(alphabet):
        at = starts[c]
        while at < free[c]:
            part, at = found[at:free[c]], free[c]
            deal(before(part, False), free, 1)
        own = by_key[seed_stops[c - 1] if c else 0:seed_stops[c]]
        if len(own):
            deal(own - 1, free, 1)
    larger_stops, free = free, stops - 1
    for c in range(alphabet - 1, -1, -1):
        at = stops[c] - 1
        while at > free[c]:
            part, at = found[free[c] + 1:at + 1][::-1], free[c]
            deal(before(part, True), free, -1)
        if starts[c] < larger_stops[c]:
            deal(before(found[starts[c]:larger_stops[c]][::-1], True), free, -1)
    return found


def _induced_one_by_one(text: np.ndarray, alphabet: int, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The same for names, whose buckets are many and small."""
    stops = _bucket_stops(text, alphabet)
    starts = np.r_[0, stops[:-1]].tolist()
    stops = stops.tolist()
    n, keys = len(text), text.tolist()
    # The key of the suffix before each one, if that is larger or smaller; else -1.
    larger_before = np.r_[-1, np.where(smaller, -1, text)[:-1]].tolist()
    smaller_before = np.r_[-1, np.where(smaller, text, -1)[:-1]].tolist()
    found = [-1] * n
    free = stops[:]
    for i in seeds[::-1].tolist():
        c = keys[i]
        free[c] -= 1
        found[free[c]] = i
    free = starts[:]
    c = keys[n - 1]
    found[free[c]] = n - 1
    free[c] += 1
    for i in found:
        if i > 0 and (c := larger_before[i]) >= 0:
            found[free[c]] = i - 1
            free[c] += 1
    free = stops[:]
    for at in range(n - 1, -1, -1):
        i = found[at]
        if i > 0 and (c := smaller_before[i]) >= 0:
            free[c] -= 1
            found[free[c]] = i - 1
    return np.array(found)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of a byte text, how much its suffix shares with the one
    before it in ``order``.  Where the bytes in front of both are equal too, that
    is one less than at the position before; only the others are compared."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    later = np.flatnonzero(before[1:] > 0) + 1
    follows[later] = text[later - 1] == text[before[later] - 1]
    heads = np.flatnonzero(~follows)
    lengths = np.zeros(len(heads), np.int64)
    eights = np.ndarray((n + 1,), "<u8", text.tobytes() + bytes(8), strides=(1,))
    alive = np.flatnonzero(before[heads] >= 0)
    a, b = heads[alive], before[heads[alive]]
    while len(alive):
        unlike = eights[a] ^ eights[b]
        lowest = unlike & (~unlike + np.uint64(1))
        lengths[alive] += np.where(unlike == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        go_on = (unlike == 0) & (np.maximum(a, b) + 8 <= n)
        alive, a, b = alive[go_on], a[go_on] + 8, b[go_on] + 8
    lengths = np.minimum(lengths, n - np.maximum(heads, before[heads]))
    group = np.cumsum(~follows) - 1
    return lengths[group] - (np.arange(n) - heads[group])


def repeated_starts(stretches: list[bytes], width: int) -> np.ndarray:
    """For every start of a ``width``-byte string in the stretches, one after the
    other: whether an equal string starts at an earlier one."""
    text = np.frombuffer(b"\xff".join(stretches) + b"\xff", np.uint8)  # no byte of UTF-8
    ordered = suffix_array(text, 256)
    run = np.cumsum(common_prefixes(text, ordered)[ordered] < width)  # equal strings are one run
    run, ordered = np.divmod(np.sort(run * len(text) + ordered), len(text))
    later = np.zeros(len(text), bool)
    later[ordered[1:]] = run[1:] == run[:-1]
    own = np.concatenate([np.arange(len(s) + 1) <= len(s) - width for s in stretches])
    return later[own]


class Stretches:
    """A block's documents in the order of doc_id, and their stretches: strings
    that start at ``first`` .. ``last`` share the anchor hash ``anchor``.  Over
    anchors marked in the bits ``crowded`` every string is a stretch of its own,
    and its content stands for the anchor."""

    def __init__(self, table: pa.Table, width: int, buckets: int, crowded: np.ndarray | None = None) -> None:
        self.crowded = crowded
        order = np.argsort(table["doc_id"].fill_null(NO_ID).to_numpy(), kind="stable")
        self.table = table.take(pa.array(order))
        self.texts = [t for chunk in self.table["text"].chunks for t in utf8(chunk)]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.width, self.half = width, (width - GRAM) // 2
        parts = [self._slice(at) for at in range(0, len(self.data), SLICE)]
        none = np.zeros(0, np.int64)
        self.first, self.last, self.place, self.anchor, self.content, self.halves = (
            np.concatenate(p) for p in (zip(*parts) if parts else [[none]] * 3 + [[none.astype(np.uint64)]] * 3))
        _, distinct = np.unique(self.content, return_index=True)
        self.is_copy = np.ones(len(self.first), bool)
        self.is_copy[distinct] = False
        self.bucket = ((self.anchor >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)

    def _slice(self, at: int) -> tuple[np.ndarray, ...]:
        width = self.width
        piece = self.data[at:at + SLICE + width - 1]
        ends = np.cumsum(self.sizes)
        ids = np.searchsorted(ends, np.arange(at, at + max(0, len(piece) - width + 1)), "right")
        starts = np.flatnonzero(np.arange(at, at + len(ids)) + width <= ends[ids])
        if not len(starts):
            return tuple(np.zeros(0, t) for t in [np.int64] * 3 + [np.uint64] * 3)
        values = _BYTE_VALUES[piece]
        grams = rolling_hashes(values, GRAM, BASES[0])
        # Lowest hash in each string, leftmost of equals: hash above, place below.
        lowest = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        reach, span = 1, width - GRAM + 1
        while 2 * reach <= span:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if reach < span:
            lowest = np.minimum(lowest[:len(lowest) - span + reach], lowest[span - reach:])
        anchor = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)]
        new = np.flatnonzero(begins)
        alone = self._is_crowded(grams[anchor[new]])
        if alone.any():
            alone = np.repeat(alone, np.diff(np.r_[new, len(starts)]))
            new = np.flatnonzero(begins | alone)
            alone = alone[new]
        first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
        powers = np.full(len(values) + 1, pow(BASES[1], -1, 1 << 64), np.uint64)
        powers[0] = 1
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum(values * np.multiply.accumulate(powers)[:-1])]
        back = np.full(len(values) + 1, BASES[1], np.uint64)
        back[0] = 1
        back = np.multiply.accumulate(back)
        place = anchor[new]
        content = (sums[last + width] - sums[first]) * back[first] ^ grams[place] * np.uint64(BASES[0])
        # Every string over the anchor has its left or its right half; 32 bits of each
        # will do, as a false match only sends a string in vain.
        middle = place - self.half
        left = np.where(first <= middle, (sums[place + GRAM] - sums[np.maximum(middle, 0)]) * back[np.maximum(middle, 0)], content)
        right = np.where(last >= middle, (sums[np.minimum(middle + width, len(piece))] - sums[place]) * back[place], content)
        halves = left >> np.uint64(32) << np.uint64(32) | right >> np.uint64(32)
        return first + at, last + at, place + at, np.where(alone, content, grams[place]), content, halves

    def _is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        if self.crowded is None:
            return np.zeros(len(anchors), bool)
        slots = anchors >> np.uint64(64 - SLOT_BITS)
        return self.crowded[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0

    def contested(self, members: np.ndarray, fates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the strings that others may have too."""
        chosen = fates & (LEFT | RIGHT) > 0
        members, fates = members[chosen], fates[chosen]
        middle = self.place[members] - self.half
        first = np.where(fates & LEFT, self.first[members], np.maximum(self.first[members], middle + 1))
        last = np.where(fates & RIGHT, self.last[members], np.minimum(self.last[members], middle - 1))
        return first[first <= last], last[first <= last]

    def by_bucket(self) -> list[np.ndarray]:
        """For each bucket in use, its distinct stretches in order."""
        own = np.flatnonzero(~self.is_copy)
        own = own[np.argsort(self.bucket[own], kind="stable")]
        return np.split(own, np.flatnonzero(np.diff(self.bucket[own])) + 1) if len(own) else []


def crowded_anchors(docs: DataFrame, width: int = 100) -> np.ndarray:
    """Bits that mark the anchors with many unlike stretches, of a fixed size."""
    def stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Stretches(pa.Table.from_batches([batch]), width, 1)
        own = ~found.is_copy
        return pa.record_batch([pa.array(found.anchor[own].view(np.int64)), pa.array(found.content[own].view(np.int64))],
                               ["anchor", "content"])

    sample = texts(docs).where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    slots = (map_batches(sample, stretches, "anchor long, content long").distinct()
             .groupBy("anchor").count().where(F.col("count") >= CROWDED)
             .select(F.shiftrightunsigned("anchor", 64 - SLOT_BITS).cast("int").alias("slot")).distinct())
    marks = np.zeros(1 << SLOT_BITS, np.uint8)
    marks[slots.toArrow()["slot"].to_numpy()] = 1
    return np.packbits(marks, bitorder="little")


def remove_repeated_bytes(docs: DataFrame, width: int = 100, with_text: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining UTF-8 bytes) and, with ``with_text``, kept
    (those bytes; a cut can fall inside a character).

    A byte is removed when a string of ``width`` bytes over it also starts
    earlier: in a document of smaller doc_id, or before it in the same.  Strings
    never cross documents and are judged on the input, not on what is left.
    Null ids come before all others, rows that share an id count in the order
    they are met, null texts are empty.  There are as many blocks and shards as
    shuffle partitions."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_anchors(docs, width))
    ids = texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    blocks = ordered_buckets(ids, "doc_id", "block", n).select("doc_id", "text", F.col("block").cast("int").alias("block"))

    def announce(key: tuple, table: pa.Table) -> pa.Table:
        block = Stretches(table, width, n, crowded.value)
        packed = block.by_bucket()
        return pa.table({"bucket": pa.array([int(block.bucket[p[0]]) for p in packed], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
                         "anchors": pa.array([block.anchor[p].tobytes() for p in packed], pa.binary()),
                         "contents": pa.array([block.content[p].tobytes() for p in packed], pa.binary()),
                         "halves": pa.array([block.halves[p].tobytes() for p in packed], pa.binary())})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """What each stretch shares with others."""
        table = table.sort_by("block")
        sent = [np.frombuffer(b, np.uint64) for b in table["anchors"].to_pylist()]
        anchors = np.concatenate(sent)
        contents, halves = (np.concatenate([np.frombuffer(b, np.uint64) for b in table[c].to_pylist()])
                            for c in ("contents", "halves"))
        order = np.lexsort((contents, anchors))
        a, c = anchors[order], contents[order]
        fate = np.zeros(len(order), np.uint8)
        fate[order[1:][(a[1:] == a[:-1]) & (c[1:] == c[:-1])]] = COPY
        group = np.cumsum(np.r_[True, a[1:] != a[:-1]]) - 1
        first = fate[order] == 0
        several = order[first & (np.bincount(group[first])[group] > 1)]
        for flag, half in ((LEFT, halves[several] >> np.uint64(32)), (RIGHT, halves[several] & np.uint64(0xFFFFFFFF))):
            _, which, times = np.unique(anchors[several] ^ half * np.uint64(BASES[0]), return_inverse=True, return_counts=True)
            fate[several[times[which] > 1]] |= flag
        return pa.table({"block": table["block"], "bucket": table["bucket"], "fates": pa.array(
            [f.tobytes() for f in np.split(fate, np.cumsum([len(s) for s in sent])[:-1])], pa.binary())})

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Stretches(table, width, n, crowded.value)
        fates = dict(zip(answers["bucket"].to_pylist(), answers["fates"].to_pylist()))
        rows = []
        for members in block.by_bucket():
            bucket = int(block.bucket[members[0]])
            first, last = block.contested(members, np.frombuffer(fates[bucket], np.uint8))
            if len(first):
                rows.append((bucket, key[0].as_py(), [block.data[i:j + width].tobytes()
                                                      for i, j in zip(first.tolist(), last.tolist())]))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"bucket": pa.array(columns[0], pa.int32()), "block": pa.array(columns[1], pa.int32()),
                         "stretches": pa.array(columns[2], pa.list_(pa.binary()))})

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sent = table["stretches"].to_pylist()
        later = repeated_starts([s for stretches in sent for s in stretches], width)
        sizes = [sum(len(s) - width + 1 for s in stretches) for stretches in sent]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "later": pa.array(
            [np.packbits(b).tobytes() for b in np.split(later, np.cumsum(sizes)[:-1])], pa.binary())})

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Stretches(table, width, n, crowded.value)
        by_bucket = {b: (f, l) for b, f, l in zip(*(answers[c].to_pylist() for c in ("bucket", "fates", "later")))}
        change = np.zeros(len(block.data) + 1, np.int32)

        def remove(first: np.ndarray, last: np.ndarray) -> None:
            np.add.at(change, first, 1)
            np.add.at(change, last + width, -1)

        remove(block.first[block.is_copy], block.last[block.is_copy])
        for members in block.by_bucket():
            fates, later = by_bucket[int(block.bucket[members[0]])]
            fates = np.frombuffer(fates, np.uint8)
            copies = members[fates == COPY]
            remove(block.first[copies], block.last[copies])
            first, last = block.contested(members, fates)
            if len(first):
                starts = np.concatenate([np.arange(i, j + 1) for i, j in zip(first.tolist(), last.tolist())])
                starts = starts[np.unpackbits(np.frombuffer(later, np.uint8), count=len(starts)).astype(bool)]
                remove(starts, starts)
        gone = np.cumsum(change[:-1]) > 0
        rows, start = [], 0
        for size in block.sizes.tolist():
            own = gone[start:start + size]
            kept = block.data[start:start + size][~own].tobytes()
            spans = int(np.count_nonzero(np.diff(own.view(np.int8), prepend=0) == 1))
            rows.append((size, size - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            start += size
        columns = list(zip(*rows)) or [()] * 5
        out = {"doc_id": block.table["doc_id"], "n_bytes": pa.array(columns[0], pa.int64()),
               "n_removed": pa.array(columns[1], pa.int64()), "n_spans": pa.array(columns[2], pa.int64()),
               "kept_sha256": pa.array(columns[3], pa.string())}
        if with_text:
            out["kept"] = pa.array(columns[4], pa.binary())
        return pa.table(out)

    grouped = blocks.groupBy("block")
    announced = grouped.applyInArrow(announce, "bucket int, block int, anchors binary, contents binary, halves binary")
    fates = announced.groupBy("bucket").applyInArrow(compare, "block int, bucket int, fates binary")
    sent = grouped.cogroup(fates.groupBy("block")).applyInArrow(send, "bucket int, block int, stretches array<binary>")
    later = sent.groupBy("bucket").applyInArrow(sort, "block int, bucket int, later binary")
    answers = fates.join(later, ["block", "bucket"], "left").select("block", "bucket", "fates", "later")
    schema = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
              + ", kept binary" * with_text)
    result = grouped.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
