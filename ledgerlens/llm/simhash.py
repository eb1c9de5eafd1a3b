"""Near-duplicate grouping by SimHash fingerprints compared bit by bit.

Fingerprints that differ in at most two of 64 bits agree on at least two of four
16-bit blocks, so all links are found among fingerprints that share one of the
six pairs of blocks.  Within such a bucket fingerprints are compared bit-sliced:
bit plane b holds bit b of many fingerprints side by side, one XOR per plane
compares 64 pairs at once, and carry-save counters add the differing bits up; a
stretch of pairs is given up as soon as every counter has passed the radius.

Only distinct fingerprints are compared, and a bucket emits a spanning forest of
its links, so groups of copies cost one row each, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerlens.llm.common import map_batches, texts, utf8
from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

BLOCK_BITS = 16
WORDS_AT_A_TIME = 1 << 17
_LANES = 4096  # 64-pair words compared before asking which are still within the radius


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of the lower-cased (A-Z) words' shingles, repeats
    counted; no words: 0."""
    words = text.lower().split()
    n = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    digest = partial(xxh64_digest, seed=seed)
    for at in range(0, n, WORDS_AT_A_TIME):
        part = words[at:at + WORDS_AT_A_TIME + shingle - 1]
        shingles = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.frombuffer(b"".join(map(digest, map(b" ".join, shingles))), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of 64-bit fingerprints: row b holds bit b of each, 64 to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1).T
    padded = np.zeros((64, -(-bits.shape[1] // 64) * 64 + 64), np.uint8)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes with fingerprint i + by in the place of i."""
    words, bits = divmod(by, 64)
    low = planes[:, words:]
    if not bits:
        return low
    high = np.zeros_like(low)
    high[:, :-1] = low[:, 1:]
    return low >> np.uint64(bits) | high << np.uint64(64 - bits)


def within_radius(planes: np.ndarray, by: int, radius: int) -> np.ndarray:
    """Places i whose fingerprint differs from that of i + by in at most
    ``radius`` bits."""
    other = _shifted(planes, by)
    found = []
    counters = range(radius.bit_length())
    for at in range(0, other.shape[1], _LANES):
        a, b = planes[:, at:at + _LANES], other[:, at:at + _LANES]
        a = a[:, :b.shape[1]]
        alive = np.arange(b.shape[1])
        beyond = np.zeros(len(alive), np.uint64)
        counts = [np.zeros(len(alive), np.uint64) for _ in counters]
        for plane in range(64):
            carry = a[plane, alive] ^ b[plane, alive]
            for k in counters:
                counts[k], carry = counts[k] ^ carry, counts[k] & carry
            beyond |= carry
            if plane % 8 == 7:
                # above the radius: compare the counter with it from the highest bit down
                above, equal = np.zeros_like(beyond), ~np.zeros_like(beyond)
                for k in reversed(counters):
                    if radius >> k & 1:
                        equal &= counts[k]
                    else:
                        above |= equal & counts[k]
                        equal &= ~counts[k]
                over = beyond | above
                keep = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not keep.all():
                    alive, beyond, over = alive[keep], beyond[keep], over[keep]
                    counts = [c[keep] for c in counts]
                    if not len(alive):
                        break
        if len(alive):
            bits = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            word, bit = np.nonzero(bits)
            found.append((at + alive[word]) * 64 + bit)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def linked_pairs(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each bucket; rows come grouped by bucket."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(buckets)])
    # Largest buckets first: those still to be compared at distance d are a prefix.
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    total = int(sizes[sizes > 1].sum())
    firsts = np.cumsum(sizes) - sizes
    members = (np.arange(int(sizes.sum())) - np.repeat(firsts - starts[order], sizes))[:total]
    group_end = np.repeat(firsts + sizes, sizes)[:total]
    if not total:
        return members, members
    planes = _planes(prints[members])
    root = np.arange(total)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left, right = [], []
    for by in range(1, int(sizes[0])):
        active = int(sizes[sizes > by].sum())
        near = within_radius(planes[:, :-(-active // 64) + 1], by, radius)
        near = near[near + by < active]
        for i in near[near + by < group_end[near]].tolist():
            a, b = find(i), find(i + by)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + by)
    return members[left], members[right]


def _link_partition(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the rows of a partition that is sorted by bucket."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = linked_pairs(rows[0], rows[1].astype(">i8").view("<u8"), radius) if rows.shape[1] else ([], [])
        return pa.record_batch([pa.array(rows[1][a], pa.int64()), pa.array(rows[1][b], pa.int64())], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([batch["bucket"].to_numpy(), batch["print"].to_numpy()])
        last = int(np.searchsorted(new[0], new[0][-1]))
        if last or held and held[-1][0][-1] != new[0][-1]:
            # the last bucket may go on in the next batch
            yield links(np.concatenate([*held, new[:, :last]], axis=1))
            held = []
        held.append(new[:, last:])
    if held:
        yield links(np.concatenate(held, axis=1))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``print``, distinct) within
    ``radius`` bits of each other into the right groups."""
    spare = 64 // BLOCK_BITS - radius
    if spare < 1:
        raise ValueError(f"a radius of {radius} needs more than {64 // BLOCK_BITS} blocks")
    mask = (1 << BLOCK_BITS) - 1
    blocks = [F.shiftrightunsigned("print", BLOCK_BITS * i).bitwiseAND(F.lit(mask)) for i in range(64 // BLOCK_BITS)]
    shared = list(combinations(range(len(blocks)), spare))

    def bucket(number: int, chosen: tuple[int, ...]):
        key = F.lit(number)
        for block in chosen:
            key = key * (mask + 1) + blocks[block]
        return key.cast("long")

    keyed = prints.select("print", F.explode(F.array(*[bucket(i, c) for i, c in enumerate(shared)])).alias("bucket"))
    return (keyed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(_link_partition, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, by_row: bool = False) -> DataFrame:
    """One row per document: ``row`` (its place in the scan), ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    that links of at most ``radius`` differing bits reach, itself included
    (null ids are passed over; with ``by_row``, the smallest row).

    Documents without words (null, empty, white space) have fingerprint 0.
    ``docs`` must be read from files or a checkpoint, so that a scan repeats."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64).view(np.int64)
        return pa.record_batch([batch["doc_id"], batch["row"], pa.array(prints)], ["doc_id", "row", "print"])

    rows = texts(docs, row=F.monotonically_increasing_id())
    signed = materialize(map_batches(rows, sign, "doc_id long, row long, print long"))
    smallest = signed.groupBy("print").agg(F.min("row" if by_row else "doc_id").alias("smallest"))
    smallest = materialize(smallest)
    links = fingerprint_links(smallest.select("print"), radius)
    roots = connected_components(links)
    placed = smallest.join(roots, smallest["print"] == roots["node"], "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root"))
    components = placed.join(placed.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    return signed.join(components.select("print", "component_id"), "print").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
