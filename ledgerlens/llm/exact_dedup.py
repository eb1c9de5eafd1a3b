"""Exact deduplication of whole texts by Grace hashing.

Records are partitioned by the digest of their normalised text: first by
Spark's shuffle, then, where a partition's distinct texts outgrow the memory
allowed to a task, again by the next digest byte into spill files, recursively,
until each bucket fits a hash table.  The table is a Python ``dict`` keyed by
the text itself: open addressing whose probes compare complete contents.

A batch's copies of one text are folded into one record before the shuffle, so
a text that makes up a third of the corpus arrives as a few records.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import NO_ID, map_batches, texts, utf8

TABLE_BYTES = 128 << 20  # distinct text one hash table may hold before its bucket is split
FAN_OUT = 16

Record = tuple[bytes, bytes, int, int, int]  # digest, text, copies, largest doc_id, its row


def normalise(text: bytes) -> bytes:
    """Lower-case A-Z and nothing else (``bytes.lower`` knows ASCII only)."""
    return text.lower()


def _folded(records: Iterable[Record]) -> dict[bytes, list]:
    table: dict[bytes, list] = {}
    for digest, text, copies, top, row in records:
        held = table.get(text)
        if held is None:
            table[text] = [digest, copies, top, row]
        else:
            held[1] += copies
            if (top, row) > (held[2], held[3]):
                held[2:] = top, row
    return table


def _spilled(path: str) -> Iterator[Record]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def grace_fold(records: Iterable[Record], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Record]:
    """One record per distinct text, with the copies summed and the copy of the
    largest (doc_id, row) named.  Beyond ``table_bytes`` of distinct text the
    rest is dealt to spill files by a digest byte and each file folded alone."""
    table: dict[bytes, list] = {}
    held_bytes = 0
    records = iter(records)
    for record in records:
        digest, text, copies, top, row = record
        held = table.get(text)
        if held is not None:
            held[1] += copies
            if (top, row) > (held[2], held[3]):
                held[2:] = top, row
            continue
        table[text] = [digest, copies, top, row]
        held_bytes += len(text) + 200
        if held_bytes > table_bytes and len(table) > 1 and depth < 32:
            break
    else:
        for text, (digest, copies, top, row) in table.items():
            yield digest, text, copies, top, row
        return

    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:  # removed with the files made here
        files = [open(os.path.join(folder, str(i)), "wb") for i in range(FAN_OUT)]

        def deal(record: Record) -> None:
            byte = record[0][-1 - depth // 2]
            pickle.dump(record, files[byte >> 4 if depth % 2 else byte & 15])

        for text, (digest, copies, top, row) in table.items():
            deal((digest, text, copies, top, row))
        table.clear()
        for record in records:
            deal(record)
        for file in files:
            file.close()
        for file in files:
            yield from grace_fold(_spilled(file.name), table_bytes, depth + 1)


def _records(batch: pa.RecordBatch) -> Iterator[Record]:
    for doc, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), utf8(batch["text"])):
        text = normalise(text)
        yield hashlib.sha256(text).digest(), text, 1, NO_ID if doc is None else doc, row


def _with_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    digests = [hashlib.sha256(normalise(t)).digest() for t in utf8(batch["text"])]
    return pa.record_batch([batch["doc_id"], batch["row"], pa.array(digests, pa.binary())],
                           ["doc_id", "row", "digest"])


def _fold_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    table = _folded(_records(batch))
    held = list(table.values())
    return pa.record_batch(
        [pa.array([h[0] for h in held], pa.binary()), pa.array(list(table), pa.binary()),
         pa.array([h[1] for h in held], pa.int64()), pa.array([h[2] for h in held], pa.int64()),
         pa.array([h[3] for h in held], pa.int64())],
        ["digest", "content", "copies", "top", "row"])


def _fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (tuple(r.values()) for batch in batches for r in batch.to_pylist())
    out: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.record_batch([pa.array(columns[0], pa.binary())] + [pa.array(c, pa.int64()) for c in columns[1:]],
                               ["digest", "group_size", "keep_id", "keep_row"])

    for digest, _, copies, top, row in grace_fold(records):
        out.append((digest, copies, top, row))
        if len(out) == 50_000:
            yield packed()
            out.clear()
    yield packed()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``row`` (the row's place in the scan), ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row of the largest doc_id stays (a null id ranks
    lowest); where rows repeat an id as well, the last of them in the scan.
    ``docs`` must be read from files or a checkpoint, so that a scan repeats."""
    rows = texts(docs, row=F.monotonically_increasing_id())
    folded = map_batches(rows, _fold_batch, "digest binary, content binary, copies long, top long, row long")
    groups = (folded.repartition("digest")
              .mapInArrow(_fold_partition, "digest binary, group_size long, keep_id long, keep_row long"))
    signed = map_batches(rows, _with_digests, "doc_id long, row long, digest binary")
    return signed.join(groups, "digest").select(
        "row", "doc_id", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
