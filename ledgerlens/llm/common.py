"""What the text operators share: word rules, document columns and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"  # ASCII white space; words are what lies between
BLANKS = " \t\n\x0b\x0c\r"  # the same characters
PART_BYTES = 4 << 20  # texts handled together; a longer text is a part of its own
NO_ID = -(1 << 63)  # stands for a null doc_id wherever documents are ordered: before all others


def texts(docs: DataFrame, **more: Column) -> DataFrame:
    """``doc_id`` and ``text`` of every row, null texts as empty, and ``more``
    named columns.  Other columns of the input, whatever their names, are left
    behind here, so no operator can clash with them."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"),
                       *[c.alias(name) for name, c in more.items()])


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column."""
    return pc.cast(column, pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts are about PART_BYTES long together, so that what
    a task holds beside them doesn't depend on the number of rows per batch."""
    at = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if start < end:
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``f`` to each Arrow batch by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield f(batch)
    return df.mapInArrow(run, schema)
