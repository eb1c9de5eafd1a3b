"""Token counts of whole texts, however long, by a SentencePiece model.

A text of ordinary length is encoded in one piece.  A huge one is encoded in
overlapping chunks with offsets, and the chunks are spliced at a token that both
have at the same place.  That splice is proven: a pair-merging encoding is the
right one exactly when each two neighbouring tokens, encoded together, give
themselves, and every neighbouring pair of the spliced sequence stands in one
of the two encodings.  Where an overlap has no such token (long runs of one
character can shift the phase), the overlap is doubled, at worst back to the
start of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from ledgerlens.llm.common import texts

CHUNK = 16_384  # characters
OVERLAP = 256
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1


class Places:
    """Encodes stretches of a text and says where each token ends."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        self.is_byte = np.array([self.processor.is_byte(i) for i in ids])
        # Characters per token; of a character written as byte tokens, the lead byte counts.
        self.width = np.array([int(not 0x80 <= int(self.processor.id_to_piece(i)[3:5], 16) < 0xC0) if self.is_byte[i]
                               else len(self.processor.id_to_piece(i)) for i in ids])

    def encode(self, text: str, offset: int) -> np.ndarray:
        """Each token of ``text``, which starts at ``offset`` of the whole text,
        as (end in the whole text, id) packed into one number."""
        ids = self.processor.encode(text, return_type="numpy").astype(np.int64)
        ends = offset - 1 + np.cumsum(self.width[ids])  # the encoder puts a space in front
        return ends << _ID_BITS | ids


@lru_cache(maxsize=1)
def _places(model: bytes) -> Places:
    return Places(model)


def encode_in_chunks(places: Places, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of ``text``, equal to encoding it in one piece."""
    parts = [places.encode(text[:chunk], 0)]
    end = min(chunk, len(text))
    while end < len(text):
        width = overlap
        while True:
            start = max(0, end - width)
            stop = min(len(text), end + max(chunk, width))
            new = places.encode(text[start:stop], start)
            if start == 0:
                parts = [new]
                break
            while len(parts) > 1 and parts[-1][0] >> _ID_BITS > start:
                parts[-2:] = [np.concatenate(parts[-2:])]
            # Byte tokens of one character share their end, so they mark no place.
            head = new[:np.searchsorted(new >> _ID_BITS, end, "right")]
            head = head[~places.is_byte[head & _ID_MASK]]
            common = head[np.isin(head, parts[-1])]
            if len(common):
                parts[-1] = parts[-1][:np.flatnonzero(parts[-1] == common[0])[0] + 1]
                parts.append(new[np.flatnonzero(new == common[0])[0] + 1:])
                parts = [p for p in parts if len(p)]
                break
            width *= 2
        end = stop
    return np.concatenate(parts) & _ID_MASK


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (more than
    ``limit`` tokens).

    Tokens are those of the model for the whole text (null: empty), without
    begin or end tokens.  ``model_file`` is read by the driver and defaults to
    the piece model in the folder named by TOKENIZER_DIR."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _places(model.value)
        for batch in batches:
            counts = [len(encode_in_chunks(places, t)) for t in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pc.cast(pc.binary_length(batch["text"]), pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
