"""Byte-level BPE encoding in linear time, and decoding.

Bytes are mapped to the 256 Latin-1 characters so that the trie of an Aho-Corasick
automaton over the vocabulary finds the longest token at a position of a piece.  The
encoder takes that token if it is compatible with the one before (the two,
encoded together, give themselves), else the next shorter one, and backs up when
none is left.  A sequence whose neighbours are all compatible is the one that the
merges produce, so the ids equal those of applying the merges by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm.common import parts, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 800_000  # encoded pieces and token pairs a worker remembers


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.texts = [""] * (max(ranks.values()) + 1)
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, rank in self.ranks.items():
            self.texts[rank] = text
            self.trie.add_word(text, rank)
        self.tokens = [text.encode("latin-1") for text in self.texts]
        self.lengths = [len(token) for token in self.tokens]
        self.longest = max(self.lengths)
        self.split = regex.compile(pattern).findall
        self.compatible: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.pieces = _Pieces(self)

    def merged(self, data: str) -> list[int]:
        """The ids by the plain rule: merge the pair of lowest rank, leftmost
        first, until none is left.  Used on two tokens at a time."""
        rank_of, none = self.ranks.get, len(self.tokens)
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != none:
            at = ranks.index(lowest)
            parts[at:at + 2] = [self.texts[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens, encoded together, give themselves; remembered."""
        if len(self.compatible) > KEPT_PIECES:
            self.compatible.clear()
        known = self.merged(self.texts[left] + self.texts[right]) == [left, right]
        self.compatible[left, right] = known
        return known

    def next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``; -1: none."""
        known = self.shorter.get(token)
        if known is None:
            data = self.texts[token]
            known = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
            self.shorter[token] = known
        return known

    def longest_at(self, text: str, at: int) -> int:
        """The longest token that ``text`` has at a position."""
        end = at + self.trie.longest_prefix(text[at:at + self.longest])
        while (token := self.ranks.get(text[at:end])) is None:
            end -= 1
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        lengths, known = self.lengths, self.compatible.get
        size = len(text)
        ids: list[int] = []
        dead = bytearray(size + 1)  # positions that no valid encoding passes
        at, last, token = 0, -1, self.longest_at(text, 0)
        while at < size:
            end = at + lengths[token]
            if not dead[end]:
                fits = last < 0 or known((last, token))
                if fits is None:
                    fits = self.fits(last, token)
                if fits:
                    ids.append(token)
                    at, last = end, token
                    if at < size:
                        token = self.longest_at(text, at)
                    continue
            token = self.next_shorter(token)
            while token < 0:
                dead[at] = 1
                token = ids.pop()
                at -= lengths[token]
                last = ids[-1] if ids else -1
                token = self.next_shorter(token)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class _Pieces(dict):
    """Packed ids by piece; forgotten all at once when there are too many."""

    def __init__(self, bpe: ByteBpe) -> None:
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.bpe.encode_piece(piece.encode())).tobytes()
        if len(self) > KEPT_PIECES:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(lines: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(lines), pattern)


def encode_documents(docs: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN,
                     with_ids: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers), decoded_sha256 (of the bytes that the ids decode
    to) and, with ``with_ids``, ids.

    The whole text is encoded (null: empty), without special tokens.
    ``ranks_file`` is read by the driver and defaults to the English vocabulary
    in the folder named by TOKENIZER_DIR."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(lines.value, pattern)
        for part in (part for batch in batches for part in parts(batch)):
            counts, encoded, decoded, all_ids = [], [], [], []
            for text in part["text"].to_pylist():
                ids = bpe.encode(text)
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if with_ids:
                    all_ids.append(ids)
            columns = [part["doc_id"], pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                       pa.array(decoded, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                ends = pa.array(np.cumsum([0, *counts]), pa.int32())
                flat = pa.Array.from_buffers(pa.int32(), sum(counts), [None, pa.py_buffer(b"".join(all_ids))])
                columns.append(pa.ListArray.from_arrays(ends, flat))
                names.append("ids")
            yield pa.record_batch(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return texts(docs).mapInArrow(run, schema)
