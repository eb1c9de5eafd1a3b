"""Words of many texts at once, as numpy arrays instead of Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = 0x20


@dataclass
class WordBuffer:
    """The words of some texts in order.  ``data`` holds every word followed by one
    space; word w is ``data[start[w]:start[w + 1] - 1]``."""

    data: np.ndarray
    start: np.ndarray
    text: np.ndarray   # per word, the number of its text
    piece: np.ndarray  # per word, how many breaks and text ends lie before it

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Per word a number that equal words share, and the word of each number."""
        solid = np.ones(len(self.data), bool)
        solid[self.start[1:] - 1] = False
        ends = self.start - np.arange(len(self.start))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(self.data[solid])])
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary

    def joined(self, kept: np.ndarray, n_texts: int) -> list[memoryview]:
        """Per text its ``kept`` words, one space between them."""
        width = np.diff(self.start)
        data = self.data[np.repeat(kept, width)]
        size = np.bincount(self.text, np.where(kept, width, 0), n_texts).astype(np.int64)
        end = np.cumsum(size)
        view = memoryview(data)
        return [view[e - s:max(e - 1, e - s)] for s, e in zip(size.tolist(), end.tolist(), strict=True)]


def split_words(texts: list[bytes], gaps: bytes = b" \t\n\x0b\x0c\r", breaks: bytes = b"") -> WordBuffer:
    """Words are what lies between ``gaps`` and ``breaks``, all of them ASCII."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[list(gaps + breaks)] = 1
    kind[_SPACE] = 1
    blank = kind[raw].view(bool)
    inside = ~blank
    closes = np.zeros(len(raw), bool)  # the blank right behind a word
    closes[1:] = blank[1:] & inside[:-1]
    opens = inside.copy()
    opens[1:] &= blank[:-1]
    first = np.flatnonzero(opens)
    data = np.where(blank, np.uint8(_SPACE), raw)[inside | closes]
    start = np.concatenate([[0], np.cumsum(np.flatnonzero(closes) - first + 1)]).astype(np.int64)
    text_ends = np.cumsum(np.array([len(t) + 1 for t in texts], np.int64)) - 1
    text = np.searchsorted(text_ends, first)
    piece = text
    if breaks:
        kind[:] = 0
        kind[list(breaks)] = 1
        piece = text + np.searchsorted(np.flatnonzero(kind[raw]), first)
    return WordBuffer(data, start, text, piece)

