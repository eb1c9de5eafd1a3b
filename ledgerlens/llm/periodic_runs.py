"""Passages that repeat themselves: maximal runs of words with a period.

A run is a stretch of words in which words ``period`` apart are identical, that no
neighbouring word extends.  All runs of at least three periods are found:

* Periods below 12 are found directly, by comparing the words with themselves
  shifted.
* Longer ones are found at dyadic scales.  At the scale of ``width`` words a hash
  selects a synchronising set of positions: a position belongs to it depending on
  the next 2 * width words only, so a repeated context is selected wherever it
  occurs, and only stretches with a period of at most width / 3 have none.  Two
  selected positions with equal contexts, 3 to 6 widths apart, propose their
  distance as a period, which is then checked word by word.

Runs with a period of p are at least 3p long, so for 3 * width <= p < 6 * width
two such positions lie in every run; a stretch without any would have a period of
at most width / 3 over 2p words, and so would the run.  The hash decides only which
positions are compared, never whether they are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common import parts, texts, utf8
from ledgerlens.llm.word_buffers import split_words

PERIODS = 3  # a run holds its period at least so many times
_FIRST_WIDTH = 4  # the smallest scale; shorter periods than three of it are compared directly
_MIXER = np.uint64(0x9E3779B97F4A7C15)  # odd, so that different names keep different hashes
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _equal_ahead(codes: np.ndarray, at: np.ndarray, shift: np.ndarray, stop: np.ndarray, step: int) -> np.ndarray:
    """Move each ``at`` on by ``step`` (1 or -1) while the word there equals the one
    ``shift`` further on, at most to ``stop``."""
    at = at.copy()
    going = np.flatnonzero((stop - at) * step > 0)
    block = 16
    while len(going):
        place = at[going, None] + step * np.arange(block)
        valid = (stop[going, None] - place) * step > 0
        place = np.where(valid, place, 0)
        equal = valid & (codes[place] == codes[place + np.where(valid, shift[going, None], 0)])
        whole = equal.all(axis=1)
        at[going] += step * np.where(whole, block, equal.argmin(axis=1))
        going = going[whole]
        # Longer blocks for the few that go on, without ever holding more than some MB.
        block = min(2 * block, max(16, (1 << 20) // max(len(going), 1)))
    return at


def _grown(codes: np.ndarray, at: np.ndarray, shift: np.ndarray, width: int) -> np.ndarray:
    """Runs (start, end, period) around places ``at`` whose next ``width`` words
    return ``shift`` words later."""
    order = np.lexsort((at, shift))
    at, shift = at[order], shift[order]
    follows = np.zeros(len(at), bool)
    follows[1:] = (shift[1:] == shift[:-1]) & (at[1:] <= at[:-1] + width)
    head = np.flatnonzero(~follows)
    last = np.append(head[1:], len(at)) - 1
    start, end, shift = at[head], at[last] + width, shift[head]
    # Forward to the next stretch of the same shift at most, so no word is compared twice.
    limit = len(codes) - shift
    limit[:-1] = np.where(shift[1:] == shift[:-1], start[1:], limit[:-1])
    end = _equal_ahead(codes, end, shift, limit, 1)
    joined = np.zeros(len(start), bool)
    joined[1:] = (shift[1:] == shift[:-1]) & (end[:-1] == start[1:])
    head = np.flatnonzero(~joined)
    end, start, shift = end[np.append(head[1:], len(start)) - 1], start[head], shift[head]
    start = _equal_ahead(codes, start - 1, shift, np.full(len(start), -1), -1) + 1
    runs = np.stack([start, end + shift, shift])
    return runs[:, runs[1] - runs[0] >= PERIODS * shift]


def _short_periods(codes: np.ndarray, below: int) -> list[np.ndarray]:
    found = []
    for period in range(1, min(below, len(codes))):
        equal = np.zeros(len(codes) - period + 2, np.int8)
        equal[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(np.diff(equal))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= PERIODS * period
        found.append(np.stack([start[long], end[long], np.full(long.sum(), period)]))
    return found


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width`` after it (a power of two), where
    there are so many."""
    least, reach = values, 1
    while reach < width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:-1], values[width:])


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All maximal runs of at least three periods in a sequence of numbers, as rows
    start, end and smallest period, by start and end."""
    codes = np.asarray(codes, np.int64)
    found = _short_periods(codes, PERIODS * _FIRST_WIDTH)
    place, name, width = np.arange(len(codes)), pd.factorize(codes)[0], 1
    while len(place) > width:
        # Here ``place`` has every position whose next ``width`` words occur more than
        # once (at first: every one), so a repeated context has no gaps in it.
        at = np.flatnonzero(place[width:] == place[:-width] + width)
        context = pd.factorize(name[at] * (name.max() + 1) + name[at + width])[0]
        again = np.bincount(context)[context] > 1 if len(at) else np.empty(0, bool)
        at, context = at[again], context[again]
        if not len(at):
            break
        if width >= _FIRST_WIDTH:
            start, end, period = np.concatenate(found, axis=1)
            even = (PERIODS * period <= width) & (end - start >= width)
            marks = np.zeros(len(place) + 1, np.int64)
            np.add.at(marks, np.searchsorted(place, start[even]), 1)
            np.add.at(marks, np.searchsorted(place, end[even] - width, "right"), -1)
            value = np.where(np.cumsum(marks[:-1]) > 0, _NEVER, name.astype(np.uint64) * _MIXER)
            least = _least_ahead(value, width)[at]
            chosen = (least != _NEVER) & ((least == value[at]) | (least == value[at + width]))
            spot, same = place[at[chosen]], context[chosen]
            order = np.argsort(same, kind="stable")
            spot, same = spot[order], same[order]
            first, apart = [], []
            for ahead in range(1, len(spot)):
                distance = spot[ahead:] - spot[:-ahead]
                near = (same[ahead:] == same[:-ahead]) & (distance < 2 * PERIODS * width)
                if not near.any():
                    break
                near &= distance >= PERIODS * width
                first.append(spot[:-ahead][near])
                apart.append(distance[near])
            if first and sum(map(len, first)):
                found.append(_grown(codes, np.concatenate(first), np.concatenate(apart), 2 * width))
        place, name, width = place[at], context, 2 * width
    runs = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    runs = runs[:, np.lexsort(runs[::-1])]
    # A multiple of a run's period gives the same run once more.
    new = np.ones(runs.shape[1], bool)
    new[1:] = (np.diff(runs[0]) != 0) | (np.diff(runs[1]) != 0)
    return runs[:, new]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, least_words: int = 24) -> DataFrame:
    """Per row of ``docs``: doc_id, ``runs`` (start, length and period in words, by
    start and period), ``strongest`` (the run with the most periods; of equal ones
    the first, then the one with the shorter period; null without runs) and ``text``,
    the words joined by one space without those that only repeat: of each run the
    first period stays, unless another run drops it.

    Runs of fewer than ``least_words`` words or three periods don't count.  A null
    text is empty: no runs, empty text.  Rows are judged one by one, so repeated rows
    give repeated results; other columns are ignored.  A text is handled by one task
    in memory of some 100 times its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                raw = utf8(part["text"])
                words = split_words(raw)
                # One number of its own between texts, so that no run crosses them.
                codes, _ = words.codes()
                place = np.arange(len(codes)) + words.text
                line = -1 - np.arange(len(codes) + len(raw), dtype=np.int64)
                line[place] = codes
                start, end, period = find_runs(line)
                long = end - start >= least_words
                start, end, period = start[long], end[long], period[long]
                order = np.lexsort((period, start))
                start, end, period = start[order], end[order], period[order]
                marks = np.zeros(len(line) + 1, np.int64)
                np.add.at(marks, start + period, 1)
                np.add.at(marks, end, -1)
                kept = np.cumsum(marks)[place] == 0
                begins = np.searchsorted(words.text, np.arange(len(raw) + 1)) + np.arange(len(raw) + 1)
                owner = np.searchsorted(begins, start, "right") - 1
                runs = [[] for _ in raw]
                for text, *row in zip(owner.tolist(), (start - begins[owner]).tolist(), (end - start).tolist(),
                                      period.tolist(), strict=True):
                    runs[text].append(tuple(row))
                strongest = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None) for r in runs]
                yield pa.record_batch([
                    part["doc_id"], _structs(runs, pa.list_(_RUN)), _structs(strongest, _RUN),
                    pa.array([bytes(t) for t in words.joined(kept, len(raw))], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "strongest", "text"])

    run_type = "struct<start long, length long, period long>"
    return texts(docs).mapInArrow(run, f"doc_id long, runs array<{run_type}>, strongest {run_type}, text string")


def _structs(rows: list, kind: pa.DataType) -> pa.Array:
    """Runs as Arrow structs; plain tuples are named by their place."""
    def named(run: tuple | None) -> dict | None:
        return run and dict(zip(("start", "length", "period"), run, strict=True))
    return pa.array([[named(r) for r in row] if isinstance(row, list) else named(row) for row in rows], kind)
