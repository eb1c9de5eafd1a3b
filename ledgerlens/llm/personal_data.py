"""Finding personal data: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full.  The same number is often written again in another way
("414 555 7134" after "+1 (414) 555-7134"), which no pattern can tell from any
other number.  A random field labels all number-like and @-bearing mentions of a
document together: neighbours share one potential, and mentions that repeat or
resemble each other, however far apart, share another.  Numbers resemble each
other when the digits of one, without leading zeros, are part of the other's, words with an @ when they have the same local part.  Loopy message passing
then carries the label of a sure mention to its unsure repetitions.

The field is trained here, on mentions that the patterns label.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common import map_batches, texts

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
TRAINING_ROWS = 5000  # documents whose mentions the field is trained on
SURE = 0.9  # probability from which a mention becomes a span

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MENTION = re.compile(r"[0-9](?:[\x20().0-9/_-]*[0-9])?")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_AFTER_AT = re.compile(r"[A-Za-z0-9@._%+-]*")
_DIGITS = re.compile(r"[0-9]+")
SHORTEST, LONGEST = 7, 19  # digits of a number that can be a phone or card number

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and host, from @ to @, so that long words cost
    no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def _at_words(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Words with an @ outside the sorted spans ``taken``."""
    done, free, at = 0, 0, text.find("@")
    while at >= 0:
        while free < len(taken) and taken[free][1] <= at:
            done = max(done, taken[free][1])
            free += 1
        limit = taken[free][0] if free < len(taken) else len(text)
        if limit <= at:
            done = taken[free][1]
        else:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            done = _AFTER_AT.match(text, at, limit).end()
            yield start, at + len(text[at:done].rstrip("."))
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Data written in full, by kind and then start; offsets are characters."""
    spans = [(0, *m) for m in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _significant(mention: str) -> str:
    return _NOT_DIGIT.sub("", mention).lstrip("0")


def _parts(digits: str) -> Iterator[str]:
    """All stretches of the digits that can be a number."""
    for start in range(len(digits) - SHORTEST + 1):
        for end in range(start + SHORTEST, min(start + LONGEST, len(digits)) + 1):
            yield digits[start:end]


def _separate_numbers(text: str, start: int, end: int, endings: set[str]) -> Iterator[tuple[int, int]]:
    """Cut a run of digit groups where a number ends that the document also has
    in full (``endings``: the last digits of those, from seven on).  A number
    that begins inside the run has to agree in ten digits, as less could be the
    end of another number."""
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)] if endings else []
    rest, at = start, 0
    while at < len(groups):
        least = SHORTEST if groups[at][0] == rest else 10
        digits, stop = "", 0
        for k in range(at, min(at + LONGEST + 2, len(groups))):  # two more for leading zeros
            digits = (digits + text[slice(*groups[k])]).lstrip("0")
            if len(digits) > LONGEST:
                break
            if len(digits) >= least and digits in endings:
                stop = k + 1
        if not stop:
            at += 1
            continue
        if groups[at][0] > rest:
            yield rest, groups[at - 1][1]
        yield groups[at][0], groups[stop - 1][1]
        at = stop
        rest = groups[at][0] if at < len(groups) else end
    if rest < end:
        yield rest, end


@dataclass
class Mentions:
    """Nodes and edges of the field for many documents at once; documents share
    no edges.  ``known`` is the label that a pattern gives, 0 for none."""

    document: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[tuple[int, ...]] = field(default_factory=list)
    known: list[int] = field(default_factory=list)
    edges: list[tuple[int, int, int]] = field(default_factory=list)  # node, node, 0 neighbours or 1 alike

    def add(self, document: int, text: str, found: list[Span]) -> None:
        """The mentions of one text: groups of digits with seven or more, and
        words with an @.  What a pattern found is one mention."""
        taken = sorted((s, e, kind + 1) for kind, s, e in found)
        candidates = [(s, e, label) for s, e, label in taken]
        full = [_significant(text[s:e]) for s, e, label in taken if KINDS[label - 1] in ("card", "phone")]
        endings = {digits[k:] for digits in full for k in range(len(digits) - SHORTEST + 1)}
        free = 0
        for match in _MENTION.finditer(text):
            start, end = match.span()
            if end - start < 7 or sum(map(str.isdigit, match[0])) < 7:
                continue
            while free < len(taken) and taken[free][1] <= start:
                free += 1
            if free == len(taken) or taken[free][0] >= end:
                candidates += [(s, e, 0) for s, e in _separate_numbers(text, start, end, endings)
                               if sum(map(str.isdigit, text[s:e])) >= 7]
        if "@" in text:
            words = list(_at_words(text, [(s, e) for s, e, _ in taken]))
            starts = [s for s, _ in words]

            def in_word(start: int, end: int) -> bool:
                before = bisect_left(starts, end) - 1
                return before >= 0 and words[before][1] > start

            candidates = [c for c in candidates if c[2] or not in_word(*c[:2])] + [(*w, 0) for w in words]
        last: dict[str, int] = {}
        whole: dict[str, int] = {}  # the latest mention of just these digits
        within: dict[str, int] = {}  # the latest one that has them among its own
        previous = -1
        for start, end, label in sorted(candidates):
            node = len(self.spans)
            mention = text[start:end]
            self.document.append(document)
            self.spans.append((start, end))
            self.known.append(label)
            self.features.append(describe(mention, text[max(0, start - 1):start], text[end:end + 1]))
            if previous >= 0:
                self.edges.append((previous, node, 0))
            previous = node
            local, sign, _ = mention.lower().partition("@")
            key = local + sign if sign else _NOT_DIGIT.sub("", mention)[-10:]
            alike = {last[key]} if key in last and key != "@" else set()
            last[key] = node
            if not sign:
                digits = _significant(mention)
                parts = set(_parts(digits))
                alike |= {whole[p] for p in parts if p in whole}
                if digits in within:
                    alike.add(within[digits])
                within.update(dict.fromkeys(parts, node))
                whole[digits] = node
            self.edges += [(other, node, 1) for other in sorted(alike)]


N_FEATURES = 16


def describe(mention: str, before: str, after: str) -> tuple[int, ...]:
    """The features of a mention's own writing."""
    digits = sum(map(str.isdigit, mention))
    size = 1 + (digits > 9) + (digits > 11) + (digits > 15) + (digits > 19)
    marks = [(6, any(_emails(mention))), (7, mention[:1] == "+"), (8, "(" in mention), (9, mention.count(".") == 3),
             (10, "-" in mention), (11, " " in mention), (12, digits == len(mention)),
             (13, before.isalnum() or after.isalnum()), (14, "/" in mention), (15, before in "=:\"'" and before != "")]
    return (0, size, *[i for i, present in marks if present])


@dataclass
class Field:
    """``own``: weight by feature and label; ``pair``: by kind of edge and the two labels."""

    own: np.ndarray
    pair: np.ndarray

    def label(self, nodes: Mentions, rounds: int = 30) -> np.ndarray:
        """Label probabilities per node by loopy message passing; what the
        patterns found is held fast."""
        n, n_labels = len(nodes.spans), len(LABELS)
        own = np.stack([self.own[list(f)].sum(axis=0) for f in nodes.features]) if n else np.zeros((0, n_labels))
        known = np.array(nodes.known, np.int64)
        own[known > 0] -= 50.0
        own[np.flatnonzero(known), known[known > 0]] += 50.0
        if not nodes.edges:
            return _probabilities(own)
        a, b, kind = np.array(nodes.edges).T
        source, target = np.r_[a, b], np.r_[b, a]
        reverse = np.r_[np.arange(len(a), 2 * len(a)), np.arange(len(a))]
        pair = self.pair[np.r_[kind, kind]]
        messages = np.zeros((len(source), n_labels))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[reverse])[:, :, None] + pair
            top = sent.max(axis=1)
            sent = np.log(np.exp(sent - top[:, None]).sum(axis=1)) + top
            sent -= sent.max(axis=1, keepdims=True)
            moved = np.abs(sent - messages).max()
            messages = 0.5 * messages + 0.5 * sent
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _probabilities(belief)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    return scores / scores.sum(axis=1, keepdims=True)


def fit(features: list[list[int]], labels: list[int], steps: int = 3000, rate: float = 2.0) -> Field:
    """Fit by pseudo-likelihood: each mention's label given those around it.

    The field sees every mention three times: as it is written; written plainly,
    with only the features that any number has, next to its own repetition,
    whose label it shares; and plainly and alone, when it counts as ``other``.
    From these it learns how far a repetition follows its like, and that plain
    writing by itself says nothing."""
    n_labels = len(LABELS)
    x = np.zeros((len(features), N_FEATURES))
    for i, f in enumerate(features):
        x[i, f] = 1
    y = np.array(labels, np.int64)
    plain = x.copy()
    plain[:, 6:10] = 0
    label = np.eye(n_labels)
    alone = np.zeros((len(y), n_labels))
    near = label[np.roll(y, 1)]
    inputs = np.block([[x, near, alone], [plain, near, label[y]], [plain, near, alone]])
    want = np.concatenate([label[y], label[y], label[np.zeros_like(y)]])
    weights = np.zeros((inputs.shape[1], n_labels))
    for _ in range(steps if len(y) else 0):
        weights += rate * (inputs.T @ (want - _probabilities(inputs @ weights)) / len(want) - 1e-5 * weights)
    near_, alike_ = weights[N_FEATURES:N_FEATURES + n_labels], weights[N_FEATURES + n_labels:]
    return Field(weights[:N_FEATURES], np.stack([(near_ + near_.T) / 2, (alike_ + alike_.T) / 2]))


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """A field fitted on the mentions of at most ``rows`` documents with digits;
    only features and labels reach the driver."""
    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = Mentions()
        for i, text in enumerate(batch["text"].to_pylist()):
            nodes.add(i, text, pattern_spans(text))
        # A plain mention that repeats a sure one is what the field is to find out, no example of ``other``.
        unclear = {i for a, b, alike in nodes.edges if alike and nodes.known[a] != nodes.known[b]
                   for i in (a, b) if not nodes.known[i]}
        clear = [i for i in range(len(nodes.spans)) if i not in unclear]
        return pa.record_batch([pa.array([nodes.features[i] for i in clear], pa.list_(pa.int32())),
                                pa.array([nodes.known[i] for i in clear], pa.int32())], ["features", "label"])

    sample = texts(docs).where("text rlike '[0-9]{3}'").limit(rows)
    found = map_batches(sample, gather, "features array<int>, label int").limit(20 * rows).collect()
    return fit([list(r["features"]) for r in found], [r["label"] for r in found])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, model: Field | None = None) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone and base_sha256 (of
    what the patterns find) and spans (that and what the field adds), written
    as kind:start:end by kind and start; offsets are characters.

    Whole texts are read; null counts as empty."""
    model = model or train(docs)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch["text"].to_pylist()
        found = [pattern_spans(text) for text in column]
        nodes = Mentions()
        for i, text in enumerate(column):
            nodes.add(i, text, found[i])
        spans = [list(f) for f in found]
        if nodes.spans:
            likely = model.label(nodes)
            best = likely.argmax(axis=1)
            for node in np.flatnonzero((best > 0) & (np.array(nodes.known) == 0) & (likely.max(axis=1) >= SURE)):
                spans[nodes.document[node]].append((int(best[node]) - 1, *nodes.spans[node]))
        counts = [pa.array([sum(s[0] == kind for s in f) for f in found], pa.int64()) for kind in range(len(KINDS))]
        digests = [hashlib.sha256(_written(f).encode()).hexdigest() for f in found]
        return pa.record_batch([batch["doc_id"], *counts, pa.array(digests, pa.string()),
                                pa.array([_written(s) for s in spans], pa.string())],
                               ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return map_batches(texts(docs), run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                         "base_sha256 string, spans string")
