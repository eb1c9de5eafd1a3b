"""Rule-based quality filtering as a short-circuit cascade.

Each rule is a condition on a document's text that rejects it.  Before the
corpus is read, every rule is run over a small sample, which gives its cost and
the share of documents it rejects; the rules are then tried in the order of
rejections per cost, and the first that rejects a document spares it the others,
with all that only those would have measured.
The order changes what the filter costs, never its verdict.

All rules are SQL expressions, so the filter is one projection over the scan.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import BLANKS, WORD_GAP, texts
from ledgerlens.session import materialize

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000  # documents on which costs and rejections are estimated


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: what lies between ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the
    text.  Windows are compared by 64-bit hashes; only where some are equal are
    they sorted with their places, which makes equal ones neighbours."""
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def covered(windows: Column) -> Column:
        repeats = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
        places = F.transform(repeats, lambda w: F.sequence(w["at"], w["at"] + (width - 1)))
        return F.size(F.array_distinct(F.flatten(places)))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(placed), covered))

    def windows_of(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))

    return let(F.transform(tokens, lambda word: F.xxhash64(word)), lambda hashes: let(windows_of(hashes), count))


#: What is measured of every document, from its text and words; the rest of MEASURES
#: only where a rule asks for it.
REPORTED: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: F.size(tokens),
    "word_chars": lambda text, tokens: F.length(F.array_join(tokens, "")),
    "n_symbols": lambda text, tokens: F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
    "n_dup_lines": lambda text, tokens: duplicate_lines(text),
    "n_repeat_words": lambda text, tokens: repeated_words(tokens),
}
MEASURES = REPORTED | {
    "n_lines": lambda text, tokens: F.regexp_count(text, F.lit("\n")) + 1,
    "n_letters": lambda text, tokens: F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
    "n_bullets": lambda text, tokens: F.regexp_count(text, F.lit(r"(?m)^[ \t]*[-*\u2022\u25CF\u25AA]")),
    "n_cut_lines": lambda text, tokens: F.regexp_count(text, F.lit(r"(?m)(\.\.\.|\u2026)[ \t]*$")),
    "n_passage_words": lambda text, tokens: repeated_words(tokens, 10),
}
Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` makes a condition from named measures."""

    name: str
    rejects: Callable[[Measure], Column]


BASE_RULES = (
    Rule("too_few_words", lambda m: m("n_words") < 50),
    Rule("repeats_itself", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("short_words", lambda m: m("word_chars") < 2 * m("n_words")),
    Rule("long_words", lambda m: m("word_chars") > 20 * m("n_words")),
    Rule("few_letters", lambda m: 4 * m("n_letters") < m("word_chars")),
    Rule("mostly_bullets", lambda m: 10 * m("n_bullets") > 9 * m("n_lines")),
    Rule("cut_lines", lambda m: 10 * m("n_cut_lines") > 3 * m("n_lines")),
    Rule("repeated_passages", lambda m: 10 * m("n_passage_words") > 3 * m("n_words")),
)


def measured_from(text: Column, tokens: Column) -> Measure:
    """Measures computed where a rule asks for them."""
    return lambda name: MEASURES[name](text, tokens)


def by_rejections_per_cost(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules in the order to try them, from timings over about ``sample_rows``
    documents, drawn where they lie."""
    if len(rules) < 2:
        return list(rules)
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = materialize(texts(docs).select("text").sample(share, seed=42))

    def run(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0]
        return time.perf_counter() - began, share or 0.0

    text = F.col("text")
    idle = min(run(F.length(text) < 0)[0] for _ in range(2))
    scores = {}
    for rule in rules:
        took, share = run(let(words(text), lambda tokens: rule.rejects(measured_from(text, tokens))))
        scores[rule.name] = share / max(took - idle, 0.001)
    return sorted(rules, key=lambda rule: -scores[rule.name])


def rejected_by(rules: list[Rule], measure: Measure) -> Column:
    """The first rule that rejects a document, tried in the given order; null: none."""
    cascade = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        cascade = cascade.when(rule.rejects(measure), F.lit(rule.name))
    return cascade


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half of them in
    repeated three-word windows) and kept.

    Null texts have no words and so fail, like empty ones."""
    order = by_rejections_per_cost(docs, rules)
    text, tokens = F.col("text"), F.col("words")

    def known(name: str) -> Column:
        return F.col(name) if name in REPORTED else MEASURES[name](text, tokens)

    reported = [measure(text, tokens).cast("long").alias(name) for name, measure in REPORTED.items()]
    measured = texts(docs).withColumn("words", words(text)).select("doc_id", "text", "words", *reported)
    return measured.select("doc_id", *REPORTED, rejected_by(list(BASE_RULES), known).isNotNull().alias("base_failed"),
                           rejected_by([*BASE_RULES, *order], known).isNull().alias("kept"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that no rule rejects."""
    order = by_rejections_per_cost(docs, rules)
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.where(let(words(text), lambda tokens: rejected_by(order, measured_from(text, tokens))).isNull())
