"""Mixing sources to target weights by capped water-filling.

Every source is given a share of the mix by its weight, but no source is taken
more than ``max_epochs`` times: what a clamped source cannot use is shared out
among the others by weight, until none is above its cap.

A source's target is met by whole repetitions of all its documents and one more
repetition of as many documents, in a seeded order, as fill the rest; the last
of them is taken in part, or, where texts must stay whole, as a whole or not at
all.  What that takes per document follows from a few
numbers per source, so the mix is a join with a table of sources, and a source
with a third of the corpus is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import BLANKS, WORD_GAP, texts
from ledgerlens.operators.ranking import sequence_keys
from ledgerlens.session import materialize, stored

ORDER_BITS = 12  # a source's seeded order is cut into 4096 stretches
SHARES = 256  # parts that a source's documents are dealt to when they meet its plan


def _source_key(source: Column) -> Column:
    """Sorts like the source by code point, null last."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("t"))


def _drawn(docs: DataFrame, seed: int) -> Column:
    """A document's place in the seeded order; equal rows share it."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_GAP.replace("[", "[^", 1))).cast("long")


def water_level(sources: DataFrame) -> float:
    """The target per unit of weight at which all targets, clamped to ``cap``,
    add up to the total size.  Each step clamps the sources above their caps
    and shares the excess among the rest; one row comes back per step."""
    level = 0.0
    while True:
        open_ = F.col("cap") > F.lit(level) * F.col("weight")
        total, clamped, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(~open_, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(open_, F.col("weight")).otherwise(0))).first()
        if not weight:
            return level
        raised = (total - clamped) / weight
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def source_plan(sized: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """Per source (``key``): source_size, target, how many times all of its
    documents are taken (``whole``), and where the seeded order of its further
    repetition ends: documents before ``cut`` are taken once more, those at it
    with ``cut_words`` words each, or whole if ``cut_nearer`` says that this comes
    nearer to the target than leaving them out."""
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    turn = (F.col("place") - 1) % len(weights) + 1
    sources = materialize(
        sequence_keys(totals, ["key"], "place")
        .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), turn.cast("int")))
        .withColumn("cap", (F.col("source_size") * max_epochs).cast("double")))
    target = F.least("cap", F.lit(water_level(sources)) * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("target", target).withColumn("whole", whole)
               .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
               .select("key", "source_size", "target", "whole", "rest"))

    def reached(order: str, before: Column) -> Column:
        """Words before a row in its source's order."""
        to_here = Window.partitionBy("key").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return before + F.coalesce(F.sum("words").over(to_here), F.lit(0))

    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
    stretch = (sized.groupBy("key", "stretch").agg(F.sum("size").alias("words"))
               .withColumn("before", reached("stretch", F.lit(0)))
               .join(sources.select("key", "rest"), "key").where(ends_here).drop("words"))
    cut = (sized.join(stretch, ["key", "stretch"])
           .groupBy("key", "drawn", "before", "rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
           .withColumn("before", reached("drawn", F.col("before"))).where(ends_here)
           .select("key", F.col("drawn").alias("cut"),
                   F.floor((F.col("rest") - F.col("before")) / F.col("n")).alias("cut_words"),
                   (2 * (F.col("rest") - F.col("before")) >= F.col("words")).alias("cut_nearer")))
    return sources.drop("rest").join(cut, "key", "left")


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan of their source.  Each source's row is repeated per
    share, so that a source with a third of the corpus is no single join key.  The
    plan is stored first: knowing its size, Spark sends it to the documents instead
    of shuffling their texts."""
    shares = stored(plan.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))), "mix-plan")
    return (docs.withColumn("share", F.pmod("drawn", F.lit(SHARES)).cast("int"))
            .join(shares, ["key", "share"]).drop("share"))


def _further(whole_texts: bool = False) -> Column:
    """Words taken in the last, fractional repetition."""
    at_cut = F.when(F.col("cut_nearer"), F.col("size")).otherwise(F.lit(0)) if whole_texts else F.least("size", "cut_words")
    return (F.when(F.col("drawn") < F.col("cut"), F.col("size"))
            .when(F.col("drawn") == F.col("cut"), at_cut).otherwise(F.lit(0)))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per document: doc_id, size (its words), source_size and target (words of
    its source in the corpus and in the mix) and taken (words that the mix
    takes of it, repeats counted).

    Sources by code point, null last, weigh ``weights`` in turn.  The mix is as
    large as the corpus.  Null texts have no words.  The same rows give the
    same mix, however they are partitioned."""
    sized = _sized(docs, seed)
    return _planned(sized, source_plan(sized, weights, max_epochs)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + _further()).cast("long").alias("taken"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    drawn = _drawn(docs, seed)
    return materialize(texts(docs, key=_source_key(docs["source"]), drawn=drawn,
                             stretch=F.shiftright(drawn, 64 - ORDER_BITS), size=_n_words(docs["text"])).drop("text"))


def take_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 42,
             whole_texts: bool = False) -> DataFrame:
    """The mixed corpus: rows of ``docs``, all columns as they are, as often as
    the mix takes them.  The document that a source's last repetition ends in
    comes once more with its first words only; with ``whole_texts`` it comes whole
    or not, whichever is nearer to the source's target."""
    names = docs.columns
    plan = source_plan(_sized(docs, seed), weights, max_epochs)
    own = F.struct(*[docs[c] for c in names]).alias("row")
    rows = docs.select(own, _source_key(docs["source"]).alias("key"), _drawn(docs, seed).alias("drawn"),
                       _n_words(docs["text"]).alias("size"))
    further = F.col("further")
    copies = F.concat(F.array_repeat(F.col("size"), F.col("whole").cast("int")),
                      F.when(further > 0, F.array(further)).otherwise(F.array().cast("array<bigint>")))
    taken = (_planned(rows, plan).withColumn("further", _further(whole_texts).cast("long"))
             .select("row", "size", F.explode(copies).alias("words")))
    # Each word with the gap behind it, so that the part keeps its line breaks.
    spaced = F.split(F.ltrim("row.text", F.lit(BLANKS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(spaced, F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), part).otherwise(F.col("row.text"))
    return taken.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in names])
