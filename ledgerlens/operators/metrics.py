"""Classifier evaluation over scored lines (actual class, predicted class,
probability of class 1).  Every metric is per scored row.

Scalar metrics are single aggregations.  Curves work on one row per distinct
score; running counts over the scores use ``bucket_positions`` with buckets
from approximate score quantiles, so no window ever sees all scores in one
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import bucket_positions, ordered_buckets

LABEL = "label_num"
PRED = "pred_num"
SCORE = "pred_prob"


def label_text(c: Column) -> Column:
    return F.when(c == 1, F.lit("correct")).otherwise(F.lit("not_correct"))


def decode_labels(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    """pred_label and actual_label: 'correct' for class 1, else 'not_correct'."""
    return (df.withColumn("pred_label", label_text(F.col(pred)))
            .withColumn("actual_label", label_text(F.col(label))))


def accuracy(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    rows = F.count(F.lit(1))
    right = F.count_if(F.col(pred) == F.col(label))
    acc = F.try_divide(right.cast("double"), rows.cast("double"))
    return df.agg(rows.alias("rows"), right.alias("correct_rows"), acc.alias("accuracy"),
                  (acc * 100.0).alias("accuracy_pct"))


def _cells(df: DataFrame, pred: str, label: str) -> DataFrame:
    def cell(a: int, p: int) -> Column:
        return F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"c{a}{p}")
    return df.agg(cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1), F.count(F.lit(1)).alias("n"))


def confusion_matrix(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    """Four rows, one per (actual, predicted) cell, zero when empty."""
    cells = _cells(df, pred, label)
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                              F.col(f"c{a}{p}").alias("rows"))
                     for a in (0, 1) for p in (0, 1)])
    return cells.select(F.inline(grid))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def classification_report(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted
    averages; 0/0 counts as 0."""
    c = _cells(df, pred, label)
    out = c
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        predicted = F.col(f"c0{k}") + F.col(f"c1{k}")
        actual = F.col(f"c{k}0") + F.col(f"c{k}1")
        out = (out.withColumn(f"p{k}", _safe_div(tp, predicted))
               .withColumn(f"r{k}", _safe_div(tp, actual))
               .withColumn(f"s{k}", actual))
        p, r = F.col(f"p{k}"), F.col(f"r{k}")
        out = out.withColumn(f"f{k}", F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)))

    def weighted(m: str) -> Column:
        return _safe_div(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), F.col("n"))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), F.col("n")))
    return out.select(F.inline(rows))


def approval_coverage(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    rows = F.count(F.lit(1))
    approved = F.count_if(F.col(pred) == 1)
    false_pos = F.count_if((F.col(pred) == 1) & (F.col(label) == 0))
    return df.agg(
        rows.alias("rows"), approved.alias("approved"),
        F.try_divide(approved.cast("double"), rows.cast("double")).alias("coverage"),
        false_pos.alias("false_positives"),
        F.try_divide(false_pos.cast("double"), rows.cast("double")).alias("false_positive_share"))


def leakage_cost(df: DataFrame, loss: str = "saving_loss", pred: str = PRED,
                 label: str = LABEL, grain: str = "line") -> DataFrame:
    """Loss on wrongly approved rows, loss on all rows, the avoided part and
    its share.  At grain 'line' an invoice's loss counts on each of its lines;
    at grain 'invoice' once per file: the largest of all its lines, and as leaked
    the largest of those wrongly approved."""
    if grain not in ("line", "invoice"):
        raise ValueError(f"grain must be 'line' or 'invoice', not {grain!r}")
    leak = F.when((F.col(pred) == 1) & (F.col(label) == 0), F.col(loss))
    if grain == "invoice":
        rows = df.groupBy("file_name").agg(F.max(loss).alias("loss"), F.max(leak).alias("leak"))
    else:
        rows = df.select(F.col(loss).alias("loss"), leak.alias("leak"))
    out = rows.agg(F.coalesce(F.sum("leak"), F.lit(0.0)).alias("leaked"),
                   F.coalesce(F.sum("loss"), F.lit(0.0)).alias("possible"))
    avoided = F.col("possible") - F.col("leaked")
    return out.select("leaked", "possible", avoided.alias("avoided"),
                      F.when(F.col("possible") == 0, F.lit(None).cast("double"))
                      .otherwise(avoided / F.col("possible")).alias("avoided_share"))


def false_positives(df: DataFrame, pred: str = PRED, label: str = LABEL) -> DataFrame:
    return df.where((F.col(pred) == 1) & (F.col(label) == 0))


def evaluation_metrics(df: DataFrame) -> DataFrame:
    """All headline figures as rows of metric and value: quality by class, AUC,
    approval coverage, and money leaked and saved per line and per invoice."""
    def named(figures: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
        return figures.select(F.inline(F.array(*[
            F.struct(F.lit(prefix + c).alias("metric"), F.col(c).cast("double").alias("value")) for c in columns])))

    report = classification_report(df)
    money = ["leaked", "possible", "avoided", "avoided_share"]
    by_class = report.where(F.col("class").isin("0", "1")).select(F.inline(F.array(*[
        F.struct(F.concat(F.lit(f"{c}_"), "class").alias("metric"), F.col(c).alias("value"))
        for c in ("precision", "recall", "f1")])))
    parts = [named(accuracy(df), ["accuracy"]), by_class, named(roc_auc(df), ["auc"]),
             named(approval_coverage(df), ["coverage", "false_positive_share"]),
             named(leakage_cost(df), money), named(leakage_cost(df, grain="invoice"), money, "invoice_")]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ curves

def score_groups(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """One row per distinct score with its positive and negative row counts,
    the running counts of rows scoring at least as high (tp, fp), and the
    distinct scores' positions: asc_pos ascending, desc_pos descending."""
    groups = df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"))
    bucketed = ordered_buckets(groups, "score", "_ob")
    ranked = bucket_positions(bucketed, "_ob", ["score"], pos_col="asc_pos",
                              sum_cols=["pos", "neg"])
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                        F.count(F.lit(1)).alias("m"))
    total_pos, total_neg, m = (totals.select(c).scalar() for c in ("P", "N", "m"))
    return ranked.select(
        "score", "pos", "neg", "asc_pos", "_ob",
        (m - F.col("asc_pos") + 1).alias("desc_pos"),
        (total_pos - F.col("cum_pos") + F.col("pos")).alias("tp"),
        (total_neg - F.col("cum_neg") + F.col("neg")).alias("fp"),
        total_pos.alias("P"), total_neg.alias("N"), m.alias("m"))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def roc_curve(df: DataFrame, score: str = SCORE, label: str = LABEL,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points by descending distinct score, from the origin; collinear
    interior points are dropped when ``drop_intermediate``.

    The step to a point is its score's (pos, neg), so the curve bends at a point
    where the next lower score has other counts.  That score is the row before
    within the bucket; for a bucket's first row it is the last of the bucket below,
    which a table of one row per bucket holds."""
    kept = score_groups(df, score, label)
    if drop_intermediate:
        step = F.struct("pos", "neg")
        last = kept.groupBy("_ob").agg(F.max_by(step, "asc_pos").alias("_last"))
        below = last.select("_ob", F.lag("_last").over(Window.orderBy("_ob")).alias("_below"))
        within = F.lag(step).over(Window.partitionBy("_ob").orderBy("score"))
        kept = (kept.withColumn("_next", within).join(F.broadcast(below), "_ob")
                .where((F.col("desc_pos") == 1) | (F.col("desc_pos") == F.col("m"))
                       | (step != F.coalesce("_next", "_below"))))
    numbered = bucket_positions(kept.withColumn("_nob", -F.col("_ob")), "_nob",
                                [F.col("score").desc()], pos_col="point")
    curve = numbered.select(
        F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
        _rate(F.col("fp"), F.col("N")).alias("fpr"), _rate(F.col("tp"), F.col("P")).alias("tpr"))
    origin = df.sparkSession.range(1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def roc_auc(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs
    ordered correctly, ties counting one half; null without both classes."""
    g = score_groups(df, score, label)
    above = F.col("tp") - F.col("pos")  # positives scoring strictly higher
    pairs = F.sum(F.col("neg") * (above + 0.5 * F.col("pos")))
    return g.agg(pairs.alias("_w"), F.first("P").alias("P"), F.first("N").alias("N")).select(
        F.when((F.col("P") == 0) | (F.col("N") == 0) | F.col("P").isNull(),
               F.lit(None).cast("double"))
        .otherwise(F.col("_w") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def precision_recall_curve(df: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Precision and recall per distinct score, ascending, then the end point
    (precision 1, recall 0)."""
    g = score_groups(df, score, label)
    curve = g.select(
        F.col("asc_pos").cast("int").alias("point"), F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"))
    m = df.groupBy(score).agg(F.lit(1)).agg(F.count(F.lit(1))).scalar()
    end = df.sparkSession.range(1).select(
        (m + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(end)
