"""Evaluation jobs over the scored test lines (table scored_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import metrics as M
from ledgerlens.sources.reports import read_csv, write_csv
from ledgerlens.sources.reports import write_reports as _write_reports
from ledgerlens.sources.tables import read_table
from ledgerlens.session import work_path


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_lines")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accuracy(_scored(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(_scored(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_curve(_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(_scored(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.precision_recall_curve(_scored(spark, tables_dir))


def approval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approval_coverage(_scored(spark, tables_dir))


def leakage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.leakage_cost(_scored(spark, tables_dir))


def false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.false_positives(_scored(spark, tables_dir)).select(
        "file_name", "invoice_number", "line_item_id", "description", "total_amount",
        "saving_loss", "label", "label_num", "pred_num", "pred_prob")


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_labels(_scored(spark, tables_dir)).select(
        "line_item_id", "file_name", "pred_label", "actual_label")


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the predictions and chart tables of scored_lines under one
    prefix; one row per report with its row count read back."""
    return _write_reports(_scored(spark, tables_dir), out_dir or work_path(spark, "reports"))


def evaluation_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All headline figures of the evaluation in one table, written beside the
    reports under ``out_dir`` and read back."""
    path = f"{out_dir or work_path(spark, 'reports')}/evaluation_metrics"
    write_csv(M.evaluation_metrics(_scored(spark, tables_dir)), path)
    return read_csv(spark, path, "metric string, value double")


# ---------------------------------------------------------------- reference SQL

ACCURACY_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE pred_num = label_num) AS correct_rows,
       count(*) FILTER (WHERE pred_num = label_num) / nullif(count(*), 0)::DOUBLE AS accuracy,
       100.0 * count(*) FILTER (WHERE pred_num = label_num) / nullif(count(*), 0)::DOUBLE
         AS accuracy_pct
FROM scored_lines
"""

CONFUSION_MATRIX_SQL = """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM scored_lines s WHERE s.label_num = a.actual AND s.pred_num = p.predicted)
         AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE label_num = 0 AND pred_num = 0) AS c00,
         count(*) FILTER (WHERE label_num = 0 AND pred_num = 1) AS c01,
         count(*) FILTER (WHERE label_num = 1 AND pred_num = 0) AS c10,
         count(*) FILTER (WHERE label_num = 1 AND pred_num = 1) AS c11,
         count(*) AS n
  FROM scored_lines),
m AS (
  SELECT n, c00 + c01 AS s0, c10 + c11 AS s1,
         CASE WHEN c00 + c10 = 0 THEN 0.0 ELSE c00 / (c00 + c10) END AS p0,
         CASE WHEN c00 + c01 = 0 THEN 0.0 ELSE c00 / (c00 + c01) END AS r0,
         CASE WHEN c01 + c11 = 0 THEN 0.0 ELSE c11 / (c01 + c11) END AS p1,
         CASE WHEN c10 + c11 = 0 THEN 0.0 ELSE c11 / (c10 + c11) END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM f
"""

_SCORE_GROUPS_SQL = """
WITH g AS (
  SELECT pred_prob AS score, count(*) FILTER (WHERE label_num = 1) AS pos,
         count(*) FILTER (WHERE label_num = 0) AS neg
  FROM scored_lines GROUP BY pred_prob)
SELECT score, pos, neg,
       sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
       sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
       row_number() OVER (ORDER BY score DESC) AS i,
       row_number() OVER (ORDER BY score) AS j,
       count(*) OVER () AS m, sum(pos) OVER () AS P, sum(neg) OVER () AS N
FROM g
"""

ROC_CURVE_SQL = f"""
WITH c AS ({_SCORE_GROUPS_SQL}),
k AS (
  SELECT *, lag(tp) OVER (ORDER BY i) AS tpp, lead(tp) OVER (ORDER BY i) AS tpn,
         lag(fp) OVER (ORDER BY i) AS fpp, lead(fp) OVER (ORDER BY i) AS fpn
  FROM c),
kept AS (
  SELECT * FROM k
  WHERE i = 1 OR i = m OR fpp - 2 * fp + fpn <> 0 OR tpp - 2 * tp + tpn <> 0)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score,
       CASE WHEN N = 0 THEN NULL ELSE fp / N END::DOUBLE,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END::DOUBLE
FROM kept
"""

ROC_AUC_SQL = f"""
SELECT CASE WHEN max(P) = 0 OR max(N) = 0 OR max(P) IS NULL THEN NULL
            ELSE sum(neg * ((tp - pos) + 0.5 * pos)) / (max(P) * max(N)) END::DOUBLE AS auc
FROM ({_SCORE_GROUPS_SQL})
"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT CAST(j AS INTEGER) AS point, score AS threshold, (tp / (tp + fp))::DOUBLE AS precision,
       CASE WHEN P = 0 THEN 1.0 ELSE tp / P END::DOUBLE AS recall
FROM ({_SCORE_GROUPS_SQL})
UNION ALL
SELECT CAST((SELECT count(DISTINCT pred_prob) FROM scored_lines) + 1 AS INTEGER),
       NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE
"""

APPROVAL_COVERAGE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE pred_num = 1) AS approved,
       count(*) FILTER (WHERE pred_num = 1) / nullif(count(*), 0)::DOUBLE AS coverage,
       count(*) FILTER (WHERE pred_num = 1 AND label_num = 0) AS false_positives,
       count(*) FILTER (WHERE pred_num = 1 AND label_num = 0) / nullif(count(*), 0)::DOUBLE
         AS false_positive_share
FROM scored_lines
"""

LEAKAGE_COST_SQL = """
SELECT leaked, possible, possible - leaked AS avoided,
       CASE WHEN possible = 0 THEN NULL ELSE (possible - leaked) / possible END AS avoided_share
FROM (SELECT coalesce(sum(saving_loss) FILTER (WHERE pred_num = 1 AND label_num = 0), 0.0) AS leaked,
             coalesce(sum(saving_loss), 0.0) AS possible
      FROM scored_lines)
"""

FALSE_POSITIVES_SQL = """
SELECT file_name, invoice_number, line_item_id, description, total_amount, saving_loss, label,
       label_num, pred_num, pred_prob
FROM scored_lines WHERE pred_num = 1 AND label_num = 0
"""

DECODE_LABELS_SQL = """
SELECT line_item_id, file_name,
       CASE WHEN pred_num = 1 THEN 'correct' ELSE 'not_correct' END AS pred_label,
       CASE WHEN label_num = 1 THEN 'correct' ELSE 'not_correct' END AS actual_label
FROM scored_lines
"""

_INVOICE_LEAKAGE_SQL = """
SELECT leaked, possible, possible - leaked AS avoided, (possible - leaked) / nullif(possible, 0) AS avoided_share
FROM (SELECT coalesce(sum(leak), 0.0) AS leaked, coalesce(sum(loss), 0.0) AS possible
      FROM (SELECT max(saving_loss) AS loss, max(saving_loss) FILTER (WHERE pred_num = 1 AND label_num = 0) AS leak
            FROM scored_lines GROUP BY file_name))
"""

EVALUATION_METRICS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS metric, {c}::DOUBLE AS value FROM ({sql})"
     for sql, columns in ((ACCURACY_SQL, ["accuracy"]), (ROC_AUC_SQL, ["auc"]),
                          (APPROVAL_COVERAGE_SQL, ["coverage", "false_positive_share"]),
                          (LEAKAGE_COST_SQL, ["leaked", "possible", "avoided", "avoided_share"]))
     for c in columns]
    + [f"SELECT '{c}_' || class, {c}::DOUBLE FROM ({CLASSIFICATION_REPORT_SQL}) WHERE class IN ('0', '1')"
       for c in ("precision", "recall", "f1")]
    + [f"SELECT 'invoice_{c}', {c}::DOUBLE FROM ({_INVOICE_LEAKAGE_SQL})"
       for c in ("leaked", "possible", "avoided", "avoided_share")])
