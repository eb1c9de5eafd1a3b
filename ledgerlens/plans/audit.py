"""Audit jobs over a folder of warehouse tables (wh_invoices, wh_lines, ...).

Each function takes the session and the folder holding the tables and returns
the result DataFrame; nothing runs until the caller acts on it.  The SQL
constants state the same results for DuckDB over views named like the tables;
the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
CORRECTION_RATIO = 0.6


def _wh(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "wh_lines"), read_table(spark, tables_dir, "wh_invoices")


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, invoices = _wh(spark, tables_dir)
    return A.audited_lines(lines, invoices)


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audited_headers(*_wh(spark, tables_dir))


def join_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse lines with the header columns the audit needs."""
    lines, invoices = _wh(spark, tables_dir)
    return A.join_invoice_lines(lines, invoices).select(
        "line_item_id", "invoice_id", "file_name", "invoice_number", "description", "quantity",
        "unit_price", "amount", "subtotal", "discount", "taxes", "total_amount")


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined lines with null money as 0 and null names as ''."""
    lines, invoices = _wh(spark, tables_dir)
    return A.fill_defaults(A.join_invoice_lines(lines, invoices)).select(
        "line_item_id", "file_name", "invoice_number", "description", "quantity", "unit_price",
        "amount", "subtotal", "discount", "taxes", "total_amount")


def recompute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's recomputed invoice total."""
    return _base(spark, tables_dir).select(
        "line_item_id", "file_name", "subtotal", "discount", "taxes", "total_amount",
        "corrected_total_amount")


def find_wrong_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose stated total is off at two decimals."""
    return A.find_wrong_invoices(_headers(spark, tables_dir))


def choose_corrections(spark: SparkSession, tables_dir: str, ratio: float = CORRECTION_RATIO,
                       seed: int = SEED) -> DataFrame:
    """The seeded share of wrong files that gets corrected."""
    return A.choose_corrections(A.find_wrong_invoices(_headers(spark, tables_dir)), ratio, seed)


def apply_corrections(spark: SparkSession, tables_dir: str, ratio: float = CORRECTION_RATIO,
                      seed: int = SEED) -> DataFrame:
    """Lines with the chosen files' totals overwritten."""
    lines, invoices = _wh(spark, tables_dir)
    headers = A.audited_headers(lines, invoices)
    chosen = A.choose_corrections(A.find_wrong_invoices(headers), ratio, seed)
    return A.attach_lines(lines, A.apply_corrections(headers, chosen)).select(
        "line_item_id", "file_name", "corrected_applied", "total_amount", "corrected_total_amount")


def check_total_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: do the stated and recomputed totals agree at cents?"""
    return A.check_total_formula(_base(spark, tables_dir)).select(
        "line_item_id", "file_name", "total_formula_correct")


def compute_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the under-billed amount, never negative."""
    return A.compute_loss(_base(spark, tables_dir)).select("line_item_id", "file_name", "saving_loss")


def invoice_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: its loss and the largest loss of its file."""
    lines, invoices = _wh(spark, tables_dir)
    losses = A.invoice_loss(A.compute_loss(A.audited_headers(lines, invoices)))
    return A.attach_lines(lines, losses).select(
        "line_item_id", "file_name", "saving_loss", "saving_loss_invoice")


def loss_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, wrong files, total loss and mean loss per file."""
    headers = _headers(spark, tables_dir)
    return A.loss_summary(A.compute_loss(headers), A.find_wrong_invoices(headers))


def label_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the label of its file."""
    lines, invoices = _wh(spark, tables_dir)
    labels = A.label_invoices(A.check_total_formula(A.audited_headers(lines, invoices)))
    return A.attach_lines(lines, labels).select(
        "line_item_id", "file_name", "invoice_label", "label")


def binary_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: 1 when its invoice lost nothing, else 0."""
    return A.binary_target(A.compute_loss(_base(spark, tables_dir))).select(
        "line_item_id", "file_name", "saving_loss", "label_num")


def underbilled_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: stated and recomputed total, under-billed amount and label."""
    lines, invoices = _wh(spark, tables_dir)
    return A.underbilled_invoices(lines, invoices)


def audit_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   ratio: float = CORRECTION_RATIO, seed: int = SEED) -> DataFrame:
    """The line-level training table (corrections applied), written under
    ``out_dir``/training with the audit counts logged, and read back."""
    return run_audit(spark, tables_dir, out_dir or work_path(spark, "audit"), ratio, seed)


def audit_counts(spark: SparkSession, tables_dir: str, ratio: float = CORRECTION_RATIO,
                 seed: int = SEED) -> DataFrame:
    """Files, wrong files, corrected files, total and mean loss after the
    seeded corrections."""
    lines, invoices = _wh(spark, tables_dir)
    return A.audit_counts(lines, invoices, ratio, seed)


def run_audit(spark: SparkSession, tables_dir: str, out_dir: str, ratio: float = CORRECTION_RATIO,
              seed: int = SEED) -> DataFrame:
    """Write the training table under ``out_dir``/training, log the audit
    counts, and return the written table read back.  The chosen files are
    written first, so the table and the counts share one draw."""
    lines, invoices = _wh(spark, tables_dir)
    headers = A.audited_headers(lines, invoices)
    wrong = A.find_wrong_invoices(headers)
    A.choose_corrections(wrong, ratio, seed).write.mode("overwrite").parquet(f"{out_dir}/chosen")
    chosen = spark.read.parquet(f"{out_dir}/chosen")
    A.training_from(lines, headers, chosen).write.mode("overwrite").parquet(f"{out_dir}/training")
    training = spark.read.parquet(f"{out_dir}/training")
    counts = A.counts_from(training, wrong, chosen).first()
    log.info("audit: %s files, %s wrong, %s corrected, total loss %.2f, mean loss %s",
             counts["files"], counts["wrong_files"], counts["corrected_files"],
             counts["total_loss"], counts["avg_loss_per_invoice"])
    return training


def approx_loss_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of under-billing per under-billed file."""
    return A.approx_loss_percentiles(underbilled_invoices(spark, tables_dir))


def vendor_billing_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor name: files, wrong, under-billed and total loss."""
    _, invoices = _wh(spark, tables_dir)
    return A.vendor_billing_errors(underbilled_invoices(spark, tables_dir), invoices,
                                   read_table(spark, tables_dir, "wh_vendors"))


def customer_loss_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k customers most under-billed in total."""
    _, invoices = _wh(spark, tables_dir)
    return A.customer_loss_top_k(underbilled_invoices(spark, tables_dir), invoices,
                                 read_table(spark, tables_dir, "wh_customers"), k)


def approx_distinct_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor_id: lines and an estimate of distinct descriptions."""
    lines, invoices = _wh(spark, tables_dir)
    return A.approx_distinct_descriptions(lines, invoices)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the tables; round2 is round_even at
# cents of x * 100.

AUDITED_LINES_SQL = """
WITH j AS (
  SELECT l.line_item_id, l.invoice_id,
         coalesce(i.file_name, '') AS file_name, coalesce(i.invoice_number, '') AS invoice_number,
         coalesce(l.description, '') AS description,
         coalesce(l.quantity, 0.0) AS quantity, coalesce(l.unit_price, 0.0) AS unit_price,
         coalesce(l.amount, 0.0) AS amount, coalesce(i.subtotal, 0.0) AS subtotal,
         coalesce(i.discount, 0.0) AS discount, coalesce(i.taxes, 0.0) AS taxes,
         coalesce(i.total_amount, 0.0) AS total_amount
  FROM wh_lines l JOIN wh_invoices i ON l.invoice_id = i.invoice_id)
SELECT *, round_even(((subtotal - discount) + taxes) * 100.0, 0) / 100.0 AS corrected_total_amount
FROM j
"""

_R2 = "round_even({} * 100.0, 0) / 100.0"

JOIN_INVOICE_LINES_SQL = """
SELECT l.line_item_id, l.invoice_id, i.file_name, i.invoice_number, l.description, l.quantity,
       l.unit_price, l.amount, i.subtotal, i.discount, i.taxes, i.total_amount
FROM wh_lines l JOIN wh_invoices i ON l.invoice_id = i.invoice_id
"""

FILL_DEFAULTS_SQL = f"""
SELECT line_item_id, file_name, invoice_number, description, quantity, unit_price, amount,
       subtotal, discount, taxes, total_amount
FROM ({AUDITED_LINES_SQL})
"""

RECOMPUTE_TOTALS_SQL = f"""
SELECT line_item_id, file_name, subtotal, discount, taxes, total_amount, corrected_total_amount
FROM ({AUDITED_LINES_SQL})
"""

FIND_WRONG_INVOICES_SQL = f"""
SELECT file_name, total_amount, corrected_total_amount FROM (
  SELECT file_name, arg_min(total_amount, line_item_id) AS total_amount,
         arg_min(corrected_total_amount, line_item_id) AS corrected_total_amount
  FROM ({AUDITED_LINES_SQL}) GROUP BY file_name)
WHERE {_R2.format('total_amount')} <> {_R2.format('corrected_total_amount')}
"""

CHOOSE_CORRECTIONS_SQL = f"""
SELECT file_name FROM (
  SELECT file_name, row_number() OVER (ORDER BY md5('{SEED}:' || file_name), file_name) AS r,
         count(*) OVER () AS n
  FROM ({FIND_WRONG_INVOICES_SQL}))
WHERE r <= floor(n * {CORRECTION_RATIO})
"""

APPLY_CORRECTIONS_SQL = f"""
SELECT a.line_item_id, a.file_name, c.file_name IS NOT NULL AS corrected_applied,
       CASE WHEN c.file_name IS NOT NULL THEN a.corrected_total_amount ELSE a.total_amount END
         AS total_amount,
       a.corrected_total_amount
FROM ({AUDITED_LINES_SQL}) a LEFT JOIN ({CHOOSE_CORRECTIONS_SQL}) c ON a.file_name = c.file_name
"""

CHECK_TOTAL_FORMULA_SQL = f"""
SELECT line_item_id, file_name,
       {_R2.format('total_amount')} = {_R2.format('corrected_total_amount')} AS total_formula_correct
FROM ({AUDITED_LINES_SQL})
"""

COMPUTE_LOSS_SQL = f"""
SELECT line_item_id, file_name, greatest(corrected_total_amount - total_amount, 0.0) AS saving_loss
FROM ({AUDITED_LINES_SQL})
"""

INVOICE_LOSS_SQL = f"""
SELECT line_item_id, file_name, saving_loss,
       max(saving_loss) OVER (PARTITION BY file_name) AS saving_loss_invoice
FROM ({COMPUTE_LOSS_SQL})
"""

LOSS_SUMMARY_SQL = f"""
SELECT count(*) AS files, (SELECT count(*) FROM ({FIND_WRONG_INVOICES_SQL})) AS wrong_files,
       coalesce(sum(loss), 0.0) AS total_loss, sum(loss) / nullif(count(*), 0) AS avg_loss_per_invoice
FROM (SELECT file_name, max(saving_loss) AS loss FROM ({COMPUTE_LOSS_SQL}) GROUP BY file_name)
"""

LABEL_INVOICES_SQL = f"""
SELECT line_item_id, file_name,
       CASE WHEN bool_and(total_formula_correct) OVER (PARTITION BY file_name)
            THEN 'correct' ELSE 'not_correct' END AS invoice_label,
       CASE WHEN bool_and(total_formula_correct) OVER (PARTITION BY file_name)
            THEN 'correct' ELSE 'not_correct' END AS label
FROM ({CHECK_TOTAL_FORMULA_SQL})
"""

BINARY_TARGET_SQL = f"""
SELECT line_item_id, file_name, saving_loss, CAST(saving_loss = 0.0 AS INTEGER) AS label_num
FROM ({COMPUTE_LOSS_SQL})
"""

UNDERBILLED_INVOICES_SQL = f"""
SELECT file_name,
       arg_min(total_amount, line_item_id) AS total_amount,
       arg_min(corrected_total_amount, line_item_id) AS corrected_total_amount,
       max(greatest(corrected_total_amount - total_amount, 0.0)) AS saving_loss,
       CASE WHEN bool_and({_R2.format('total_amount')} = {_R2.format('corrected_total_amount')})
            THEN 'correct' ELSE 'not_correct' END AS invoice_label
FROM ({AUDITED_LINES_SQL})
GROUP BY file_name
"""

AUDIT_INVOICES_SQL = f"""
WITH a AS ({AUDITED_LINES_SQL}),
c AS ({CHOOSE_CORRECTIONS_SQL}),
f AS (
  SELECT a.*, CASE WHEN c.file_name IS NOT NULL THEN a.corrected_total_amount
                   ELSE a.total_amount END AS fixed_total
  FROM a LEFT JOIN c ON a.file_name = c.file_name),
o AS (
  SELECT *, {_R2.format('fixed_total')} = {_R2.format('corrected_total_amount')} AS ok FROM f)
SELECT file_name, invoice_number, line_item_id, description, quantity, unit_price, amount,
       subtotal, discount, taxes, fixed_total AS total_amount, corrected_total_amount,
       greatest(corrected_total_amount - fixed_total, 0.0) AS saving_loss,
       CASE WHEN bool_and(ok) OVER (PARTITION BY file_name) THEN 'correct' ELSE 'not_correct' END
         AS invoice_label,
       CASE WHEN bool_and(ok) OVER (PARTITION BY file_name) THEN 'correct' ELSE 'not_correct' END
         AS label
FROM o
"""

_FILE_KEYS_SQL = """
SELECT file_name, arg_min_null(vendor_id, invoice_id) AS vendor_id,
       arg_min_null(customer_id, invoice_id) AS customer_id
FROM wh_invoices GROUP BY file_name
"""

VENDOR_BILLING_ERRORS_SQL = f"""
SELECT v.name AS vendor_name, count(*) AS files,
       count(*) FILTER (WHERE u.invoice_label = 'not_correct') AS wrong_files,
       count(*) FILTER (WHERE u.saving_loss > 0) AS underbilled_files,
       sum(u.saving_loss) AS total_loss
FROM ({UNDERBILLED_INVOICES_SQL}) u
LEFT JOIN ({_FILE_KEYS_SQL}) k ON u.file_name = k.file_name
LEFT JOIN wh_vendors v ON k.vendor_id = v.vendor_id
GROUP BY v.name
"""

CUSTOMER_LOSS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_R2.format('total_loss')} DESC, name ASC NULLS LAST,
                                address ASC NULLS LAST) AS INTEGER) AS rank,
       name, address, files, total_loss
FROM (
  SELECT c.name, c.address, count(*) AS files, sum(u.saving_loss) AS total_loss
  FROM ({UNDERBILLED_INVOICES_SQL}) u
  JOIN ({_FILE_KEYS_SQL}) k ON u.file_name = k.file_name
  JOIN wh_customers c ON k.customer_id = c.customer_id
  GROUP BY c.name, c.address)
ORDER BY rank
LIMIT 10
"""

AUDIT_COUNTS_SQL = f"""
SELECT count(*) AS files, (SELECT count(*) FROM ({FIND_WRONG_INVOICES_SQL})) AS wrong_files,
       (SELECT count(*) FROM ({CHOOSE_CORRECTIONS_SQL})) AS corrected_files,
       coalesce(sum(loss), 0.0) AS total_loss, sum(loss) / count(*) AS avg_loss_per_invoice
FROM (SELECT file_name, max(saving_loss) AS loss FROM ({AUDIT_INVOICES_SQL}) GROUP BY file_name)
"""
