"""Audit of stated invoice totals: recompute, compare, correct, cost and label.

Every figure that decides a verdict stands in the invoice header, so files are
judged on one row per header (``audited_headers``): lines are only reduced to
the first of each invoice, which combines map-side, and a header that holds a
third of all lines counts as one row.  The verdicts meet the lines in a single
join on ``invoice_id`` (``attach_lines``), whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY_COLUMNS, equal_at_cents, round2
from ledgerlens.operators.ranking import hash_rank, times_fraction

LINE_COLUMNS = ["line_item_id", "invoice_id", "description", "quantity", "unit_price", "amount"]
HEADER_COLUMNS = ["invoice_id", "file_name", "invoice_number", "subtotal", "discount", "taxes",
                  "total_amount"]
JOINED_COLUMNS = ["line_item_id", "invoice_id", "file_name", "invoice_number", "description",
                  "quantity", "unit_price", "amount", "subtotal", "discount", "taxes",
                  "total_amount"]
TEXT_DEFAULTS = ["file_name", "invoice_number", "description"]
TRAINING_COLUMNS = ["file_name", "invoice_number", "line_item_id", "description", "quantity",
                    "unit_price", "amount", "subtotal", "discount", "taxes", "total_amount",
                    "corrected_total_amount", "saving_loss", "invoice_label", "label"]


def join_invoice_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Inner equi-join of warehouse lines to their headers on invoice_id."""
    return (lines.select(*LINE_COLUMNS)
            .join(invoices.select(*HEADER_COLUMNS), "invoice_id", "inner")
            .select(*JOINED_COLUMNS))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null money and quantities become 0.0; null file name, invoice number
    and description become ''; those of them that ``df`` has."""
    # fillna would turn NaN into 0 as well
    money = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in MONEY_COLUMNS if c in df.columns}
    return df.withColumns(money).fillna("", subset=[c for c in TEXT_DEFAULTS if c in df.columns])


def recompute_totals(df: DataFrame) -> DataFrame:
    """corrected_total_amount = round2((subtotal - discount) + taxes)."""
    x = (F.col("subtotal") - F.col("discount")) + F.col("taxes")
    return df.withColumn("corrected_total_amount", round2(x))


def audited_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Joined, defaulted lines with their recomputed total."""
    return recompute_totals(fill_defaults(join_invoice_lines(lines, invoices)))


def audited_headers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Defaulted headers that have lines, with their recomputed total and, as
    ``line_item_id``, their first line."""
    first = lines.groupBy("invoice_id").agg(F.min("line_item_id").alias("line_item_id"))
    return recompute_totals(fill_defaults(invoices.select(*HEADER_COLUMNS).join(first, "invoice_id")))


def attach_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Defaulted lines with everything that their header row carries."""
    return fill_defaults(lines.select(*LINE_COLUMNS)).join(headers.drop("line_item_id"), "invoice_id")


def first_rows_per_file(df: DataFrame) -> DataFrame:
    """Stated and recomputed total of each file's line with the smallest
    line_item_id."""
    return df.groupBy("file_name").agg(*_first_totals())


def _first_totals() -> list:
    """The two totals of the line with the smallest line_item_id, as two
    min_by aggregates over fixed-width values, which Spark runs as a hash
    aggregate (one struct-valued min_by would need a sort-based one)."""
    by = F.col("line_item_id")
    return [F.min_by("total_amount", by).alias("total_amount"),
            F.min_by("corrected_total_amount", by).alias("corrected_total_amount")]


def find_wrong_invoices(df: DataFrame) -> DataFrame:
    """Files whose first line's stated total differs from the recomputed one
    at two decimals."""
    first = first_rows_per_file(df)
    return first.where(~equal_at_cents("total_amount", "corrected_total_amount"))


def choose_corrections(wrong: DataFrame, ratio: float = 0.6, seed: int = 42) -> DataFrame:
    """Exactly floor(n * ratio) of the wrong files, drawn by seeded hash."""
    files = wrong.select("file_name").distinct()
    size = files.agg(F.floor(times_fraction(F.count(F.lit(1)), ratio))).scalar()
    return hash_rank(files, ["file_name"], seed).where(F.col("rank") <= size).select("file_name")


def apply_corrections(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """On every line of a chosen file, total_amount becomes the recomputed
    total; corrected_applied tells which lines changed."""
    marker = chosen.select("file_name").distinct().withColumn("_chosen", F.lit(True))
    out = df.join(marker, "file_name", "left")
    applied = F.coalesce(F.col("_chosen"), F.lit(False))
    return (out.withColumn("corrected_applied", applied)
            .withColumn("total_amount",
                        F.when(applied, F.col("corrected_total_amount")).otherwise(F.col("total_amount")))
            .drop("_chosen"))


def check_total_formula(df: DataFrame) -> DataFrame:
    return df.withColumn("total_formula_correct",
                         equal_at_cents("total_amount", "corrected_total_amount"))


def compute_loss(df: DataFrame) -> DataFrame:
    """saving_loss = max(corrected - stated, 0); over-billing costs nothing."""
    diff = F.col("corrected_total_amount") - F.col("total_amount")
    return df.withColumn("saving_loss", F.greatest(diff, F.lit(0.0)))


def invoice_loss(df: DataFrame) -> DataFrame:
    """Largest loss of each file, attached to all its rows."""
    per_file = df.groupBy("file_name").agg(F.max("saving_loss").alias("saving_loss_invoice"))
    return df.join(per_file, "file_name", "inner")


def label_invoices(df: DataFrame) -> DataFrame:
    """'correct' when every row of the file passes the total check."""
    per_file = df.groupBy("file_name").agg(F.bool_and("total_formula_correct").alias("_all_ok"))
    label = F.when(F.col("_all_ok"), F.lit("correct")).otherwise(F.lit("not_correct"))
    return (df.join(per_file, "file_name", "inner")
            .withColumn("invoice_label", label).withColumn("label", label).drop("_all_ok"))


def binary_target(df: DataFrame) -> DataFrame:
    """label_num = 1 for lines without loss, else 0."""
    return df.withColumn("label_num", (F.col("saving_loss") == 0.0).cast("int"))


def loss_summary(with_loss: DataFrame, wrong: DataFrame) -> DataFrame:
    """Files, wrong files, total per-invoice loss and its mean over all files."""
    per_file = with_loss.groupBy("file_name").agg(F.max("saving_loss").alias("loss"))
    wrong_files = wrong.agg(F.count(F.lit(1))).scalar()
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        wrong_files.alias("wrong_files"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("total_loss"),
        F.try_divide(F.sum("loss"), F.count(F.lit(1)).cast("double")).alias("avg_loss_per_invoice"),
    ).select("files", F.col("wrong_files").cast("long"), "total_loss", "avg_loss_per_invoice")


def training_from(lines: DataFrame, headers: DataFrame, chosen: DataFrame) -> DataFrame:
    """The training table from lines, audited headers and the files chosen for
    correction."""
    scored = compute_loss(check_total_formula(apply_corrections(headers, chosen)))
    return attach_lines(lines, label_invoices(scored)).select(*TRAINING_COLUMNS)


def build_training_table(lines: DataFrame, invoices: DataFrame, ratio: float = 0.6,
                         seed: int = 42) -> DataFrame:
    """The line-level training table: totals recomputed, a seeded share of
    wrong files corrected, loss and labels attached."""
    headers = audited_headers(lines, invoices)
    return training_from(lines, headers, choose_corrections(find_wrong_invoices(headers), ratio, seed))


def counts_from(with_loss: DataFrame, wrong: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row: files, wrong files, corrected files, total loss per file and
    its mean over all files."""
    per_file = with_loss.groupBy("file_name").agg(F.max("saving_loss").alias("loss"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        wrong.agg(F.count(F.lit(1))).scalar().alias("wrong_files"),
        chosen.agg(F.count(F.lit(1))).scalar().alias("corrected_files"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("total_loss"),
        F.try_divide(F.sum("loss"), F.count(F.lit(1)).cast("double")).alias("avg_loss_per_invoice"))


def audit_counts(lines: DataFrame, invoices: DataFrame, ratio: float = 0.6,
                 seed: int = 42) -> DataFrame:
    """One row: wrong and corrected files, total and mean loss per file of the
    audit (after corrections)."""
    headers = audited_headers(lines, invoices)
    wrong = find_wrong_invoices(headers)
    chosen = choose_corrections(wrong, ratio, seed)
    return counts_from(compute_loss(apply_corrections(headers, chosen)), wrong, chosen)


def underbilled_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per file with lines: first line's stated and recomputed total,
    the largest line loss and the all-lines-pass label.  No corrections."""
    df = compute_loss(check_total_formula(audited_headers(lines, invoices)))
    agg = df.groupBy("file_name").agg(
        *_first_totals(), F.max("saving_loss").alias("saving_loss"),
        F.bool_and("total_formula_correct").alias("_all_ok"))
    return agg.select(
        "file_name", "total_amount", "corrected_total_amount", "saving_loss",
        F.when(F.col("_all_ok"), F.lit("correct")).otherwise(F.lit("not_correct")).alias("invoice_label"))


def file_header_keys(invoices: DataFrame) -> DataFrame:
    """vendor_id and customer_id of each file's header with the smallest
    invoice_id."""
    by = F.col("invoice_id")
    return invoices.groupBy("file_name").agg(F.min_by("vendor_id", by).alias("vendor_id"),
                                             F.min_by("customer_id", by).alias("customer_id"))


def vendor_billing_errors(files: DataFrame, invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor name: files, wrong files, under-billed files, total loss."""
    keyed = files.join(file_header_keys(invoices), "file_name", "left")
    named = keyed.join(vendors.select("vendor_id", F.col("name").alias("vendor_name")),
                       "vendor_id", "left")
    return named.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("invoice_label") == "not_correct").alias("wrong_files"),
        F.count_if(F.col("saving_loss") > 0).alias("underbilled_files"),
        F.sum("saving_loss").alias("total_loss"))


def customer_loss_top_k(files: DataFrame, invoices: DataFrame, customers: DataFrame,
                        k: int = 10) -> DataFrame:
    """The k customers (name, address) with the largest total under-billing."""
    keyed = files.join(file_header_keys(invoices), "file_name", "inner")
    named = keyed.join(customers.select("customer_id", "name", "address"), "customer_id", "inner")
    per_customer = named.groupBy("name", "address").agg(
        F.count(F.lit(1)).alias("files"), F.sum("saving_loss").alias("total_loss"))
    order = [round2("total_loss").desc(), F.col("name").asc_nulls_last(),
             F.col("address").asc_nulls_last()]
    top = per_customer.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "name", "address", "files", "total_loss")


def approx_loss_percentiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the loss of
    under-billed files (rank error at most n / accuracy)."""
    pos = files.where(F.col("saving_loss") > 0)
    pct = F.percentile_approx("saving_loss", [0.5, 0.9, 0.99], accuracy)
    return pos.agg(F.count(F.lit(1)).alias("underbilled_files"), pct.alias("_p")).select(
        "underbilled_files", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"))


def approx_distinct_descriptions(lines: DataFrame, invoices: DataFrame,
                                 log_buckets: int = 14) -> DataFrame:
    """Per vendor_id: exact line count and a HyperLogLog sketch's estimate of
    the distinct non-null descriptions, which is exact for small counts."""
    joined = lines.select("invoice_id", "description").join(
        invoices.select("invoice_id", "vendor_id"), "invoice_id", "inner")
    return joined.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("description", log_buckets)), F.lit(0))
        .alias("distinct_descriptions"))


def duplicate_invoice_numbers(clean: DataFrame) -> DataFrame:
    """Invoice numbers (null as one) carried by two or more files."""
    agg = clean.groupBy("invoice_number").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.min("file_name").alias("kept_file"))
    return agg.where(F.col("files") >= 2)
