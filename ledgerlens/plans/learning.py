"""Learning jobs: split audited lines by file, build features, train the
boosted-tree classifier of no-loss lines, save and reload the model bundle,
score the test split and publish the evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import features as FE
from ledgerlens.operators import model as MO
from ledgerlens.operators import splits as SP
from ledgerlens.operators.clean import clean_invoice_files
from ledgerlens.operators.flatten import TOTAL_FIELDS
from ledgerlens.operators.metrics import label_text
from ledgerlens.sources.invoices import read_invoice_files
from ledgerlens.sources.model_store import ModelBundle, has_bundle, load_bundle, save_bundle, save_scaler
from ledgerlens.sources.reports import write_reports
from ledgerlens.sources.tables import read_table
from ledgerlens.session import work_path

log = logging.getLogger(__name__)

SEED = 42


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "wh_lines")
    invoices = read_table(spark, tables_dir, "wh_invoices")
    return A.join_invoice_lines(lines, invoices)


def group_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each joined warehouse line with the split of its file."""
    return SP.group_split(_joined(spark, tables_dir), seed=seed).select(
        "line_item_id", "file_name", "split")


def split_summary(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return SP.split_summary(SP.group_split(_joined(spark, tables_dir), seed=seed))


# ---------------------------------------------------------------- reference SQL
# DuckDB; the products with the fractions are exact decimals, as in the jobs.

GROUP_SPLIT_SQL = f"""
WITH lines AS (
  SELECT l.line_item_id, i.file_name
  FROM wh_lines l JOIN wh_invoices i ON l.invoice_id = i.invoice_id),
files AS (
  SELECT file_name,
         row_number() OVER (ORDER BY md5('{SEED}:split:' || file_name), file_name) AS r,
         count(*) OVER () AS n
  FROM (SELECT DISTINCT file_name FROM lines)),
sized AS (
  SELECT file_name, r, ceil(n * 0.2) AS held, ceil(ceil(n * 0.2) * 0.5) AS tests FROM files)
SELECT lines.line_item_id, lines.file_name,
       CASE WHEN r <= tests THEN 'test' WHEN r <= held THEN 'validation' ELSE 'train' END AS split
FROM lines JOIN sized ON lines.file_name = sized.file_name
"""

SPLIT_SUMMARY_SQL = f"""
SELECT s.split, coalesce(c.files, 0) AS files, coalesce(c.rows, 0) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (SELECT split, count(DISTINCT file_name) AS files, count(*) AS rows
           FROM ({GROUP_SPLIT_SQL}) GROUP BY split) c ON s.split = c.split
"""


def embed_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 384-wide lexical vector per warehouse line description."""
    lines = read_table(spark, tables_dir, "wh_lines")
    return FE.embed_text(lines, "description", "vector").select("line_item_id", "vector")


def _scaled(spark: SparkSession, tables_dir: str, seed: int = SEED):
    rows = SP.group_split(A.fill_defaults(_joined(spark, tables_dir)), seed=seed)
    stats = FE.scaler_stats(rows.where(F.col("split") == "train"))
    return FE.apply_scaler(rows, stats), stats


def fit_apply_scaler(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     seed: int = SEED) -> DataFrame:
    """The seven numeric columns z-scored with training-split statistics;
    the statistics are saved under ``out_dir`` for scoring."""
    scaled, stats = _scaled(spark, tables_dir, seed)
    save_scaler(spark, stats, out_dir or work_path(spark, "scaler"))
    return scaled.select("line_item_id", "split", *FE.NUMERIC_FEATURES)


def assemble_features(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Description vector followed by the seven scaled numbers, per line."""
    scaled, _ = _scaled(spark, tables_dir, seed)
    embedded = FE.embed_text(scaled, "description", "vector")
    return FE.assemble_features(embedded).select("line_item_id", "split", "features")


# ------------------------------------------------------------------ training

def labelled_splits(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = SEED
                    ) -> DataFrame:
    """The audited training table with label_num and split, written under
    ``out_dir``/splits partitioned by split and read back (the written table
    is what training, validation and scoring read, so the audit runs once)."""
    lines = read_table(spark, tables_dir, "wh_lines")
    invoices = read_table(spark, tables_dir, "wh_invoices")
    return write_labelled_splits(lines, invoices, out_dir, seed)


def write_labelled_splits(lines: DataFrame, invoices: DataFrame, out_dir: str,
                          seed: int = SEED) -> DataFrame:
    """Audit warehouse lines and headers, add label_num and split, write the
    table partitioned by split under ``out_dir``/splits and read it back."""
    spark = lines.sparkSession
    table = A.binary_target(A.build_training_table(lines, invoices, seed=seed))
    split = SP.group_split(table, seed=seed)
    split.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    return spark.read.parquet(f"{out_dir}/splits")


def featurize(df: DataFrame, bundle_scaler: dict, width: int = FE.EMBED_WIDTH) -> DataFrame:
    """Rebuild the model features of audited lines with the given scaler."""
    return FE.model_features(FE.apply_scaler(df, bundle_scaler), "description", width)


def train_bundle(spark: SparkSession, splits: DataFrame, seed: int = SEED) -> ModelBundle:
    stats = FE.scaler_stats(splits.where(F.col("split") == "train"))
    train, validation = (featurize(splits.where(F.col("split") == s), stats) for s in ("train", "validation"))
    model = MO.choose_classifier(train, validation, seed=seed)
    return ModelBundle(model, stats, FE.LEXICAL_EMBEDDER, FE.EMBED_WIDTH)


def score_with(bundle: ModelBundle, df: DataFrame) -> DataFrame:
    return MO.score(featurize(df, bundle.scaler, bundle.width), bundle.classifier)


def train_underbilling_classifier(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Split, featurize, train, save the bundle, report the validation curve,
    check that the reloaded bundle scores the same, and return the test
    lines' predictions."""
    out_dir = out_dir or work_path(spark, "model")
    splits = labelled_splits(spark, tables_dir, out_dir, seed)
    bundle = train_bundle(spark, splits, seed)
    save_bundle(spark, bundle, f"{out_dir}/model")
    val = featurize(splits.where(F.col("split") == "validation"), bundle.scaler)
    curve = MO.validation_curve(bundle.classifier, val, spark).collect()
    log.info("validation log-loss by round: %s",
             [None if r["logloss"] is None else round(r["logloss"], 4) for r in curve])
    test = splits.where(F.col("split") == "test")
    scored = score_with(bundle, test).select("file_name", "line_item_id", "split", "label_num",
                                             "pred_num", "pred_prob")
    reloaded = score_with(load_bundle(spark, f"{out_dir}/model"), test)
    diff = (scored.select("line_item_id", F.col("pred_prob").alias("a"))
            .join(reloaded.select("line_item_id", F.col("pred_prob").alias("b")), "line_item_id")
            .where(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count())
    if diff:
        raise RuntimeError("the reloaded model bundle scores differently")
    return scored


def validation_curve(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     seed: int = SEED) -> DataFrame:
    """Validation log-loss after each of the 50 boosting rounds."""
    out_dir = out_dir or work_path(spark, "model")
    splits = labelled_splits(spark, tables_dir, out_dir, seed)
    bundle = train_bundle(spark, splits, seed)
    val = featurize(splits.where(F.col("split") == "validation"), bundle.scaler)
    return MO.validation_curve(bundle.classifier, val, spark)


def _trained(spark: SparkSession, tables_dir: str, out_dir: str, seed: int):
    splits = labelled_splits(spark, tables_dir, out_dir, seed)
    bundle = train_bundle(spark, splits, seed)
    save_bundle(spark, bundle, f"{out_dir}/model")
    return splits, bundle


def _scored_test_lines(spark: SparkSession, tables_dir: str, out_dir: str, seed: int) -> DataFrame:
    """The test lines, scored with the bundle saved under ``out_dir``; one is
    trained and saved first only where there is none."""
    if has_bundle(spark, f"{out_dir}/model"):
        splits = labelled_splits(spark, tables_dir, work_path(spark, "scoring"), seed)
    else:
        splits, _ = _trained(spark, tables_dir, out_dir, seed)
    return score_with(load_bundle(spark, f"{out_dir}/model"), splits.where(F.col("split") == "test"))


def score_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                seed: int = SEED) -> DataFrame:
    """Score the test lines with the saved bundle (features rebuilt with the
    saved scaler statistics)."""
    out_dir = out_dir or work_path(spark, "model")
    return _scored_test_lines(spark, tables_dir, out_dir, seed).select(
        "line_item_id", "file_name", "pred_num", "pred_prob")


def save_load_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    seed: int = SEED) -> DataFrame:
    """Test-line probabilities from the trained bundle and from its saved
    and reloaded copy."""
    out_dir = out_dir or work_path(spark, "model")
    splits, bundle = _trained(spark, tables_dir, out_dir, seed)
    loaded = load_bundle(spark, f"{out_dir}/model")
    test = splits.where(F.col("split") == "test")
    a = score_with(bundle, test).select("line_item_id", F.col("pred_prob").alias("pred_prob_saved"))
    b = score_with(loaded, test).select("line_item_id",
                                        F.col("pred_prob").alias("pred_prob_loaded"))
    return a.join(b, "line_item_id", "inner")


def screen_new_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        seed: int = SEED) -> DataFrame:
    """Score the lines of all delivered invoices with the bundle saved under
    ``out_dir`` and say per file whether its first line is approved.

    Nothing is fitted where a bundle exists; one is trained on the warehouse and
    saved first where there is none.  The scores of all lines are written under
    ``out_dir``/screened."""
    out_dir = out_dir or work_path(spark, "model")
    if not has_bundle(spark, f"{out_dir}/model"):
        _trained(spark, tables_dir, out_dir, seed)
    files = read_invoice_files(read_table(spark, tables_dir, "invoice_docs"))
    lines = clean_invoice_files(files).select(
        "file_name", "line_pos", "description", "quantity", "unit_price", "amount",
        *[F.col(f"totals_{c}").alias(c) for c in TOTAL_FIELDS])
    scored = score_with(load_bundle(spark, f"{out_dir}/model"), A.fill_defaults(lines))
    scored.select("file_name", "line_pos", "pred_prob").write.mode("overwrite").parquet(f"{out_dir}/screened")
    approved = F.col("pred_prob") > 0.5
    return (spark.read.parquet(f"{out_dir}/screened").groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.min_by("pred_prob", "line_pos").alias("pred_prob"))
            .select("file_name", "lines", "pred_prob", approved.cast("int").alias("pred_num"),
                    label_text(approved.cast("int")).alias("pred_label")))


PREDICTION_COLUMNS = ["file_name", "invoice_number", "line_item_id", "description", "quantity",
                      "unit_price", "amount", "subtotal", "discount", "taxes", "total_amount",
                      "saving_loss", "label", "label_num", "pred_num", "pred_prob"]


def score_and_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       seed: int = SEED) -> DataFrame:
    """Score the test split with the saved bundle, decode the labels and
    publish predictions, metrics, curves, leakage cost and false positives; returns one
    row per published report with its row count."""
    out_dir = out_dir or work_path(spark, "model")
    predictions = _scored_test_lines(spark, tables_dir, out_dir, seed).select(*PREDICTION_COLUMNS)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    return write_reports(stored, f"{out_dir}/reports", business=True)
