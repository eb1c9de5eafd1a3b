"""Delivered invoice files one by one: judged from their own header, and
compared with what was delivered before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import coerce_numeric, money_text, round2
from ledgerlens.operators.audit import check_total_formula, compute_loss, recompute_totals
from ledgerlens.operators.clean import clean_invoice_files
from ledgerlens.operators.consolidation import LINE_CONTENT
from ledgerlens.operators.flatten import TOTAL_FIELDS
from ledgerlens.operators.metrics import label_text
from ledgerlens.operators.ranking import sequence_keys
from ledgerlens.sources.invoices import invoice_fields, is_json_object, latest_deliveries, with_parsed_body


def judge_files(clean: DataFrame) -> DataFrame:
    """One row per file with cleaned lines: their number and sum, and the
    verdict on the totals in the file's own header (missing ones are 0).

    Every file is an invoice of its own here, whatever its number."""
    header = [F.first(c).alias(c) for c in ("invoice_number", "vendor_name")]
    header += [F.coalesce(F.first(f"totals_{c}"), F.lit(0.0)).alias(c) for c in TOTAL_FIELDS]
    files = clean.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        round2(F.sum(F.coalesce("amount", F.lit(0.0)))).alias("lines_total"), *header)
    judged = check_total_formula(compute_loss(recompute_totals(files)))
    return judged.withColumn("label", label_text(F.col("total_formula_correct").cast("int")))


def invoice_register(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per delivered file: whether its latest delivery is readable, what
    it bills, by how much too little, and the model's verdict on the file of
    exactly this name."""
    latest = with_parsed_body(latest_deliveries(docs))
    clean = clean_invoice_files(invoice_fields(latest.where("readable")))
    verdicts = scored.groupBy("file_name").agg(F.min_by("pred_num", "line_item_id").alias("pred_num"))
    return (latest.select("file_name", "readable").join(judge_files(clean), "file_name", "left")
            .join(verdicts, "file_name", "left").select(
                "file_name", "readable", F.coalesce("lines", F.lit(0)).alias("lines"), "invoice_number",
                "vendor_name", "lines_total", "subtotal", "total_amount", "corrected_total_amount",
                "saving_loss", "label",
                F.when(F.col("pred_num").isNotNull(), label_text(F.col("pred_num"))).alias("predicted_label")))


def redelivery_changes(docs: DataFrame) -> DataFrame:
    """One row per readable delivery whose predecessor had another body: the
    stated total and the number of lines before and after, and how many lines
    both have.

    Only files delivered at several times are read in full.  Deliveries are put
    in one global order and each is joined to the one before it, so a file that
    is delivered over and over is spread over all tasks."""
    again = (docs.groupBy("file_name").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
             .where("first < last"))
    deliveries = (docs.join(again, "file_name", "left_semi").groupBy("file_name", "received_at")
                  .agg(F.max("body").alias("body")).where(is_json_object(F.col("body"))))
    placed = sequence_keys(deliveries, ["file_name", "received_at"], "place")

    # Cleaned under its place as name, each delivery counts as the only one of its file.
    fields = invoice_fields(with_parsed_body(placed.select(F.col("place").cast("string").alias("file_name"), "body")))
    place = F.col("file_name").cast("long").alias("place")
    total = money_text(F.try_element_at("totals", F.lit("total_amount")), F.array_contains("money_objects", "total_amount"))
    totals = fields.select(place, coerce_numeric(total).alias("total"))
    content = (clean_invoice_files(fields)
               .groupBy(place, F.struct(*LINE_CONTENT).alias("content")).agg(F.count(F.lit(1)).alias("n")))
    sizes = content.groupBy("place").agg(F.sum("n").alias("lines"))
    earlier = content.select((F.col("place") + 1).alias("place"), "content", F.col("n").alias("n_before"))
    kept = (content.join(earlier, ["place", "content"]).groupBy("place")
            .agg(F.sum(F.least("n", "n_before")).alias("kept_lines")))

    now = (placed.join(totals, "place").join(sizes, "place", "left")
           .withColumn("lines", F.coalesce("lines", F.lit(0))))
    before = now.select((F.col("place") + 1).alias("place"), "file_name", F.col("body").alias("previous_body"),
                        *[F.col(c).alias(f"previous_{c}") for c in ("received_at", "total", "lines")])
    return (now.join(before, ["place", "file_name"]).where("body <> previous_body").join(kept, "place", "left")
            .select("file_name", "received_at", "previous_received_at", "previous_total", "total",
                    "previous_lines", "lines", F.coalesce("kept_lines", F.lit(0)).alias("kept_lines")))
