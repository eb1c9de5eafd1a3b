"""Extraction: documents -> text -> model answers -> conformed invoices.

Text recognisers and language models are supplied by the caller as plain
Python callables; this module runs them as Arrow-batched pandas UDFs (one
model instance per Python worker, reused across batches) and does everything
around them with built-in expressions: routing, prompt assembly, fence
stripping, JSON finding and conforming, statuses.  No step shuffles.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlens.functions.responses import (extract_json_object, response_status,
                                            strip_code_fences)
from ledgerlens.functions.text import col_of, has_visible_char, json_output_name, reject_output_name
from ledgerlens.functions.variants import parse_json

# The invoice template the second pass asks for and conforms to.
TEMPLATE = {
    "invoice_number": "",
    "invoice_date": "",
    "due_date": "",
    "vendor": {"name": "", "address": ""},
    "buyer": {"name": "", "address": "", "email": "", "phone": "", "website": ""},
    "line_items": [],
    "totals": {"subtotal": "", "discount": "", "taxes": "", "total_amount": ""},
    "bank_info": {"name": "", "address": "", "city": "", "state": "", "zip": "", "country": ""},
    "notes": "",
    "terms": "",
}


FIRST_PASS_HEAD = (
    "You read scanned invoices. From the page text below, list the invoice number, "
    "invoice and due dates, vendor, buyer, every line item with description, quantity, "
    "unit price and amount, the subtotal, discount, taxes, total amount, bank details, "
    "notes and payment terms. Answer with one JSON object.\n\nPage text:\n")
FIRST_PASS_TAIL = "\n\nJSON answer:\n"
SECOND_PASS_HEAD = (
    "Convert the invoice text below into JSON with exactly the fields invoice_number, "
    "invoice_date, due_date, vendor, buyer, line_items, totals, bank_info, notes and terms. "
    "Leave a field as an empty string when the text does not give it.\n\nInvoice text:\n")
SECOND_PASS_TAIL = ("\n\nFill in this template and answer with the JSON only:\n"
                    + json.dumps(TEMPLATE, indent=2) + "\n")


# ------------------------------------------------------------- recognition

def assemble_ocr_lines(blocks: Column | str) -> Column:
    """LINE blocks' text in order, each followed by a newline; '' when none."""
    lines = F.filter(col_of(blocks), lambda b: b["BlockType"] == F.lit("LINE"))
    text = F.array_join(F.transform(lines, lambda b: F.concat(F.coalesce(b["Text"], F.lit("")),
                                                               F.lit("\n"))), "")
    return F.coalesce(text, F.lit(""))


def extract_text(docs: DataFrame, recognizers: dict[str, Callable[[bytes], str]]) -> DataFrame:
    """Run the recogniser registered for each document's format over its
    bytes.  Adds ``text`` and ``error``; a failure or a format without a
    recogniser gives an error value instead of failing the job."""
    table = dict(recognizers)

    @pandas_udf("text string, error string")
    def recognise(fmt: pd.Series, content: pd.Series) -> pd.DataFrame:
        texts, errors = [], []
        for f, data in zip(fmt, content):
            fn = table.get(f)
            if fn is None:
                texts.append(None)
                errors.append(f"no recogniser for format {f!r}")
                continue
            try:
                texts.append(fn(bytes(data) if data is not None else b""))
                errors.append(None)
            except Exception as exc:  # a bad document must not stop the batch
                texts.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"text": texts, "error": errors})

    out = docs.withColumn("_r", recognise(F.col("format"), F.col("content")))
    return out.withColumn("text", F.col("_r.text")).withColumn("error", F.col("_r.error")).drop("_r")


# ------------------------------------------------------------- generation

def render_prompt(text: Column | str, head: str, tail: str) -> Column:
    """head + text + tail, a null text taken as ''; nothing escaped or trimmed."""
    return F.concat(F.lit(head), F.coalesce(col_of(text), F.lit("")), F.lit(tail))


_MODELS: dict[str, Callable] = {}


def worker_model(name: str, build: Callable[[], Callable]) -> Callable:
    """The model of this name in this Python worker, built at its first use.
    Workers import this function, so all their tasks share one ``_MODELS``."""
    if name not in _MODELS:
        _MODELS.clear()  # a worker has memory for one model
        _MODELS[name] = build()
    return _MODELS[name]


def _answers(model: Callable, prompts: list[str], max_new_tokens: int) -> list[tuple[str | None, str | None]]:
    """(response, error) per prompt from a model that takes lists.  A list that fails
    is asked again prompt by prompt, so that only the bad ones are lost."""
    try:
        responses = list(model(prompts, max_new_tokens))
        if len(responses) != len(prompts):
            raise ValueError(f"{len(responses)} responses to {len(prompts)} prompts")
        return [(r, None) for r in responses]
    except Exception as exc:  # one bad prompt must not stop the batch
        if len(prompts) == 1:
            return [(None, f"{type(exc).__name__}: {exc}")]
        return [answer for p in prompts for answer in _answers(model, [p], max_new_tokens)]


def generate_text(df: DataFrame, prompt_col: str, model_factory: Callable[[], Callable],
                  max_new_tokens: int = 1024, model_name: str | None = None,
                  batch_size: int | None = None) -> DataFrame:
    """Add ``response`` and ``error`` from ``model_factory()(prompt,
    max_new_tokens)``, called with greedy decoding by the model.  The model is
    built once per Python worker; calls that give the same ``model_name`` share
    it.  A failing row records its error.

    With ``batch_size`` the model takes a list of up to so many prompts and returns
    as many responses.  Prompts of similar length go together, so that little of a
    batch is padding."""
    name = model_name or uuid.uuid4().hex

    @pandas_udf("response string, error string")
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = worker_model(name, model_factory)
        if batch_size is None:
            def ask(prompts: list[str], most: int) -> list[str]:
                return [model(p, most) for p in prompts]
        else:
            ask = model
        for series in batches:
            prompts = series.tolist()
            by_length = sorted(range(len(prompts)), key=lambda i: len(prompts[i] or ""))
            answers: list = [None] * len(prompts)
            for start in range(0, len(prompts), batch_size or 1):
                places = by_length[start:start + (batch_size or 1)]
                for place, answer in zip(places, _answers(ask, [prompts[i] for i in places], max_new_tokens), strict=True):
                    answers[place] = answer
            yield pd.DataFrame(answers, columns=["response", "error"])

    out = df.withColumn("_g", generate(F.col(prompt_col)))
    return (out.withColumn("response", F.col("_g.response"))
            .withColumn("error", F.col("_g.error")).drop("_g"))


def drop_blank_text(df: DataFrame, col: str = "raw_text") -> DataFrame:
    """status 'empty' for null or white-space-only text, else 'ready'."""
    c = F.col(col)
    return df.withColumn("status", F.when(c.isNull() | ~has_visible_char(c), F.lit("empty"))
                         .otherwise(F.lit("ready")))


# ------------------------------------------------------------- conforming

def conform_model_outputs(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Add ``cleaned`` (fences removed), ``span`` (the JSON object found) and
    ``status``: 'ok', 'no_json' or 'parse_error'."""
    return (df.withColumn("cleaned", strip_code_fences(response_col))
            .withColumn("span", extract_json_object("cleaned"))
            .withColumn("status", response_status("span")))


def conform_invoice(span: Column | str) -> Column:
    """The invoice template filled from a JSON object: unknown keys dropped,
    missing or null scalars as '', a non-list line_items as [], a null or
    non-object section as all ''.  Line items are kept whole, each as its JSON
    text, whatever fields it has."""
    doc = parse_json(col_of(span))

    def text(path: str) -> Column:
        return F.coalesce(F.try_variant_get(doc, path, "string"), F.lit(""))

    def field(key: str, empty: str | list | dict) -> Column:
        if isinstance(empty, dict):
            return F.struct(*[text(f"$.{key}.{k}").alias(k) for k in empty])
        if isinstance(empty, list):
            return F.coalesce(F.try_variant_get(doc, f"$.{key}", "array<string>"), F.array().cast("array<string>"))
        return text(f"$.{key}")

    return F.struct(*[field(key, empty).alias(key) for key, empty in TEMPLATE.items()])


def matched_keys(span: Column | str) -> Column:
    """How many template keys the object carries at its top level (0 flags an
    inner object picked from deeper output)."""
    keys = F.json_object_keys(col_of(span))
    template = F.array(*[F.lit(k) for k in TEMPLATE])
    return F.coalesce(F.size(F.array_intersect(keys, template)), F.lit(0))


def extract_invoices(records: DataFrame, model_factory: Callable[[], Callable],
                     max_new_tokens: int = 1024, text_col: str = "raw_text") -> DataFrame:
    """Second pass over text records: blank texts are rejected before the
    model; the rest are prompted, answered, cleaned and conformed.  Every
    record ends with status ok, empty, model_error, no_json or parse_error."""
    return extract_with(records, lambda df: generate_text(df, "prompt", model_factory, max_new_tokens), text_col)


def extract_with(records: DataFrame, generate: Callable[[DataFrame], DataFrame],
                 text_col: str = "raw_text") -> DataFrame:
    """``extract_invoices`` with answers from ``generate``, which adds ``response`` and
    ``error`` to the records with their ``prompt``."""
    checked = drop_blank_text(records, text_col)
    ready = checked.where(F.col("status") == "ready").drop("status")
    prompted = ready.withColumn("prompt", render_prompt(text_col, SECOND_PASS_HEAD, SECOND_PASS_TAIL))
    answered = conform_model_outputs(generate(prompted))
    answered = answered.withColumn(
        "status", F.when(F.col("error").isNotNull(), F.lit("model_error")).otherwise(F.col("status")))
    answered = (answered.withColumn("matched_keys", matched_keys("span"))
                .withColumn("invoice", F.when(F.col("status") == "ok", conform_invoice("span"))))
    blank = checked.where(F.col("status") == "empty").select(
        *[c for c in records.columns], F.lit("empty").alias("status"))
    out = answered.drop("prompt").unionByName(blank, allowMissingColumns=True)
    return (out.withColumn("json_name", json_output_name("file_name"))
            .withColumn("raw_name", reject_output_name("file_name")))


def extraction_summary(df: DataFrame) -> DataFrame:
    """found, processed (status ok), failed and the count of each failure."""
    found = F.count(F.lit(1))
    ok = F.count_if(F.col("status") == "ok")
    return df.agg(found.alias("found"), ok.alias("processed"), (found - ok).alias("failed"),
                  F.count_if(F.col("status") == "no_json").alias("no_json"),
                  F.count_if(F.col("status") == "parse_error").alias("parse_error"))
