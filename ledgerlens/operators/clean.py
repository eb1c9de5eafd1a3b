"""Cleaning the flat line table: white space, numbers and dates, one
projection with no shuffle."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import standardize_date
from ledgerlens.functions.money import coerce_numeric as coerce_numeric_rule
from ledgerlens.functions.text import normalize_ws, nullif_empty
from ledgerlens.operators.flatten import flatten_headers, flatten_lines

log = logging.getLogger(__name__)

WHITESPACE_COLUMNS = ["invoice_id", "vendor_name", "vendor_address", "buyer_name", "buyer_address",
                      "buyer_email", "buyer_phone", "buyer_website", "description", "notes",
                      "terms", "bank_name", "bank_address", "bank_city", "bank_state",
                      "bank_country"]
NUMERIC_COLUMNS = ["totals_subtotal", "totals_discount", "totals_taxes", "totals_total_amount",
                   "quantity", "unit_price", "amount"]
DATE_COLUMNS = ["invoice_date", "due_date"]


def _present(df: DataFrame, wanted: list[str], what: str) -> list[str]:
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        log.warning("skipping absent %s columns: %s", what, ", ".join(missing))
    return [c for c in wanted if c in df.columns]


def normalize_whitespace(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = _present(df, columns or WHITESPACE_COLUMNS, "text")
    return df.withColumns({c: normalize_ws(c) for c in cols})


def coerce_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = _present(df, columns or NUMERIC_COLUMNS, "numeric")
    return df.withColumns({c: coerce_numeric_rule(c) for c in cols})


def standardize_dates(df: DataFrame, columns: list[str] | None = None,
                      forms: list[tuple[str, str]] | None = None) -> DataFrame:
    cols = _present(df, columns or DATE_COLUMNS, "date")
    return df.withColumns({c: standardize_date(c, forms) for c in cols})


def _clean(flat: DataFrame, columns: list[str]) -> DataFrame:
    changes = {c: normalize_ws(c) for c in WHITESPACE_COLUMNS if c in columns}
    changes.update({c: coerce_numeric_rule(c) for c in NUMERIC_COLUMNS if c in columns})
    changes.update({c: standardize_date(c) for c in DATE_COLUMNS if c in columns})
    out = flat.withColumns(changes)
    string_cols = [f.name for f in out.schema.fields
                   if f.name in columns and f.dataType.simpleString() == "string"]
    return out.withColumns({c: nullif_empty(c) for c in string_cols})


def clean_invoice_lines(flat: DataFrame) -> DataFrame:
    """Normalized text, non-negative numbers and ISO dates; an empty string
    becomes null in every text column.  Rows are neither added nor dropped."""
    for wanted, what in [(WHITESPACE_COLUMNS, "text"), (NUMERIC_COLUMNS, "numeric"), (DATE_COLUMNS, "date")]:
        _present(flat, wanted, what)
    return _clean(flat, flat.columns)


def clean_invoice_files(invoices: DataFrame) -> DataFrame:
    """The lines of ``clean_invoice_lines`` straight from invoice files.  What a file's
    lines share is cleaned once, before it is repeated on each of them."""
    headers = flatten_headers(invoices)
    lines = flatten_lines(_clean(headers, headers.columns))
    return _clean(lines, [c for c in lines.columns if c not in headers.columns])
