"""Money and quantity rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of, strip_ws
from ledgerlens.functions.variants import parse_json

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What is left after keeping only digits and dots must still read as a number.
DIGITS_DOTS_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

MONEY_COLUMNS = ["quantity", "unit_price", "amount", "subtotal", "discount", "taxes",
                 "total_amount"]


def round2(c: Column | str) -> Column:
    """Round to cents the way the audit does: the nearest integer to x * 100,
    ties to even, divided by 100 (binary floating point throughout)."""
    return F.rint(col_of(c) * F.lit(100.0)) / F.lit(100.0)


def equal_at_cents(a: Column | str, b: Column | str) -> Column:
    return round2(a) == round2(b)


def finite_or_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def _variant_number(x: Column) -> Column:
    is_number = F.schema_of_variant(x).rlike(
        "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(is_number, F.try_variant_get(x, "$", "double")).otherwise(F.lit(0.0))


def is_json_object_text(raw: Column | str) -> Column:
    raw = col_of(raw)
    return raw.rlike(r"^[ \t\r\n]*\{") & parse_json(raw).isNotNull()


def money_text(raw: Column | str, is_object: Column | None = None) -> Column:
    """Flat-table text of a raw money value: a JSON object becomes the sum of
    its numeric values; anything else loses every '$' and ',' and its outer
    white space.  Null stays null.  ``is_object`` says whether the value was an
    object; without it, a text that looks like one counts as one."""
    raw = col_of(raw)
    is_object = is_json_object_text(raw) if is_object is None else is_object
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(is_object, object_sum(raw).cast("string"))
            .otherwise(strip_ws(F.translate(raw, "$,", ""))))


def object_sum(raw: Column | str) -> Column:
    """Sum of the JSON-number values of a JSON object given as text (taxes
    may arrive as an object of named amounts)."""
    entries = F.try_variant_get(parse_json(col_of(raw)), "$", "map<string,variant>")
    return F.aggregate(F.map_values(entries), F.lit(0.0), lambda acc, x: acc + _variant_number(x))


def parse_money(raw: Column | str, is_object: Column | None = None) -> Column:
    """struct<value double, text string> for one raw money value.

    Numbers (and numeric text after removing '$', ',' and outer white space)
    give ``value`` with the sign kept; a JSON object gives the sum of its
    numeric values; other text gives ``text``, the stripped string.
    ``is_object`` as in ``money_text``."""
    raw = col_of(raw)
    stripped = strip_ws(F.translate(raw, "$,", ""))
    is_object = is_json_object_text(raw) if is_object is None else is_object
    is_number = stripped.rlike(DECIMAL_PATTERN)
    value = (F.when(raw.isNull(), F.lit(None).cast("double"))
             .when(is_object, object_sum(raw))
             .when(is_number, stripped.try_cast("double")))
    text = (F.when(raw.isNull() | is_object | is_number, F.lit(None).cast("string"))
            .otherwise(stripped))
    return F.struct(value.alias("value"), text.alias("text"))


def coerce_numeric(c: Column | str) -> Column:
    """A non-negative double from flat-table text.

    A decimal number gives its absolute value.  Otherwise every character
    other than a digit or '.' is dropped and the rest is read as a number
    ('20%' -> 20.0, 'USD 12.00' -> 12.0); '1.2.3', 'n/a' and '' give null.
    NaN and infinity become null."""
    c = col_of(c)
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    direct = F.abs(c.try_cast("double"))
    fallback = F.when(kept.rlike(DIGITS_DOTS_PATTERN), kept.try_cast("double"))
    value = F.when(c.rlike(DECIMAL_PATTERN), direct).otherwise(fallback)
    return finite_or_null(value)
