"""Scalar rules on hand-built values, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.functions.dates import standardize_date
from ledgerlens.functions.money import coerce_numeric, money_text, parse_money, round2
from ledgerlens.functions.text import (file_key, file_stem, has_visible_char, normalize_ws,
                                       reject_output_name)
from ledgerlens.operators.extraction import assemble_ocr_lines


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_round2_matches_round_half_even_of_cents(spark):
    # 1.015 * 100 is 101.49999999999999 in binary floating point, so it rounds
    # down; 2.675 * 100 is exactly 267.5, a tie that goes to the even 268.
    values = [1.015, 2.675, 797.28, 0.125, -0.125]
    got = one_col(spark, values + [None], round2, "double")
    assert got[:5] == [round(v * 100) / 100 for v in values] == [1.01, 2.68, 797.28, 0.12, -0.12]
    assert got[5] is None


def test_coerce_numeric(spark):
    values = ["-2.37", "20%", "10% applied", "USD 12.00", "1.2.3", "n/a", "12345678.9", "", None,
              "1e400", "$1,234.50", ".5", "5."]
    got = one_col(spark, values, coerce_numeric)
    assert got == [2.37, 20.0, 10.0, 12.0, None, None, 12345678.9, None, None, None, 1234.5, 0.5,
                   5.0]


def test_money_text_and_parse_money(spark):
    values = ['$1,234.50', ' 12.00 ', '-2.37', '1.2.3', '', None,
              '{"city_levy": 327.43, "sales_levy_15": 257.85, "note": "x"}']
    texts = one_col(spark, values, money_text)
    assert texts[:6] == ["1234.50", "12.00", "-2.37", "1.2.3", "", None]
    assert math.isclose(float(texts[6]), 585.28)
    parsed = one_col(spark, values, parse_money)
    assert (parsed[0].value, parsed[0].text) == (1234.5, None)
    assert (parsed[2].value, parsed[2].text) == (-2.37, None)
    assert (parsed[3].value, parsed[3].text) == (None, "1.2.3")
    assert (parsed[4].value, parsed[4].text) == (None, "")
    assert (parsed[5].value, parsed[5].text) == (None, None)
    assert math.isclose(parsed[6].value, 585.28) and parsed[6].text is None


def test_standardize_date(spark):
    values = ["05-Oct-1999", "5-oct-1999", "2018-09-15", "31-Feb-2020", "Oct 5, 2021",
              "10/5/2021", "Due upon receipt", "", None, "2018-9-15", "05-Sept-1999"]
    got = [None if d is None else d.isoformat() for d in one_col(spark, values, standardize_date)]
    assert got == ["1999-10-05", "1999-10-05", "2018-09-15", None, None, None, None, None, None,
                   None, None]


def test_normalize_whitespace(spark):
    values = ["  Acme \t Ltd\n", "a b c", "\u001c x \u001f", "   ", None, "ACME  Ltd"]
    got = one_col(spark, values, normalize_ws)
    assert got == ["Acme Ltd", "a b c", "x", "", None, "ACME Ltd"]
    again = one_col(spark, got, normalize_ws)
    assert again == got


def test_visible_text(spark):
    values = ["", " \t\n", "  ", "x", None, " a "]
    assert one_col(spark, values, has_visible_char) == [False, False, False, True, None, True]


def test_stems_and_keys(spark):
    values = ["12.PNG", "a.tar.gz", ".123", "a.", "noext", "..a", "test_10.json", " Pad.JSON ",
              None, ""]
    assert one_col(spark, values, file_stem) == ["12", "a.tar", ".123", "a", "noext", "..a",
                                                 "test_10", " Pad", None, ""]
    assert one_col(spark, values, file_key)[7] == " pad"
    assert one_col(spark, ["12.PNG"], reject_output_name) == ["12_raw.txt"]


def test_assemble_ocr_lines(spark):
    schema = "blocks array<struct<BlockType:string,Text:string>>"
    rows = [([("PAGE", None), ("LINE", "a"), ("WORD", "a"), ("LINE", None), ("LINE", " b ")],),
            ([],), (None,), ([("WORD", "x")],)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(assemble_ocr_lines("blocks")).collect()]
    assert got == ["a\n\n b \n", "", "", ""]
