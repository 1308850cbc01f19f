"""Column functions on small hand-made values, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.functions import (
    age_band, age_band_order, clean_code, clean_name, parse_value, round_half_even,
    trim_ws,
)


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_value_accepts_only_plain_decimals(spark):
    raw = ["12", " 007 ", "-3.50", "1e3", "-", "", "x", "1,234", "NaN", "Inf", "１２", "1.", ".5", "　42\t", None]
    got = one_col(spark, raw, "string", parse_value)
    assert got == [12.0, 7.0, -3.5, None, None, None, None, None, None, None, None, None, None, 42.0, None]


@pytest.mark.parametrize(
    "x,d,want",
    [(0.125, 2, 0.12), (1.015, 2, 1.01), (0.545, 2, 0.55), (2.5, 0, 2.0), (3.5, 0, 4.0),
     (26.275, 2, 26.27), (-0.04, 1, 0.0), (-1.25, 1, -1.2), (100.0, 1, 100.0)],
)
def test_round_half_even_on_exact_binary_value(spark, x, d, want):
    assert one_col(spark, [x], "double", lambda c: round_half_even(c, d)) == [want]
    assert round(x, d) == want


def test_round_half_even_matches_python_on_many_values(spark):
    values = [i / 1000 - 50 for i in range(0, 100001, 7)] + [i / 8 for i in range(-400, 400)]
    got = one_col(spark, values, "double", lambda c: round_half_even(c, 2))
    assert got == [round(v, 2) + 0.0 for v in values]


def test_round_clears_negative_zero(spark):
    (v,) = one_col(spark, [-0.001], "double", lambda c: round_half_even(c, 1))
    assert v == 0.0 and str(v) == "0.0"


def test_codes_and_names_are_cleaned(spark):
    assert one_col(spark, ["'11", " 21 ", "　31\t", None], "string", clean_code) == ["11", "21", "31", None]
    assert one_col(spark, ["  가람  광역시 ", "a\t\tb", None], "string", clean_name) == ["가람 광역시", "a b", None]


def test_age_bands(spark):
    labels = ["계", "총계", "0 - 4세", "5 - 9세", "85세 이상", "100+", "미상", "20-24세", "95 - 99세"]
    bands = one_col(spark, labels, "string", age_band)
    assert bands == ["계", "계", "9세 이하", "9세 이하", "80-89세", "100세 이상", None, "20-29세", "90-99세"]
    orders = one_col(spark, [b for b in bands if b], "string", age_band_order)
    assert orders == [0, 0, 1, 1, 9, 11, 3, 10]


def test_relative_and_percent_change_round_their_own_forms(spark):
    from tabulon.operators import indicators as ind

    df = spark.createDataFrame([(2000.0, 2249.0), (0.0, 5.0), (None, 5.0), (-4.0, 2.0)], "s double, e double")
    rows = df.select(ind.relative_change("s", "e").alias("r"), ind.percent_change("s", "e").alias("p")).collect()
    # (2249 - 2000) / 2000 * 100 is just below 12.45; 2249 / 2000 - 1 lands just above it.
    assert [(r["r"], r["p"]) for r in rows] == [(12.4, 12.5), (None, None), (None, None), (-150.0, -150.0)]


def test_ends_are_trimmed_of_every_white_space_character(spark):
    spaces = [chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    raw = [*(f"{s}1{s}1{s}{s}" for s in spaces), *spaces, "", "\u200b1", "가 나", "1\u3000", "\u30001", "'"]
    regex = r"(?U)^\s+|\s+$"
    assert one_col(spark, raw, "string", trim_ws) == one_col(spark, raw, "string", lambda c: F.regexp_replace(c, regex, ""))
    assert "regexp" not in str(trim_ws("x"))
