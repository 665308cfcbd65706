"""Column helpers: stripping, missing values, names, dates, ratios."""

from __future__ import annotations

import datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantlake.functions import (
    WHITESPACE,
    clean_text,
    full_name,
    is_missing,
    iso_date,
    round_ratio,
    strip,
    thousands,
)


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


def test_strip_removes_unicode_white_space(spark):
    assert one(spark, strip, "　\t a b \xa0 ") == "a b"
    assert one(spark, strip, "\u200bx") == "\u200bx"  # zero-width space is not white space
    assert all(c.isspace() for c in WHITESPACE)


def test_missing_tokens_are_case_sensitive(spark):
    for token in ["", "  ", "NULL", " nan ", "<NA>", "N/A", "#N/A N/A", "None", "-1.#IND"]:
        assert one(spark, is_missing, token) is True
    for value in ["Null", "NONE", "0", "nil", "x"]:
        assert one(spark, is_missing, value) is False
    assert one(spark, lambda c: clean_text(c, keep=("NA",)), " NA ") == "NA"
    assert one(spark, clean_text, "NA") is None


def test_full_name_keeps_inner_spacing(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee"), ("  Ann ", "Lee"), ("Bo", None), (None, "NULL"), ("nan", " Om ")],
        "a string, b string",
    )
    got = [r.n for r in df.select(full_name("a", "b").alias("n")).collect()]
    assert got == ["Ann Lee", "Ann  Lee", "Bo", "", "Om"]


def test_iso_date_only_accepts_real_calendar_dates(spark):
    cases = {
        "2019-03-05": datetime.date(2019, 3, 5),
        " 2020-02-29\t": datetime.date(2020, 2, 29),
        "2020-02-30": None,
        "1999-13-01": None,
        "20190305": None,
        "2015-6-9": None,
        "12/03/2019": None,
        "NULL": None,
    }
    for raw, want in cases.items():
        assert one(spark, iso_date, raw) == want, raw


def test_round_ratio_rounds_exact_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (1, 160), (3, 5), (0, 7), (5, 0)], "a long, b long")
    got = [r.r for r in df.select(round_ratio("a", "b").alias("r")).collect()]
    assert got == [0.0313, 0.0063, 0.6, 0.0, None]


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**9), st.integers(1, 10**9))
def test_round_ratio_matches_exact_fractions(spark, a, b):
    got = spark.range(1).select(round_ratio(F.lit(a), F.lit(b)).alias("r")).first().r
    q = Fraction(a, b) * 10000
    want = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    assert got == want / 10000


def test_thousands(spark):
    df = spark.createDataFrame([(12058,), (0,), (1234567,)], "n long")
    assert [r.d for r in df.select(thousands("n").alias("d")).collect()] == ["12,058", "0", "1,234,567"]


def test_iso_date_accepts_extra_formats(spark):
    df = spark.createDataFrame([("12/03/2019",), ("2019-03-05",), ("20190305",)], "v string")
    got = [r.d for r in df.select(iso_date("v", ("MM/dd/yyyy", "yyyyMMdd")).alias("d")).collect()]
    assert got == [datetime.date(2019, 12, 3), datetime.date(2019, 3, 5), datetime.date(2019, 3, 5)]
