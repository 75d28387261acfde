"""Scalar readers of ids, amounts and dates."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillrecon.functions import amounts, dates
from tillrecon.functions import (
    canonical_name,
    coerce_amount,
    extract_decimal_sum,
    key_to_string,
    parse_amount_strict,
    parse_date,
    parse_iso_timestamp,
    parse_timestamp,
    signed_amount,
    strip_apostrophes,
)
from tillrecon.plans.audit import missing_headers


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strip_apostrophes(spark):
    assert _one(spark, strip_apostrophes, ["'12'3'", None]) == ["123", None]


def test_extract_decimal_sum(spark):
    vals = ["20.50", "100", "1,234.50", "-5.25", "1.5 2.25", "1.2.3", None]
    want = ["20.50", "0.00", "234.50", "5.25", "3.75", "1.20", "0.00"]
    assert _one(spark, extract_decimal_sum, vals) == [Decimal(w) for w in want]


def test_coerce_amount(spark):
    got = _one(spark, coerce_amount, ["abc", "", "1,234.5", "1e3", "  ", "n/a", "-", "-12.5", "7"])
    assert got == [None, None, None, Decimal("1000.00"), None, None, None, Decimal("-12.50"), Decimal("7.00")]


def test_signed_amount(spark):
    got = _one(spark, signed_amount, ["'-5.25'", "'100'", "'1,234.50'", None, "x"])
    assert got == [Decimal("-5.25"), Decimal("100.00"), Decimal("1234.50"), None, None]


def test_parse_amount_strict(spark):
    assert _one(spark, parse_amount_strict, ["12.30", "", None, " 4 "]) == [Decimal("12.30"), None, None, Decimal("4.00")]
    with pytest.raises(PySparkException):
        _one(spark, parse_amount_strict, ["12,30"])


def test_parse_date(spark):
    assert _one(spark, parse_date, ["5/1/2023", "28/12/2023", None]) == [dt.date(2023, 1, 5), dt.date(2023, 12, 28), None]
    with pytest.raises(PySparkException):
        _one(spark, parse_date, ["31/02/2023"])
    with pytest.raises(PySparkException):
        _one(spark, parse_date, ["2023-12-28"])


def test_parse_iso_timestamp(spark):
    got = _one(spark, parse_iso_timestamp, ["2023-12-28 10:11:12", "2023-12-28", None])
    assert got == [dt.datetime(2023, 12, 28, 10, 11, 12), dt.datetime(2023, 12, 28), None]
    with pytest.raises(PySparkException):
        _one(spark, parse_iso_timestamp, ["28/12/2023"])


def test_parse_timestamp_day_first(spark):
    got = _one(spark, parse_timestamp, ["28-12-2023 09:05:00", "5-1-2024 1:2:3"])
    assert got == [dt.datetime(2023, 12, 28, 9, 5), dt.datetime(2024, 1, 5, 1, 2, 3)]


def test_canonical_name(spark):
    assert _one(spark, canonical_name, ["  Mall Road ", "MALL ROAD", None]) == ["mall road", "mall road", None]


def test_key_to_string_keeps_text_and_renders_whole_doubles(spark):
    df = spark.createDataFrame([(41234567.0, "0012"), (1.5, None)], "d double, s string")
    got = df.select(key_to_string(df, "d"), key_to_string(df, "s")).collect()
    assert [tuple(r) for r in got] == [("41234567", "0012"), ("1.5", None)]


def test_impossible_dates_fail_whatever_the_session_setting(spark):
    df = spark.createDataFrame([("31/02/2023",)], "d string")  # made-up date
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(PySparkException):
                df.select(dates.parse_date("d")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_that_ends_in_a_line_break_is_no_plain_number(spark):
    row = spark.createDataFrame([("12.5\n", "12.5")], "a string, b string").select(
        F.col("a").rlike(amounts.PLAIN_NUMBER), F.col("b").rlike(amounts.PLAIN_NUMBER)
    ).first()
    assert tuple(row) == (False, True)


def test_an_empty_header_cell_hides_no_missing_column(spark):
    cells = spark.createDataFrame([(["MID", None],)], "header_cells array<string>")
    assert len(cells.select(missing_headers(F.lit("card_a"), "header_cells")).first()[0]) > 0


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["5/1/2023", "31/02/2023", "2023-12-28"])
def test_unpadded_or_impossible_dates_fail_where_padding_is_due(spark, text, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(text,)], "d string").select(dates.parse_date("d", padded=True)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
