"""Strict text reading and derived columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeferry.functions.derive import InvalidExpression, derive_columns
from lakeferry.functions.text import digits_only, parse_strict_date, parse_watermark_text, parse_whole_number


def test_watermark_text_forms(spark):
    rows = [("2023-01-04 18:35:35",), ("2023-01-04T18:35:35.000000",), ("2023-01-04 18:35:35.5",),
            ("None",), (None,), ("2023-01-04",), ("04/01/2023 18:35:35",), ("2023-02-30 00:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_watermark_text("t")).collect()]
    assert got == [dt.datetime(2023, 1, 4, 18, 35, 35), dt.datetime(2023, 1, 4, 18, 35, 35),
                   dt.datetime(2023, 1, 4, 18, 35, 35, 500000), None, None, None, None, None]


def test_whole_numbers_dates_and_digits(spark):
    rows = [(" 00123 ", "2023-05-01", "+00 9000000001"), ("id", "01/05/2023", "9000000001"),
            ("", "not a date", ""), ("12a", "2023-13-01", " 42 ")]
    df = spark.createDataFrame(rows, "id string, d string, m string")
    got = df.select(parse_whole_number("id").alias("n"), parse_whole_number("id", 38).alias("dec"),
                    parse_strict_date("d").alias("d"), digits_only("m").alias("m")).collect()
    assert [r.n for r in got] == [123, None, None, None]
    assert str(got[0].dec) == "123"
    assert [r.d for r in got] == [dt.date(2023, 5, 1), None, None, None]
    assert [r.m for r in got] == [None, 9000000001, None, 42]


def test_derived_columns_apply_in_order_and_replace(spark):
    df = spark.createDataFrame([(1, dt.datetime(2023, 3, 9, 23, 59), " Pune "), (2, None, None)],
                               "id int, created_at timestamp_ntz, city string")
    out = derive_columns(df, [("pt_day", "to_date(created_at)"), ("pt_month", "date_format(pt_day, 'yyyy-MM')"),
                              ("city", "lower(trim(city))")])
    assert out.columns == ["id", "created_at", "city", "pt_day", "pt_month"]
    rows = sorted(out.collect())
    assert rows[0].pt_month == "2023-03" and rows[0].city == "pune"
    assert rows[1].pt_day is None and rows[1].pt_month is None and rows[1].city is None


def test_invalid_expression_raises_before_running(spark):
    df = spark.createDataFrame([(1,)], "created_at int")
    with pytest.raises(InvalidExpression):
        derive_columns(df, [("pt_day", "to_date(created_at")])
    with pytest.raises(InvalidExpression):
        derive_columns(df, [("pt_day", "to_date(no_such_column)")])
    assert derive_columns(df, [("x", F.col("created_at") + 1)]).first().x == 2
