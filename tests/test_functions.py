"""Column helpers: date boundaries, money truncation, text dates, distances."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F, types as T
from flightops.functions.money import truncated_unit_price
from flightops.functions.timecalc import (minute_boundaries, month_boundaries, one_year_before,
                                          parse_text_date)


def test_minute_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 0), 1),
            (dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 0, 59), 0),
            (dt.datetime(2024, 1, 1, 10, 5, 0), dt.datetime(2024, 1, 1, 10, 0, 30), -5)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(minute_boundaries("a", "b").alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_month_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1), 1),
                                (dt.date(2024, 3, 1), dt.date(2024, 3, 31), 0),
                                (dt.date(2025, 5, 2), dt.date(2024, 5, 30), -12)],
                               "a date, b date, want int")
    got = df.select(month_boundaries("a", "b").alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_one_year_before_leap_day():
    assert one_year_before("2024-02-29 10:30:00") == dt.datetime(2023, 2, 28, 10, 30)
    assert one_year_before("2025-06-01 00:00:00") == dt.datetime(2024, 6, 1)


def test_truncated_unit_price(spark):
    D = decimal.Decimal
    df = spark.createDataFrame([(D("787.0300"), 26), (D("2.0000"), 3), (D("-2.0000"), 3)],
                               T.StructType([T.StructField("t", T.DecimalType(19, 4)),
                                             T.StructField("q", T.IntegerType())]))
    got = [r.u for r in df.select(truncated_unit_price("t", "q").alias("u")).collect()]
    assert got == [D("30.2703"), D("0.6666"), D("-0.6666")]


def test_zero_quantity_fails(spark):
    df = spark.createDataFrame([(decimal.Decimal("1.0000"), 0)], "t decimal(19,4), q int")
    with pytest.raises(PySparkException):
        df.select(truncated_unit_price("t", "q")).collect()


def test_text_dates(spark):
    df = spark.createDataFrame([("2010-2-7",), ("2010-02-07",), ("20100207",), (None,)], "s string")
    got = [r.d for r in df.select(parse_text_date("s").alias("d")).collect()]
    assert got == [dt.date(2010, 2, 7)] * 3 + [None]
    bad = spark.createDataFrame([("07/02/2010",)], "s string")
    with pytest.raises(PySparkException):
        bad.select(parse_text_date("s")).collect()


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    # Times across daylight-saving changes in New York, including one that does
    # not exist there and one that occurs twice.
    rows = [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30), 120),
            (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 31, 0, 500), 1),
            (dt.datetime(2024, 11, 3, 0, 59, 59), dt.datetime(2024, 11, 3, 1, 30), 31)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(a.isoformat(sep=" "), b.isoformat(sep=" "), w) for a, b, w in rows],
            "a string, b string, want long")
        df = df.select(F.col("a").cast("timestamp_ntz").alias("a"),
                       F.col("b").cast("timestamp_ntz").alias("b"), "want")
        got = df.select(minute_boundaries("a", "b").alias("m"), "want").collect()
        assert [r.m for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
