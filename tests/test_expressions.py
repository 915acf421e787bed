"""Strict time parsing, exact money and rounding, month arithmetic and labels."""

import datetime as dt
from decimal import Decimal

from orderlens.functions.expressions import (exact_percent, format_amount, format_percent, line_value,
                                             month_index, month_start, parse_timestamp, rounded_cents_ratio)


def test_only_full_day_time_text_parses(spark):
    texts = ["2022-02-28 10:15:00", "2022-02-30 10:15:00", "0000-00-00 00:00:00", "2022-02-28", "n/a",
             "pending", "", None, "2022-02-28 24:00:00", " 2022-02-28 10:15:00", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2022, 2, 28, 10, 15), None, None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]
    assert df.select(parse_timestamp("s").alias("t")).schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_line_value_is_exact_and_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(0.1, 0.2), (19.99, None), (None, 1.0), (-1.0, 0.0)], "p double, f double")
    got = [r[0] for r in df.select(line_value("p", "f")).collect()]
    assert got == [Decimal("0.30"), None, None, Decimal("-1.00")]


def test_percent_rounds_half_away_from_zero_exactly(spark):
    # 1/8 = 12.5% exactly; 1/3 = 33.333..; 2/3 = 66.666..; 1/6 = 16.666..; 1/16 = 6.25; x.xx5 cases
    pairs = [(1, 8), (1, 3), (2, 3), (1, 6), (1, 16), (1, 400), (3, 800), (-1, 800), (5, 0), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_percent("n", "d")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("16.67"), Decimal("6.25"),
                   Decimal("0.25"), Decimal("0.38"), Decimal("-0.13"), None, Decimal("0.00")]


def test_percent_of_money(spark):
    df = spark.createDataFrame([(Decimal("140.00"), Decimal("360.00")), (Decimal("0.01"), Decimal("2000.00"))],
                               "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in df.select(exact_percent("a", "b")).collect()] == [Decimal("38.89"), Decimal("0.00")]


def test_cents_ratio_rounds_half_away(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0)],
                               "a decimal(18,2), n long")
    assert [r[0] for r in df.select(rounded_cents_ratio("a", "n")).collect()] == \
        [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), None]


def test_month_start_and_index_across_a_year_end(spark):
    df = spark.createDataFrame([("2017-12-31 23:59:59", "2018-01-01 00:00:00")], "a string, b string")
    r = df.select(month_start(parse_timestamp("a")).alias("m"),
                  month_index(parse_timestamp("b"), month_start(parse_timestamp("a"))).alias("i")).first()
    assert r["m"] == dt.date(2017, 12, 1) and r["i"] == 1


def test_labels(spark):
    df = spark.createDataFrame([(0.05, 1234.5), (0.3, -1234.505), (0.08, 0.0)], "u double, v double")
    got = df.select(format_percent("u"), format_amount("v")).collect()
    assert [tuple(r) for r in got] == [("5%", "1,234.50"), ("30%", "-1,234.51"), ("8%", "0.00")]
