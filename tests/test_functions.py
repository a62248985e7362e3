"""Column functions and small table builds on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.functions.calendar import dim_calendar
from retailflow.functions.columns import (
    deal_size, gross_amount, inventory_status, net_amount, parse_timestamp, product_segment,
    title_case, to_decimal,
)


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_product_segment_bounds(spark):
    df = spark.createDataFrame([(10000.0,), (10000.01,), (50000.0,), (50000.01,), (None,)], "p double")
    assert values(df, product_segment("p")) == ["BUDGET", "MID_RANGE", "MID_RANGE", "PREMIUM", "BUDGET"]


def test_deal_size_bounds(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (25000.0,), (100000.0,), (100000.01,)], "a double")
    assert values(df, deal_size("a")) == [None, "SMALL", "SMALL", "MID_MARKET", "ENTERPRISE"]


def test_inventory_status(spark):
    df = spark.createDataFrame([(0, 5), (4, 5), (5, 5), (-1, 5), (None, 5), (3, None)], "s int, r int")
    assert values(df, inventory_status("s", "r")) == [
        "OUT_OF_STOCK", "LOW_STOCK", "HEALTHY", "LOW_STOCK", "HEALTHY", "HEALTHY"]


def test_title_case(spark):
    df = spark.createDataFrame([("iPhone 15",), ("wi-fi o'neil LG",), ("   ",), (" crème  brûlée ",), (None,)], "s string")
    assert values(df, title_case("s")) == ["Iphone 15", "Wi-fi O'neil Lg", None, "Crème  Brûlée", None]


def test_money_rounds_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (1.2e8,), (50000.004,), (-5.005,)], "x double")
    assert values(df, to_decimal("x")) == [
        Decimal("1.01"), Decimal("2.68"), None, Decimal("50000.00"), Decimal("-5.01")]


def test_gross_and_net(spark):
    df = spark.createDataFrame([(3, 1.005, 0.50), (3, 1.005, None)], "q int, p double, d double")
    g = gross_amount("q", to_decimal("p"))
    out = df.select(g.alias("g"), net_amount(g, to_decimal("d")).alias("n")).collect()
    assert [tuple(r) for r in out] == [(Decimal("3.03"), Decimal("2.53")), (Decimal("3.03"), None)]


def test_timestamp_parse(spark):
    rows = [("05-Jan-2026 12.00.00 AM",), ("05-JAN-2026 01.02.03 pm",), ("5-Jan-2026 01.02.03 PM",),
            ("05-Jan-2026 13.02.03 PM",), ("31-Feb-2026 01.02.03 PM",), ("05-Jan-26 01.02.03 PM",),
            ("n/a",), ("2026-01-05T01:02:03",)]
    got = values(spark.createDataFrame(rows, "s string"), parse_timestamp("s"))
    assert got[:2] == [dt.datetime(2026, 1, 5, 0, 0, 0), dt.datetime(2026, 1, 5, 13, 2, 3)]
    assert got[2:] == [None] * 6


def test_calendar_2026(spark):
    cal = dim_calendar(spark)
    stats = cal.agg(F.count("*"), F.sum(F.col("is_weekend").cast("int")), F.min("week_number"),
                    F.max("week_number"), F.countDistinct("date_key")).first()
    assert tuple(stats) == (365, 104, 1, 53, 365)
    first = cal.filter(F.col("full_date") == dt.date(2026, 1, 1)).first()
    assert (first.date_key, first.day_name, first.month_name, first.year_quarter, first.year_month) == (
        20260101, "Thursday", "January", "2026-Q1", "2026-01")
