"""The calendar dimension: one row per day of a date range.

The range is a parameter (the warehouse reports on one fiscal year). Spark
generates the days with ``sequence`` + ``explode`` on a single-row frame, so
the table is built without reading any input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.columns import date_key

DEFAULT_CALENDAR_START = dt.date(2026, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2026, 12, 31)

CALENDAR_COLUMNS = (
    "date_key", "full_date", "day", "day_name", "week_number", "month", "month_name",
    "quarter", "year", "is_weekend", "is_weekday", "year_quarter", "year_month",
)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, column ``full_date``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
        ).alias("full_date")
    )


def weekend_flag(d: Column) -> Column:
    """Saturday or Sunday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(d).isin(1, 7)


def calendar_attributes(d: Column) -> list[Column]:
    """The 13 calendar columns derived from a date column."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        weekend_flag(d).alias("is_weekend"),
        (~weekend_flag(d)).alias("is_weekday"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]


def dim_calendar(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    end: dt.date = DEFAULT_CALENDAR_END,
) -> DataFrame:
    """Calendar dimension for ``start``..``end`` in date order; ``date_key`` is unique."""
    spine = date_spine(spark, start, end)
    return spine.select(*calendar_attributes(F.col("full_date"))).orderBy("full_date")
