"""Differences between two versions of a table without a key, and copies that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.sources.feeds import deal_evenly


def row_changes(before: DataFrame, after: DataFrame, rows: int = 0) -> DataFrame:
    """Each distinct row that the two tables hold a different number of times.

    ``change_type`` is 'added' or 'removed', ``row_count`` how many more times one holds it; the
    row's own columns follow. NULLs are equal to each other. Both tables go through one aggregation.
    ``rows``: about how many rows both have together; large tables are then compared in more tasks.
    """
    columns = before.columns
    both = after.select(*columns, F.lit(1).alias("__n")).unionByName(before.select(*columns, F.lit(-1).alias("__n")))
    changed = deal_evenly(both, columns, rows).groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    return changed.select(F.when(F.col("__n") > 0, "added").otherwise("removed").alias("change_type"), F.abs("__n").alias("row_count"), *columns)


def apply_row_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The table ``copy`` after ``changes``, those of one refresh or of several together."""
    columns = copy.columns
    signed = F.when(F.col("change_type") == "added", F.col("row_count")).otherwise(-F.col("row_count"))
    both = copy.select(*columns, F.lit(1).cast("long").alias("__n")).unionByName(changes.select(*columns, signed.alias("__n")))
    counted = both.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n > 0")
    return counted.withColumn("__n", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int")))).select(*columns)
