"""Repeated pulls keep a copy current and continue where the last one stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.session import new_work_dir
from retailflow.sources.buckets import BucketedTables
from retailflow.sources.cursor import pull_changes


def test_pulls_continue_from_the_stored_cursor(spark):
    tables = BucketedTables(spark, new_work_dir(spark, "test_pulls"), buckets=3)

    def pull(rows):
        source = spark.createDataFrame(rows, "id string, v int, at string").withColumn("at", F.to_timestamp("at"))
        return pull_changes(tables, "copy", source, "at", "id")

    copy = lambda: sorted((r.id, r.v, r.last_pull_no) for r in tables.read("copy").collect())
    first = [("a", 1, "2024-01-01 00:00:00.000001"), ("b", 1, "2024-01-02"), ("c", 1, None)]
    assert pull(first) == 1 and copy() == [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)]
    # An equal time is not after the cursor, and a deleted row stays in the copy.
    second = [("a", 2, "2024-01-02 00:00:00.000001"), ("b", 9, "2024-01-02")]
    assert pull(second) == 2 and copy() == [("a", 2, 2), ("b", 1, 1), ("c", 1, 1)]
    assert pull(second) == 0 and tables.listing()["run"] == 2
    before = tables.listing()
    with pytest.raises(Exception):
        broken = spark.range(1).select(F.raise_error(F.lit("lost")).cast("string").alias("id"), F.lit(1).alias("v"), F.current_timestamp().alias("at"))
        pull_changes(tables, "copy", broken, "at", "id")
    assert tables.listing() == before and copy() == [("a", 2, 2), ("b", 1, 1), ("c", 1, 1)]
