"""Incremental pulls from a database table by an ``updated_at`` cursor.

``read_jdbc`` reads a table in parallel, split by a numeric or date column;
``extract_since`` keeps the rows changed after the cursor. Spark pushes that
comparison into the database query, so only changed rows cross the network.
``pull_changes`` keeps a local copy current over many pulls.
A cursor read cannot see hard deletes: a deleted row simply stops appearing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources.buckets import BucketedTables


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table as a DataFrame, read by ``num_partitions`` parallel queries."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def extract_since(source: DataFrame, cursor_col: str, since: dt.datetime, columns: Sequence[str]) -> DataFrame:
    """Rows whose cursor column is strictly after ``since`` (NULL cursors excluded)."""
    return source.filter(F.col(cursor_col) > F.lit(since)).select(*columns)


def next_cursor(extracted: DataFrame, cursor_col: str) -> DataFrame:
    """One row holding the greatest cursor value read (the start of the next pull)."""
    return extracted.agg(F.max(cursor_col).alias("cursor"))


def pull_changes(tables: BucketedTables, name: str, source: DataFrame, cursor_col: str, key: str) -> int:
    """Bring the stored copy ``name`` of a database table up to date; returns the number of the pull, or 0 if nothing was new.

    Reads the rows of ``source`` changed after the cursor that the last pull stored, or all rows the first time.
    They replace the copy's rows of the same ``key``, with ``last_pull_no`` telling which pull read them. Copy and
    cursor change in one commit, so a failed pull leaves both as they were. The database is read once per pull:
    everything after works on the rows as landed.
    """
    run = tables.begin()
    cursor = run.listing["values"].get(name)
    changed = source if cursor is None else source.where(F.col(cursor_col) > F.lit(cursor).cast(source.schema[cursor_col].dataType))
    bucket = run.bucket(key)
    touched = run.write(f"{name}_pulls", changed.withColumn("last_pull_no", F.lit(run.number)), bucket)
    if not touched and run.exists(name):
        return 0
    pulled = run.read_new(f"{name}_pulls")
    rows = pulled
    if run.exists(name):
        rows = run.read(name, touched).join(pulled.select(key), key, "left_anti").select(*pulled.columns).unionByName(pulled)
    run.write(name, rows, bucket, replace=touched)
    latest = pulled.agg(F.max(cursor_col).cast("string")).first()[0]
    run.listing["values"][name] = latest or cursor
    run.join_parts()
    return run.commit()
