"""Incremental maintenance equals rebuilding from all input at once."""

from __future__ import annotations

import datetime as dt

import pytest

from retailflow.jobs import merges, streams
from retailflow.jobs.layers import Layers
from retailflow.session import new_work_dir
from retailflow.sources.buckets import BucketedTables

from compare import normalized


def rows(df, drop=("processed_at",)):
    return normalized([tuple(r) for r in df.drop(*drop).collect()])


@pytest.mark.parametrize("table, feed, late", [
    (merges.ACCOUNT_HISTORY, "account_changes", "unix_seconds(LastModifiedDate) % 3 = 0"),
    (merges.OPPORTUNITY, "opportunity_changes", "unix_seconds(LastModifiedDate) % 3 = 0"),
    (merges.INVENTORY, "inventory_changes", "_commit_lsn % 3 = 0"),
])
def test_late_changes_give_what_all_changes_give(spark, odd, table, feed, late):
    changes = getattr(Layers(spark, odd), feed)
    tables = BucketedTables(spark, new_work_dir(spark, "test_merge"), buckets=4)
    merges.apply_changes(tables, table, changes.where(f"NOT ({late})"))
    merged = merges.apply_changes(tables, table, changes.where(late))
    assert rows(merged) == rows(table.build(changes))
    commits = tables.commits()
    merges.apply_changes(tables, table, changes.where(late))
    assert tables.commits() == commits


def test_incremental_fact_equals_full_fact(spark, sf001):
    refreshed = streams.incremental_fact_refresh(spark, sf001)
    assert rows(refreshed, ()) == rows(Layers(spark, sf001).fact_sales, ())
