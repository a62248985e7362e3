"""Refreshing run by run gives what a full rebuild gives, and leaves alone what a run doesn't touch."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from retailflow.session import new_work_dir

from compare import normalized

FEEDS = ("product_changes", "account_changes", "opportunity_changes", "inventory_changes")
TABLES = {
    "transactions": "silver_transactions", "product_catalog": "silver_product_catalog", "account": "silver_account",
    "opportunity": "silver_opportunity", "inventory": "silver_inventory", "product_history": "product_history",
    "account_history": "account_history", "dim_product": "dim_product", "dim_customer": "dim_customer",
    "dim_calendar": "dim_calendar", "fact_sales": "fact_sales",
}


def contents(rows):
    kept = [c for c in rows.columns if not c.endswith("processed_at")]
    return normalized([tuple(r) for r in rows.select(*kept).collect()])


def test_many_small_parts_are_joined(spark):
    from retailflow.sources.buckets import BucketedTables

    tables = BucketedTables(spark, new_work_dir(spark, "test_parts"), buckets=2)
    for i in range(4):
        run = tables.begin()
        run.write("numbers", spark.range(i * 10, i * 10 + 10), run.bucket("id"))
        run.join_parts(most=3)
        run.commit()
    assert {len(parts) for parts in tables.listing()["tables"]["numbers"]["parts"].values()} == {1}
    assert sorted(r.id for r in tables.read("numbers").collect()) == list(range(40))


def test_rows_of_one_bucket_are_written_where_they_are(spark, tmp_path):
    from retailflow.sources.buckets import BucketedTables

    tables = BucketedTables(spark, str(tmp_path), buckets=2)
    run = tables.begin()
    assert run.write_bucket("sales", spark.range(0, 30, 1, 3), 1) == {1}
    assert run.write_bucket("sales", spark.range(0), 0) == set()
    run.commit()
    [(_, bucket, path)] = tables.paths("sales")
    assert bucket == 1 and len(list((tmp_path / path.removeprefix(f"{tmp_path}/")).glob("*.parquet"))) == 3
    assert sorted(r.id for r in tables.read("sales").collect()) == list(range(30))


def test_many_rows_are_dealt_to_buckets_by_the_tasks_that_hold_them(spark, tmp_path):
    from retailflow.sources.buckets import BucketedTables

    tables = BucketedTables(spark, str(tmp_path), buckets=2)
    run = tables.begin()
    assert run.write_in_place("sales", spark.range(0, 3000, 1, 3), F.col("id") % 2) == {0, 1}
    assert run.fills_files("sales", least=1) and not run.fills_files("sales")
    run.commit()
    for _, bucket, path in tables.paths("sales"):
        assert len(list((tmp_path / path.removeprefix(f"{tmp_path}/")).glob("*.parquet"))) == 3
        assert {r.id % 2 for r in tables.read("sales", buckets=[bucket]).collect()} == {bucket}


WRITES = """
import sys
from pyspark.sql import functions as F
from retailflow.session import build_session
from retailflow.sources.buckets import OPEN_FILES, BucketedTables

logs, root = sys.argv[1:]
spark = build_session("local[2]", conf={
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": logs, "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
    "spark.shuffle.spill.numElementsForceSpillThreshold": "100",
})
run = BucketedTables(spark, root, buckets=2).begin()
before = spark.conf.get(OPEN_FILES)
run.write_bucket("arrived", spark.range(1000).union(spark.range(1000)), 0)
run.write_in_place("dealt", run.read("arrived"), F.col("id") % 2)
assert spark.conf.get(OPEN_FILES) == before
spark.stop()
"""


def test_tasks_write_to_buckets_without_sorting_what_they_hold(tmp_path):
    """A sort would hold all rows of a task; here it spills whenever it holds 100 rows."""
    (tmp_path / "logs").mkdir()
    subprocess.run([sys.executable, "-c", WRITES, f"file://{tmp_path}/logs", f"{tmp_path}/tables"], check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    [log] = (tmp_path / "logs").iterdir()
    tasks = [e["Task Metrics"] for e in map(json.loads, log.read_text().splitlines()) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 4000
    assert sum(t["Disk Bytes Spilled"] for t in tasks) == 0
