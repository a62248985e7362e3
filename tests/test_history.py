"""Type-2 and type-1 history on small change logs built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from retailflow.operators.history import interval_checks, latest_per_key, scd1_upsert, scd2_history
from retailflow.plans import silver
from retailflow.session import new_work_dir
from retailflow.sources.buckets import BucketedTables
from retailflow.jobs.layers import Layers
from retailflow.jobs.merges import PRODUCT_HISTORY, KeyedTable, apply_changes

from compare import normalized


def t(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def build(df):
    return scd2_history(df, ["k"], ["seq"], ["v"], "ts", ["k", "v"], F.col("op") == "D")


def test_versions_deletes_and_reinsert(spark):
    log = spark.createDataFrame(
        [("a", 1, "A", t(1), "U"), ("a", 2, "A", t(2), "U"), ("a", 3, "B", t(3), "U"),
         ("a", 4, None, t(4), "D"), ("a", 5, "B", t(5), "U"), ("a", 5, "B", t(5), "U")],
        "k string, seq int, v string, ts timestamp, op string")
    got = sorted(tuple(r) for r in build(log).collect())
    assert got == [("a", "A", t(1), t(3)), ("a", "B", t(3), t(4)), ("a", "B", t(5), None)]


def test_batches_in_any_order_give_same_history(spark):
    rng = random.Random(7)
    rows = []
    for k in "abcde":
        for s in range(12):
            op = "D" if rng.random() < 0.15 else "U"
            rows.append((k, s, rng.choice(["x", "y", None]), t(s if rng.random() < 0.9 else s - 1), op))
    df = spark.createDataFrame(rows, "k string, seq int, v string, ts timestamp, op string")
    full = normalized([tuple(r) for r in build(df).collect()])
    stored_log = df.filter(F.col("seq") % 3 != 0)
    tables = BucketedTables(spark, new_work_dir(spark, "test_batches"), buckets=3)
    for batch in (stored_log, df.filter(F.col("seq") % 3 == 0), df.filter(F.col("seq") % 3 == 0)):
        merged = apply_changes(tables, KeyedTable("history", "k", build), batch)
    assert normalized([tuple(r) for r in merged.collect()]) == full
    checks = {r.check_name: r.violation_count for r in interval_checks(build(df), ["k"], "__START_AT", "__END_AT").collect()}
    assert checks == {"overlap": 0, "multiple_open": 0, "empty_interval": 0}


def test_interval_checks_count_overlaps(spark):
    h = spark.createDataFrame(
        [("a", t(1), t(5)), ("a", t(3), None), ("a", t(4), t(6)), ("b", t(1), t(1)), ("b", t(2), None), ("b", t(3), None)],
        "k string, __START_AT timestamp, __END_AT timestamp")
    checks = {r.check_name: r.violation_count for r in interval_checks(h, ["k"]).collect()}
    # a: (1-5,3-), (1-5,4-6), (3-,4-6) overlap; b: (2-,3-) overlap; b's empty version overlaps nothing
    assert checks == {"overlap": 4, "multiple_open": 1, "empty_interval": 1}


def test_latest_per_key_late_older_update_loses(spark):
    stored = spark.createDataFrame([("k", 2, "new")], "id string, seq int, v string")
    late = spark.createDataFrame([("k", 1, "old"), ("j", 1, "j1")], "id string, seq int, v string")
    got = sorted(tuple(r) for r in scd1_upsert(stored, late, ["id"], ["seq"]).collect())
    assert got == [("j", 1, "j1"), ("k", 2, "new")]
    assert sorted(tuple(r) for r in scd1_upsert(stored, stored, ["id"], ["seq"]).collect()) == [("k", 2, "new")]


def test_product_history_on_feed_has_no_integrity_violations(spark, odd):
    lay = Layers(spark, odd)
    checks = interval_checks(lay.product_history, ["product_id"]).collect()
    assert all(r.violation_count == 0 for r in checks)


def test_product_history_merge_equals_full_build(spark, sf001):
    changes = Layers(spark, sf001).product_changes
    full = normalized([tuple(r) for r in silver.product_history(changes).collect()])
    stored_log = changes.filter(F.col("_commit_lsn") % 3 != 0)
    batch = changes.filter(F.col("_commit_lsn") % 3 == 0)
    tables = BucketedTables(spark, new_work_dir(spark, "test_product_merge"), buckets=4)
    apply_changes(tables, PRODUCT_HISTORY, stored_log)
    merged = apply_changes(tables, PRODUCT_HISTORY, batch)
    assert normalized([tuple(r) for r in merged.collect()]) == full


def test_hot_key_split_gives_same_history(spark):
    rng = random.Random(11)
    rows = []
    for s in range(3000):  # one key holds most of the changes
        rows.append(("hot", s, rng.choice(["x", "y", "z"]), t(s // 2), "D" if rng.random() < 0.05 else "U"))
    for k in "abc":
        for s in range(20):
            rows.append((k, s, rng.choice(["x", "y"]), t(s), "U"))
    df = spark.createDataFrame(rows, "k string, seq int, v string, ts timestamp, op string")
    args = (df, ["k"], ["seq"], ["v"], "ts", ["k", "v"], F.col("op") == "D")
    plain = scd2_history(*args, split_hot_keys=False)
    split = scd2_history(*args, split_hot_keys=True)
    assert normalized([tuple(r) for r in split.collect()]) == normalized([tuple(r) for r in plain.collect()])
    from retailflow.operators.sequence import needs_split
    assert needs_split(df, ["k"], partitions=8, min_rows=1000)
    assert not needs_split(df, ["k"], partitions=8)


def test_ultimate_parents_against_walk(spark):
    from retailflow.operators.hierarchy import ultimate_parents

    # made-up account tree: chains, a missing parent, a two-node cycle and a node under the cycle
    edges = {"r1": None, "a": "r1", "b": "a", "c": "b", "d": "c", "e": "d", "f": "e", "g": "f", "h": "g",
             "r2": "gone", "x": "r2", "c1": "c2", "c2": "c1", "u": "c1"}
    nodes = spark.createDataFrame(list(edges.items()), "id string, parent_id string")
    got = {r.id: (r.ultimate_parent_id, r.depth) for r in ultimate_parents(nodes, "id", "parent_id").collect()}
    want = {}
    for node in edges:
        seen, cur, depth = set(), node, 0
        while edges.get(cur) in edges and cur not in seen:
            seen.add(cur)
            cur, depth = edges[cur], depth + 1
        if edges.get(cur) not in edges and cur not in seen:
            want[node] = (cur, depth)
    assert got == want
    assert "c1" not in got and "u" not in got and got["h"] == ("r1", 8) and got["x"] == ("r2", 1)


def test_running_sum_split_equals_plain(spark):
    from retailflow.operators.sequence import running_sum_before

    rng = random.Random(3)
    rows = [("hot", i, rng.choice([1, -1])) for i in range(2000)] + [(k, i, 1) for k in "xyz" for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    plain = running_sum_before(df, ["k"], ["t"], "v", "s")
    split = running_sum_before(df, ["k"], ["t"], "v", "s", split_partitions=8)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
