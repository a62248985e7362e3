"""Type-2 history against a direct walk of each key's changes (random logs built here)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.operators.history import scd2_history

BASE = dt.datetime(2026, 1, 1)

change = st.tuples(
    st.sampled_from(["a", "b"]),                # key
    st.sampled_from(["x", "y", None]),          # tracked value
    st.integers(min_value=0, max_value=6),      # time step (ties allowed)
    st.sampled_from(["U", "U", "U", "D"]),      # update or delete
)


def walk(rows):
    """Versions by replaying each key's changes in sequence order."""
    out = []
    for key in sorted({r[0] for r in rows}):
        open_version = None
        changes = sorted((r for r in rows if r[0] == key), key=lambda r: r[4])
        for _, value, t, op, _seq in changes:
            if op == "D":
                if open_version is not None:
                    out.append((key, open_version[0], open_version[1], t))
                    open_version = None
            elif open_version is None or open_version[0] != value:
                if open_version is not None:
                    out.append((key, open_version[0], open_version[1], t))
                open_version = (value, t)
        if open_version is not None:
            out.append((key, open_version[0], open_version[1], None))
    return [(k, v, s, e) for k, v, s, e in out if e is None or e != s]


def key_order(r):
    return (r[0], r[2], r[3] is None, r[3] or BASE, r[1] or "")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=14))
def test_history_equals_replay(spark, log):
    # times never decrease along the sequence, as in a commit log
    rows, last = [], {}
    for seq, (key, value, step, op) in enumerate(log):
        t = max(last.get(key, 0), step)
        last[key] = t
        rows.append((key, value, BASE + dt.timedelta(hours=t), op, seq))
    df = spark.createDataFrame(rows, "k string, v string, ts timestamp, op string, seq int")
    got = scd2_history(df, ["k"], ["seq"], ["v"], "ts", ["k", "v"], F.col("op") == "D", split_hot_keys=False)
    want = walk(rows)
    assert sorted((tuple(r) for r in got.collect()), key=key_order) == sorted(want, key=key_order)
