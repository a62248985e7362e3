"""Change logs of a table, on made-up rows."""

from retailflow.jobs.changes import catch_up, publish_changes
from retailflow.operators.differences import row_changes
from retailflow.sources.store import TableStore

SCHEMA = "id string, amount int"


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_copies_catch_up_on_several_refreshes(spark, tmp_path):
    versions = [
        [("a", 1), ("a", 1), ("b", None), (None, None)],
        [("a", 1), ("b", 2), (None, None), (None, None), (None, None)],
        [("a", 1), ("a", 1), ("a", 1), ("b", 2)],
    ]
    tables = [spark.createDataFrame(x, SCHEMA) for x in versions]
    store = TableStore(spark, str(tmp_path))
    first = publish_changes(store, "sales", tables[0], tables[1])
    assert rows(first) == sorted([("removed", 1, "a", 1), ("removed", 1, "b", None), ("added", 1, "b", 2), ("added", 2, None, None)], key=repr)
    publish_changes(store, "sales", tables[1], tables[2])
    for seen in (0, 1, 2):
        copy, last = catch_up(store, "sales", tables[seen], seen)
        assert (rows(copy), last) == (rows(tables[2]), 2)
    assert publish_changes(store, "sales", tables[2], tables[2]).count() == 0


def test_large_tables_are_compared_in_more_tasks(spark):
    before, after = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), spark.createDataFrame([("b", 1), ("c", 1)], SCHEMA)
    changes = row_changes(before, after, rows=100_000_000)
    _, exchange, below = changes._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert exchange and ", 400)" in below and "Aggregate" not in below
    assert rows(changes) == [("added", 1, "c", 1), ("removed", 1, "a", 1)]
