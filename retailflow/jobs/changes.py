"""Publish what each refresh changed in a table, so that copies elsewhere can follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from retailflow.operators.differences import apply_row_changes, row_changes
from retailflow.sources.store import TableStore


def publish_changes(store: TableStore, table: str, before: DataFrame, after: DataFrame, rows: int = 0) -> DataFrame:
    """Store the rows that a refresh of ``table`` added and removed as the next version of its change log.

    ``rows``: about how many rows both states have together (see ``row_changes``).
    """
    return store.write(f"{table}_changes", row_changes(before, after, rows))


def catch_up(store: TableStore, table: str, copy: DataFrame, seen: int = 0) -> tuple[DataFrame, int]:
    """Bring a copy that has the changes up to number ``seen`` up to date; also returns the last number."""
    new = [n for n in store.versions(f"{table}_changes") if n > seen]
    if not new:
        return copy, seen
    changes = reduce(DataFrame.unionByName, [store.read(f"{table}_changes", n) for n in new])
    return apply_row_changes(copy, changes), new[-1]
