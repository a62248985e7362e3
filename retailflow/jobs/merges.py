"""Applying change batches to stored tables, in the buckets of the keys that a batch touches.

Every table keeps its change log next to it, in the same buckets. A batch is added to the log, and the table is built
again from the log in the touched buckets only, so changes may be older than ones already applied. Changes that
the log has already are passed over, so applying a batch twice leaves all files as they are. Log and table
change in one commit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from retailflow.plans import silver
from retailflow.sources.buckets import BucketedTables


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows of one ``key`` follow from the changes of that key."""

    name: str
    key: str
    build: Callable[[DataFrame], DataFrame]


PRODUCT_HISTORY = KeyedTable("product_history", "product_id", silver.product_history)
ACCOUNT_HISTORY = KeyedTable("account_history", "Id", silver.account_history)
OPPORTUNITY = KeyedTable("opportunity", "Id", silver.silver_opportunity)
INVENTORY = KeyedTable("inventory", "inventory_id", silver.silver_inventory)


def apply_changes(tables: BucketedTables, table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Bring a stored table up to date with ``changes`` (the first ones create it) and return it."""
    run = tables.begin()
    log, bucket = f"{table.name}_log", run.bucket(table.key)
    if run.exists(log):
        touched = {r.bucket for r in changes.select(bucket.alias("bucket")).distinct().collect()}
        changes = changes.subtract(run.read(log, touched).select(*changes.columns))
    touched = run.write(log, changes, bucket)
    if touched or not run.exists(table.name):
        run.write(table.name, table.build(run.read(log, touched)), bucket, replace=touched)
        run.join_parts()
        run.commit()
    return tables.read(table.name)
