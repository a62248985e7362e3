"""Streaming and incremental jobs, each taking ``(spark, source_dir)``.

The bronze transaction table is read as a file stream, so the same job keeps
up with a bronze folder that receives new files after every ingest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.jobs.layers import Layers
from retailflow.jobs.rolling import Received, RollingWarehouse
from retailflow.operators.quality import apply_drop_rules
from retailflow.plans import silver
from retailflow.plans.incremental import restated_days_since
from retailflow.session import new_work_dir
from retailflow.sources import feeds
from retailflow.sources.store import TableStore
from retailflow.streaming.silver import (
    read_silver_stream_output, stream_daily_revenue, stream_silver_transactions,
)

# The previous refresh ran at this instant: rows ingested or modified later
# are the increment.
LAST_REFRESH = dt.datetime(2026, 7, 1, 0, 0, 0)


def incremental_silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream bronze into silver micro-batch by micro-batch, with a checkpoint."""
    work = new_work_dir(spark, "incremental_silver_transactions")
    stream = feeds.stream_feed(spark, source_dir, feeds.POS_TRANSACTIONS, feeds.BRONZE_TRANSACTION_SCHEMA)
    stream_silver_transactions(stream, f"{work}/silver", f"{work}/quality", f"{work}/checkpoint")
    return read_silver_stream_output(spark, f"{work}/silver")


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals kept current by a stateful streaming aggregation."""
    work = new_work_dir(spark, "streaming_daily_revenue")
    store = TableStore(spark, f"{work}/tables")
    stream = feeds.stream_feed(spark, source_dir, feeds.POS_TRANSACTIONS, feeds.BRONZE_TRANSACTION_SCHEMA)
    stream_daily_revenue(stream, store, "daily_revenue", f"{work}/checkpoint")
    return store.read("daily_revenue").select(
        "transaction_date", "transaction_count", "total_revenue", "total_quantity"
    )


def late_arrival_restatement(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LAST_REFRESH) -> DataFrame:
    """Daily figures that rows ingested after ``cutoff`` changed (one scan of bronze)."""
    lay = Layers(spark, source_dir)
    rows = apply_drop_rules(
        silver.transaction_rows(lay.bronze_transactions, keep=("_ingestion_timestamp",)), silver.TRANSACTION_RULES
    )
    return restated_days_since(rows, cutoff)


def incremental_fact_refresh(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LAST_REFRESH) -> DataFrame:
    """Bring the fact stored at ``cutoff`` up to date with everything received since.

    The increment is the sales ingested and the opportunity modifications made after it. Stored facts are
    written again only in buckets where an opportunity name changed its customers.
    """
    lay = Layers(spark, source_dir)
    warehouse = RollingWarehouse(spark, new_work_dir(spark, "incremental_fact_refresh"), buckets=16)
    ingested, modified = F.col("_ingestion_timestamp") < F.lit(cutoff), F.col("LastModifiedDate") < F.lit(cutoff)
    for early in (True, False):
        warehouse.refresh(Received(
            lay.bronze_transactions.where(ingested == early), opportunity_changes=lay.opportunity_changes.where(modified == early)
        ))
    return warehouse.read("fact_sales")
