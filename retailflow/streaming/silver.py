"""Streaming silver transactions and running daily revenue.

``stream_silver_transactions`` applies the silver transaction build to each
micro-batch of bronze rows. Every batch is written to its own folder
``batch_id=<n>`` with overwrite, so a batch that is retried after a failure
replaces its own partial output instead of adding to it; the checkpoint
stores the source offsets, so a restart resumes after the last committed
batch. The rule counts of each batch are appended to a quality log keyed the
same way.

``stream_daily_revenue`` keeps per-day totals in the streaming state store
(in the checkpoint) with no watermark, so late rows update their day however
late they are; after each micro-batch the complete totals replace the totals
table atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.quality import apply_drop_rules, observe_rules
from retailflow.plans.incremental import daily_totals
from retailflow.plans.silver import TRANSACTION_COLUMNS, TRANSACTION_RULES, transaction_rows
from retailflow.sources.store import TableStore

QUALITY_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("row_count", T.LongType()),
])


def silver_batch_writer(silver_dir: str, quality_dir: str):
    """``foreachBatch`` function writing one micro-batch of silver rows and its rule counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = transaction_rows(batch)
        observed, observation = observe_rules(rows, TRANSACTION_RULES, f"silver_batch_{batch_id}_{uuid.uuid4().hex}")
        kept = apply_drop_rules(observed, TRANSACTION_RULES)
        kept.write.mode("overwrite").parquet(f"{silver_dir}/batch_id={batch_id}")
        metrics = observation.get
        total = int(metrics.get("__rows", 0) or 0)
        log = [
            (batch_id, r.name, r.action, int(metrics.get(f"__failed_{i}", 0) or 0), total)
            for i, r in enumerate(TRANSACTION_RULES)
        ]
        spark.createDataFrame(log, QUALITY_LOG_SCHEMA).write.mode("overwrite").parquet(
            f"{quality_dir}/batch_id={batch_id}"
        )
    return write


def stream_silver_transactions(
    bronze_stream: DataFrame, silver_dir: str, quality_dir: str, checkpoint_dir: str
) -> None:
    """Drain the bronze stream into the silver table, one folder per micro-batch."""
    query = (
        bronze_stream.writeStream.foreachBatch(silver_batch_writer(silver_dir, quality_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_silver_stream_output(spark: SparkSession, silver_dir: str) -> DataFrame:
    return spark.read.parquet(silver_dir).select(*TRANSACTION_COLUMNS)


def stream_daily_revenue(bronze_stream: DataFrame, store: TableStore, table: str, checkpoint_dir: str) -> None:
    """Keep per-day totals of the silver rows current as the bronze stream drains."""
    silver = apply_drop_rules(transaction_rows(bronze_stream), TRANSACTION_RULES)
    totals = daily_totals(silver)

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
