"""Landing ingest and streaming silver on files written here (made-up sales)."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F
from retailflow.plans import silver
from retailflow.sources import feeds
from retailflow.streaming.silver import (
    read_silver_stream_output, silver_batch_writer, stream_silver_transactions,
)

from compare import normalized

HEADER = ",".join(feeds.POS_BUSINESS_COLUMNS)


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def _split_bronze(spark, source_dir, folder):
    """Write the bronze sales as a folder of files, one per ingestion month."""
    b = feeds.read_feed(spark, source_dir, feeds.POS_TRANSACTIONS)
    b.withColumn("m", F.date_format("_ingestion_timestamp", "yyyyMM")).repartition("m").write.partitionBy("m").parquet(folder)


def test_streaming_silver_survives_restarts(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    src = f"{root}/src"
    _split_bronze(spark, sf001, f"{src}/pos_transactions.parquet")
    stream = lambda: spark.readStream.schema(feeds.BRONZE_TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 3).option(
        "recursiveFileLookup", True).parquet(f"{src}/pos_transactions.parquet")
    # The first run is stopped after two micro-batches; the second resumes
    # from the checkpoint and drains the rest.
    writer = silver_batch_writer(f"{root}/silver", f"{root}/quality")
    first = (stream().writeStream.foreachBatch(writer).option("checkpointLocation", f"{root}/ckpt")
             .trigger(processingTime="0 seconds").start())
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress.get("batchId", 0) < 1) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    stream_silver_transactions(stream(), f"{root}/silver", f"{root}/quality", f"{root}/ckpt")
    got = read_silver_stream_output(spark, f"{root}/silver").drop("processed_at")
    want = silver.silver_transactions(feeds.read_feed(spark, sf001, feeds.POS_TRANSACTIONS)).drop("processed_at")
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
    quality = spark.read.parquet(f"{root}/quality").groupBy("rule_name").agg(F.sum("failed_count").alias("f"))
    assert {r.rule_name for r in quality.collect()} == {r.name for r in silver.TRANSACTION_RULES}


def test_an_empty_landing_folder_and_a_backlog(spark, tmp_path):
    """Made-up sales files: none at first, then five that arrive together and are taken two at a time."""
    from retailflow.jobs.refresh import ingest_transaction_files
    from retailflow.sources.feeds import POS_CSV_SCHEMA

    landing, where = tmp_path / "landing", [str(tmp_path / x) for x in ("bronze", "checkpoint")]
    landing.mkdir()
    assert ingest_transaction_files(spark, str(landing), *where).count() == 0
    names = POS_CSV_SCHEMA.fieldNames()
    for i in range(5):
        (landing / f"{i}.csv").write_text(",".join(names) + "\n" + ",".join([f"TX{i}"] + [""] * (len(names) - 1)) + "\n")
    rows = ingest_transaction_files(spark, str(landing), *where, files_per_batch=2)
    assert sorted(r[0] for r in rows.select("transaction_id").collect()) == [f"TX{i}" for i in range(5)]
    assert rows.select("_ingestion_timestamp").distinct().count() == 3
