"""The scheduled end-to-end refresh and the dashboard rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.jobs.warehouse import Warehouse, run_together
from retailflow.plans import reports
from retailflow.session import new_work_dir
from retailflow.sources import feeds
from retailflow.sources.store import TableStore
from retailflow.streaming.ingest import ingest_landing, read_bronze


def ingest_transaction_files(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Append new landing files to the bronze table and return the bronze rows."""
    ingest_landing(spark, landing_dir, bronze_dir, checkpoint_dir, files_per_batch)
    return read_bronze(spark, bronze_dir)


def daily_full_refresh(
    spark: SparkSession, source_dir: str, landing_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest new files, then rebuild silver, then gold; one row per rebuilt table.

    The bronze transaction table is the stored one plus what this run (or any
    earlier run with the same ``root``) ingested from ``landing_dir``. Each
    step starts only after the previous returned, so a failure stops the rest.
    """
    root = root or new_work_dir(spark, "daily_full_refresh")
    landed = ingest_transaction_files(spark, landing_dir, f"{root}/bronze_transaction_landed", f"{root}/checkpoints/ingest")
    stored = feeds.read_feed(spark, source_dir, feeds.POS_TRANSACTIONS)
    bronze = stored.unionByName(landed.select(*stored.columns))
    warehouse = Warehouse(spark, source_dir, root=f"{root}/tables", bronze_transactions=bronze)
    return warehouse.refresh()


DASHBOARD_DATASETS = (
    "kpi_summary", "revenue_by_month", "revenue_by_quarter", "revenue_daily",
    "revenue_by_category", "revenue_by_segment", "top_products",
    "revenue_by_customer_type", "revenue_by_city", "revenue_by_state", "top_customers",
    "revenue_by_payment_mode", "revenue_by_channel", "weekend_vs_weekday",
)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild gold, then write every dashboard dataset from it.

    Output: one row per dataset with its section, row count and where it was
    written. The datasets read the written gold tables, so the star is built
    once and shared by all of them.
    """
    root = new_work_dir(spark, "dashboard_refresh")
    warehouse = Warehouse(spark, source_dir, root=f"{root}/tables")
    warehouse.build_all_silver()
    warehouse.build_all_gold()
    model = warehouse.layers.model
    datasets = {
        "kpi_summary": ("kpi", reports.kpi_summary(model)),
        "revenue_by_month": ("revenue", reports.revenue_by_month(model)),
        "revenue_by_quarter": ("revenue", reports.revenue_by(model, "quarter", [F.col("quarter").asc_nulls_last()])),
        "revenue_daily": ("revenue", reports.revenue_by(model, "transaction_date", [F.col("transaction_date").asc_nulls_last()])),
        "revenue_by_category": ("product", reports.revenue_by(model, "category")),
        "revenue_by_segment": ("product", reports.revenue_by(model, "product_segment")),
        "top_products": ("product", reports.top_products(model)),
        "revenue_by_customer_type": ("customer", reports.revenue_by(model, "customer_type")),
        "revenue_by_city": ("customer", reports.revenue_by(model, "city")),
        "revenue_by_state": ("customer", reports.revenue_by(model, "state")),
        "top_customers": ("customer", reports.top_customers(model)),
        "revenue_by_payment_mode": ("transaction", reports.revenue_by(model, "payment_mode")),
        "revenue_by_channel": ("transaction", reports.revenue_by(model, "sales_channel")),
        "weekend_vs_weekday": ("transaction", reports.revenue_by(model, "is_weekend")),
    }
    store = TableStore(spark, f"{root}/dashboard")
    written = run_together([lambda n=name: store.write(n, datasets[n][1]) for name in DASHBOARD_DATASETS])
    rows = [(name, datasets[name][0], store.location(name), df) for name, df in zip(DASHBOARD_DATASETS, written)]
    summary = None
    for name, section, location, table in rows:
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), F.lit(section).alias("section"),
            "row_count", F.lit(location).alias("location"),
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary.select(
        F.col("dataset").cast(T.StringType()), F.col("section").cast(T.StringType()),
        F.col("row_count").cast(T.LongType()), F.col("location").cast(T.StringType()),
    )
