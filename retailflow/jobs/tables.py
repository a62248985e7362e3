"""Jobs that build and replace warehouse tables.

Each job takes ``(spark, source_dir)``, writes its table (and what the table
is built from) into a fresh folder below ``spark.checkpoint.dir`` and returns
a read of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.calendar import calendar_attributes
from retailflow.jobs.layers import Layers
from retailflow.jobs.warehouse import Warehouse
from retailflow.operators.quality import quality_report, rule_violations
from retailflow.plans import gold
from retailflow.plans.semantic import publish_view
from retailflow.plans.silver import TRANSACTION_RULES, transaction_rows
from retailflow.session import new_work_dir
from retailflow.sources.store import TableStore


def _warehouse(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    return Warehouse(spark, source_dir, root=new_work_dir(spark, name))


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, validated sales; rule counts are observed while the table is written."""
    return _warehouse(spark, source_dir, "silver_transactions").build_silver("transactions")


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the catalog change feed in bronze and write its type-2 history."""
    wh = _warehouse(spark, source_dir, "product_history")
    wh.land_change_feed("product_changes")
    return wh.build_history("product_history")


def silver_product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions, clustered by category and segment."""
    wh = _warehouse(spark, source_dir, "silver_product_catalog")
    wh.land_change_feed("product_changes")
    wh.build_history("product_history")
    return wh.build_silver("product_catalog")


def account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CRM account extract in bronze and write its type-2 history."""
    wh = _warehouse(spark, source_dir, "account_history")
    wh.land_change_feed("account_changes")
    return wh.build_history("account_history")


def silver_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CRM account extract, write its history and the cleaned account versions."""
    wh = _warehouse(spark, source_dir, "silver_account")
    wh.land_change_feed("account_changes")
    wh.build_history("account_history")
    return wh.build_silver("account")


def silver_opportunity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the CRM opportunity extract and keep the latest version per id."""
    wh = _warehouse(spark, source_dir, "silver_opportunity")
    wh.land_change_feed("opportunity_changes")
    return wh.build_silver("opportunity")


def silver_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the stock change feed and keep the current row per inventory record."""
    wh = _warehouse(spark, source_dir, "silver_inventory")
    wh.land_change_feed("inventory_changes")
    return wh.build_silver("inventory")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension: current, non-deleted accounts with billing geography."""
    wh = _warehouse(spark, source_dir, "dim_customer")
    wh.build_history("account_history")
    wh.build_silver("account")
    return wh.build_gold("dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension: active versions of the cleaned catalog."""
    wh = _warehouse(spark, source_dir, "dim_product")
    wh.build_history("product_history")
    wh.build_silver("product_catalog")
    return wh.build_gold("dim_product")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact: clean sales with customer resolved by opportunity name and a date key."""
    wh = _warehouse(spark, source_dir, "fact_sales")
    wh.build_silver("transactions")
    wh.build_silver("opportunity")
    return wh.build_gold("fact_sales")


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the inventory fact: current stock with status and value at list price."""
    wh = _warehouse(spark, source_dir, "fact_inventory")
    return wh.store.write("fact_inventory", gold.fact_inventory(wh.layers.silver_inventory, wh.layers.dim_product))


def calendar_from_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a calendar that spans every sale date, so that no dated sale falls outside it."""
    wh = _warehouse(spark, source_dir, "calendar_from_sale_dates")
    span = wh.layers.silver_transactions.agg(F.min("transaction_date").alias("start"), F.max("transaction_date").alias("end"))
    days = span.where("start IS NOT NULL").select(F.explode(F.sequence("start", "end")).alias("full_date"))
    return wh.store.write("dim_calendar", days.select(*calendar_attributes(F.col("full_date"))))


def sales_star_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with customer, product and calendar attributes."""
    lay = Layers(spark, source_dir)
    return gold.sales_star_detail(lay.fact_sales, lay.dim_customer, lay.dim_product, lay.dim_calendar)


def sales_detail_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any twenty rows of the sales detail, for a quick look."""
    return sales_star_detail(spark, source_dir).limit(20)


def transaction_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed counts of the six transaction rules over all bronze rows."""
    lay = Layers(spark, source_dir)
    return quality_report(lay.transaction_rows, TRANSACTION_RULES, "transactions")


def quality_report_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 26 rules, counted in the same pass that writes each silver table."""
    wh = _warehouse(spark, source_dir, "quality_report_all")
    wh.build_all_silver()
    report = wh.quality_report()
    return wh.store.write("quality_report", report)


def transaction_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (bronze row, failed rule), written as a quarantine table."""
    lay = Layers(spark, source_dir)
    typed = transaction_rows(lay.bronze_transactions, keep=("_source_file",))
    violations = rule_violations(typed, TRANSACTION_RULES, ["transaction_id", "product_id", "_source_file"])
    store = TableStore(spark, new_work_dir(spark, "transaction_rule_violations"))
    return store.write("quarantine_transactions", violations)


def semantic_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild gold, then create or replace the published metric view over it."""
    wh = _warehouse(spark, source_dir, "semantic_sales_view")
    wh.build_all_silver()
    wh.build_all_gold()
    gold_tables = {
        "fact": f"parquet.`{wh.store.location('fact_sales')}`",
        "product": f"parquet.`{wh.store.location('dim_product')}`",
        "calendar": f"parquet.`{wh.store.location('dim_calendar')}`",
        "customer": f"parquet.`{wh.store.location('dim_customer')}`",
    }
    return publish_view(spark, "semantic", "sales_metrics", gold_tables, f"{wh.store.root}/semantic.db")
