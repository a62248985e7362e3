"""Data-check and analysis jobs, each taking ``(spark, source_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs.layers import Layers
from retailflow.plans import analysis, checks
from retailflow.plans.silver import TRANSACTION_RULES, transaction_rows
from retailflow.sources import feeds

# Instants used by the point-in-time reports.
ACCOUNTS_AS_OF = dt.datetime(2025, 6, 30, 0, 0, 0)
CATALOG_AS_OF = dt.datetime(2024, 12, 31, 0, 0, 0)


def bronze_ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, rescued rows and ingestion time range per landed source file."""
    return checks.bronze_ingest_audit(Layers(spark, source_dir).bronze_transactions)


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timestamp texts of kept sales that do not parse, with their counts."""
    return checks.timestamp_parse_failures(Layers(spark, source_dir).bronze_transactions)


def landing_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files whose header is reordered, has extra columns or misses some."""
    return checks.landing_header_check(feeds.read_feed(spark, source_dir, feeds.POS_LANDING))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids on several bronze rows: rows, distinct versions and files."""
    return checks.duplicate_transaction_ids(Layers(spark, source_dir).bronze_transactions)


def deduplicated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bronze row per transaction id, the latest ingested winning."""
    return checks.deduplicated_transactions(Layers(spark, source_dir).bronze_transactions)


def orphan_fact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rows that miss a customer, product or calendar row, per reason."""
    lay = Layers(spark, source_dir)
    return checks.orphan_fact_report(lay.fact_sales, lay.dim_customer, lay.dim_product, lay.dim_calendar)


def opportunity_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity names shared by several opportunities and the sales they multiply."""
    lay = Layers(spark, source_dir)
    return checks.opportunity_name_collisions(lay.silver_opportunity, lay.silver_transactions)


def invalid_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disallowed payment modes and opportunity stages with their counts."""
    lay = Layers(spark, source_dir)
    return checks.invalid_code_values(lay.bronze_transactions, lay.silver_opportunity)


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping, multiply-open and empty versions in both type-2 histories."""
    lay = Layers(spark, source_dir)
    return checks.history_integrity_check(lay.product_history, lay.account_history)


def account_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account as it stood at a past instant."""
    return analysis.account_as_of(Layers(spark, source_dir).silver_account, ACCOUNTS_AS_OF)


def product_catalog_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalog as it stood at a past instant."""
    return analysis.product_catalog_as_of(Layers(spark, source_dir).silver_product_catalog, CATALOG_AS_OF)


def sales_with_list_price_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each timed sale next to the list price valid when it happened."""
    lay = Layers(spark, source_dir)
    return analysis.sales_with_list_price_at_sale(lay.silver_transactions, lay.silver_product_catalog)


def account_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of all accounts under each top-level parent account."""
    lay = Layers(spark, source_dir)
    return analysis.account_hierarchy_rollup(lay.silver_account, lay.fact_sales)


def low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock records out of stock or under their reorder level, with names."""
    lay = Layers(spark, source_dir)
    return analysis.low_stock_alerts(lay.silver_inventory, lay.dim_product)


def inventory_status_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stock records and units per store and stock status."""
    return analysis.inventory_status_by_store(Layers(spark, source_dir).silver_inventory)


def open_opportunities_by_deal_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open pipeline per deal size band, total and probability-weighted."""
    return analysis.open_opportunities_by_deal_size(Layers(spark, source_dir).silver_opportunity)


def sales_vs_stock_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold in the year next to current stock per product."""
    lay = Layers(spark, source_dir)
    return analysis.sales_vs_stock_by_product(lay.fact_sales, lay.silver_inventory)


def rule_failures_by_ingest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rule failures per ingestion day, for data-quality trend charts."""
    typed = transaction_rows(Layers(spark, source_dir).bronze_transactions, keep=("_ingestion_timestamp",))
    return checks.rule_failures_by_day(typed, TRANSACTION_RULES)


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's list price next to the previous version's."""
    return checks.product_price_changes(Layers(spark, source_dir).product_history)


def customer_revenue_by_parent_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue under each top-level parent account per industry of the accounts below it."""
    lay = Layers(spark, source_dir)
    return analysis.revenue_by_parent_industry(lay.silver_account, lay.fact_sales)


def store_stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock on hand per store and product at the trailing 28-day sales rate."""
    lay = Layers(spark, source_dir)
    return analysis.stock_cover_days(lay.fact_sales, lay.silver_inventory)
