"""Jobs on customers and product names, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.jobs.layers import Layers
from retailflow.plans import customers, names
from retailflow.session import new_work_dir
from retailflow.sources.store import TableStore


def customer_master_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension and, next to it, the map of accounts that are the same company."""
    store = TableStore(spark, new_work_dir(spark, "customer_master_map"))
    dimension = store.write("dim_customer", Layers(spark, source_dir).dim_customer)
    return store.write("customer_master_map", customers.customer_master_map(dimension))


def customer_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the map from each opportunity name in sales to one customer, former names included."""
    lay = Layers(spark, source_dir)
    found = customers.customer_resolution(lay.silver_transactions, lay.opportunity_names, lay.opportunity_changes)
    return TableStore(spark, new_work_dir(spark, "customer_resolution")).write("customer_resolution", found)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers buy again in the months after their first purchase, and for how much."""
    return customers.customer_retention(Layers(spark, source_dir).fact_sales)


def product_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension with names in the catalog's own capitalisation."""
    lay = Layers(spark, source_dir)
    store = TableStore(spark, new_work_dir(spark, "product_display_names"))
    return store.write("dim_product", names.with_display_names(lay.dim_product, lay.product_history)).select("product_id", "product_name", "display_name")
