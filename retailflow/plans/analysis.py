"""Point-in-time, hierarchy, inventory and pipeline analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import normalize_key
from retailflow.operators.hierarchy import ultimate_parents
from retailflow.operators.history import valid_at
from retailflow.operators.intervals import interval_left_join


def _instant(value: dt.datetime | str):
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def account_as_of(silver_account: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """Each account's version valid at ``instant`` (deleted versions included)."""
    return valid_at(silver_account, _instant(instant), "start_at", "end_at").select(
        "id", "customer_name", "customer_type", "billing_city", "billing_state", "is_deleted", "start_at"
    )


def product_catalog_as_of(silver_product_catalog: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """The cleaned catalog versions valid at ``instant``."""
    return valid_at(silver_product_catalog, _instant(instant), "start_at", "end_at").select(
        "product_id", "product_name", "category", "unit_price", "product_segment", "start_at"
    )


def sales_with_list_price_at_sale(silver_transactions: DataFrame, silver_product_catalog: DataFrame) -> DataFrame:
    """Each timed sale next to the list price of the catalog version valid when it happened."""
    sales = silver_transactions.filter(F.col("transaction_timestamp").isNotNull()).select(
        "transaction_id", "product_id", "transaction_timestamp", "selling_price"
    )
    versions = silver_product_catalog.select(
        "product_id", "start_at", "end_at",
        F.col("unit_price").alias("list_price"),
        F.col("product_segment").alias("segment_at_sale"),
    )
    matched = interval_left_join(
        sales, versions, ["product_id"], "transaction_timestamp", "start_at", "end_at",
        ["list_price", "segment_at_sale"],
    )
    return matched.select(
        "transaction_id", "product_id", "transaction_timestamp", "selling_price", "list_price",
        "segment_at_sale",
        (F.col("selling_price") - F.col("list_price")).cast("decimal(11,2)").alias("price_gap"),
    )


def account_hierarchy_rollup(silver_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue of all accounts under each top-level parent account.

    Sales are summed per customer first (a partial aggregate), so only one row
    per customer meets the hierarchy.
    """
    active = silver_account.filter(F.col("is_active")).select("id", "parent_id")
    tops = ultimate_parents(active, "id", "parent_id")
    revenue = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_sales_amount").alias("__revenue")
    )
    joined = tops.join(revenue, tops["id"] == revenue["customer_id"], "left")
    return joined.groupBy("ultimate_parent_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum("__revenue").cast("decimal(22,2)").alias("total_revenue"),
    )


def revenue_by_parent_industry(silver_account: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue under each top-level parent account, split by the industry of the accounts below it.

    Accounts on or below a parent cycle have no top-level parent and are left out.
    """
    active = silver_account.filter(F.col("is_active")).select("id", "parent_id", "industry")
    tops = ultimate_parents(active, "id", "parent_id").join(active.select("id", "industry"), "id", "left")
    revenue = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_sales_amount").alias("__revenue")
    )
    joined = tops.join(revenue, tops["id"] == revenue["customer_id"], "left")
    return joined.groupBy("ultimate_parent_id", "industry").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("__revenue").cast("decimal(22,2)").alias("total_revenue"),
    )


def low_stock_alerts(silver_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Current records out of stock or under their reorder level, with product names."""
    alerts = silver_inventory.filter(F.col("inventory_status").isin("LOW_STOCK", "OUT_OF_STOCK"))
    names = dim_product.select("product_id", "product_name")
    return alerts.join(names, "product_id", "left").select(
        "inventory_id", "product_id", "product_name", "store_id", "stock_quantity", "reorder_level",
        "inventory_status",
    )


def inventory_status_by_store(silver_inventory: DataFrame) -> DataFrame:
    return silver_inventory.groupBy("store_id", "inventory_status").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("stock_quantity").alias("total_stock"),
    )


def open_opportunities_by_deal_size(silver_opportunity: DataFrame) -> DataFrame:
    """Open, non-deleted pipeline per deal size band, total and probability-weighted."""
    open_ = silver_opportunity.filter(~F.col("is_closed") & ~F.col("is_deleted"))
    weighted = F.when(
        F.col("amount").isNotNull() & F.col("probability").isNotNull(),
        F.col("amount").cast("double") * F.col("probability") / 100.0,
    )
    return open_.groupBy("deal_size").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        F.sum("amount").alias("total_amount"),
        F.sum(weighted).alias("weighted_amount"),
    )


def sales_vs_stock_by_product(fact: DataFrame, silver_inventory: DataFrame, year: int = 2026) -> DataFrame:
    """Units sold in ``year`` next to current stock per product (full outer join)."""
    sold = fact.filter(F.year("transaction_date") == year).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    stock = silver_inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("stock_on_hand"),
        F.count(F.lit(1)).alias("record_count"),
    )
    joined = sold.join(stock, "product_id", "full")
    return joined.select(
        "product_id", "units_sold", "stock_on_hand",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
    )


def stock_cover_days(fact: DataFrame, silver_inventory: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock on hand per store and product at the recent sales rate.

    The rate is the units sold in the ``window_days`` days ending at the last
    sale date, divided by ``window_days``. Cover is stock over rate; it is
    NULL when the product sold nothing (or net negative) there in the window.
    """
    last_day = fact.agg(F.max("transaction_date").alias("d")).first()["d"]
    stock = silver_inventory.groupBy("store_id", "product_id").agg(
        F.sum("stock_quantity").alias("stock_on_hand"), F.count(F.lit(1)).alias("record_count")
    )
    if last_day is None:
        recent = fact.filter(F.lit(False)).groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
    else:
        first_day = last_day - dt.timedelta(days=window_days - 1)
        recent = (
            fact.filter(F.col("transaction_date").between(F.lit(first_day), F.lit(last_day)))
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
        )
    joined = stock.join(recent, ["store_id", "product_id"], "left")
    rate = F.coalesce(F.col("units_sold"), F.lit(0)).cast("double") / float(window_days)
    return joined.select(
        "store_id", "product_id", "stock_on_hand", "record_count",
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold_recent"),
        rate.alias("daily_rate"),
        F.when(rate > 0, F.col("stock_on_hand") / rate).alias("cover_days"),
    )


def opportunity_amount_vs_sales(silver_opportunity: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Each opportunity's deal amount next to the revenue sold under its name.

    Sales are summed per name before the join, so a name with many sales joins as one row.
    """
    sold = silver_transactions.groupBy(normalize_key("opportunity_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("net_sales_amount").alias("total_revenue")
    )
    deals = silver_opportunity.select("id", "name", "account_id", "stage_name", "amount", normalize_key("name").alias("name_key"))
    return deals.join(sold, "name_key", "left").select(
        "id", "name", "account_id", "stage_name", "amount", F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        "total_revenue", (F.col("total_revenue") - F.col("amount")).alias("revenue_gap"),
    )
