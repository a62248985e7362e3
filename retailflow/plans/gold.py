"""Gold layer: the sales star schema.

``fact_sales`` resolves each sale's customer through its CRM opportunity name
(trimmed and upper-cased on both sides). It is a left equi-join on that
normalised name; the opportunity side carries only two columns. Hot names
(walk-in sales, a bulk-order account) make the sales side skewed: adaptive
execution either broadcasts the opportunity side when its measured size is
small, or splits the skewed shuffle partitions of the sales side; when the
fact is written, names found hot by one aggregation are also salted
explicitly (``hot_names``). Sales without a name never match; a salted key
of their own spreads them instead of piling them up in the partition of the
NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import date_key, normalize_key, processing_timestamp

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "customer_type", "city", "state", "country",
    "billing_state_code", "billing_country_code", "industry", "annual_revenue",
    "number_of_employees", "description", "phone", "website", "created_date",
    "gold_processed_at",
)
PRODUCT_DIM_COLUMNS = (
    "product_id", "product_name", "category", "subcategory", "brand", "product_segment",
    "unit_price", "supplier_name", "launch_date", "updated_at", "gold_processed_at",
)
FACT_COLUMNS = (
    "transaction_id", "product_id", "store_id", "customer_id", "date_key",
    "opportunity_name", "quantity", "selling_price", "discount_amount", "gross_amount",
    "net_sales_amount", "transaction_timestamp", "transaction_date", "payment_mode",
    "sales_channel",
)
STAR_COLUMNS = (
    "transaction_id", "customer_name", "city", "state", "product_name", "category",
    "product_segment", "full_date", "month_name", "quarter", "year", "is_weekend",
    "quantity", "selling_price", "discount_amount", "gross_amount", "net_sales_amount",
    "payment_mode", "sales_channel",
)


def dim_customer(silver_account: DataFrame, run_time: str | None = None) -> DataFrame:
    """Current, non-deleted accounts (a NULL deleted flag excludes too)."""
    current = silver_account.filter(
        F.col("is_active") & (F.coalesce(F.col("is_deleted"), F.lit(True)) == F.lit(False))
    )
    return current.select(
        F.col("id").alias("customer_id"), "customer_name", "customer_type",
        F.col("billing_city").alias("city"),
        F.col("billing_state").alias("state"),
        F.col("billing_country").alias("country"),
        "billing_state_code", "billing_country_code", "industry", "annual_revenue",
        "number_of_employees", "description", "phone", "website", "created_date",
        processing_timestamp(run_time).alias("gold_processed_at"),
    )


def dim_product(silver_product_catalog: DataFrame, run_time: str | None = None) -> DataFrame:
    """Active product versions. Two raw keys normalising to one id both stay."""
    return silver_product_catalog.filter(F.col("is_active")).select(
        "product_id", "product_name", "category", "subcategory", "brand", "product_segment",
        "unit_price", "supplier_name", "launch_date", "updated_at",
        processing_timestamp(run_time).alias("gold_processed_at"),
    )


def opportunity_lookup(silver_opportunity: DataFrame) -> DataFrame:
    """Normalised opportunity name -> account id (deleted opportunities included).

    Only ``name`` and ``account_id`` are read, so any frame with those two
    columns (for example the latest name and account per opportunity id) works.
    """
    key = normalize_key("name")
    return silver_opportunity.filter(key.isNotNull()).select(
        F.concat(F.lit(_NAMED), key).alias("__name_key"), F.col("account_id").alias("customer_id")
    )


# Join-key prefixes: named sales and opportunities share the first, sales
# without a name get the second plus a salt, so they can never match and
# spread over many shuffle partitions instead of one.
_NAMED = "\u0001"
_UNNAMED = "\u0000"


def hot_names(sales: DataFrame, partitions: int) -> list[str]:
    """Normalised opportunity names holding more than four partitions' worth of named sales. At most ``partitions / 4`` names qualify.

    One aggregation answers the usual case (no hot name); the names themselves
    are listed only when the largest one qualifies.
    """
    key = normalize_key("opportunity_name")
    counts = sales.select(key.alias("k")).filter(F.col("k").isNotNull()).groupBy("k").count()
    row = counts.agg(F.sum("count").alias("total"), F.max("count").alias("top")).first()
    if not row or not row["total"] or row["top"] * partitions <= 4 * row["total"]:
        return []
    hot = counts.filter(F.col("count") * partitions > 4 * row["total"])
    return [r["k"] for r in hot.collect()]


def frequent_names(sales: DataFrame, most: int = 250_000) -> list[str]:
    """Normalised opportunity names with more than ``most`` sales, too many for one task to join; few names have so many."""
    counts = sales.select(normalize_key("opportunity_name").alias("k")).where("k IS NOT NULL").groupBy("k").count()
    return [r["k"] for r in counts.where(F.col("count") > most).collect()]


def resolve_customers(
    sales: DataFrame,
    lookup: DataFrame,
    null_spread: int = 256,
    hot: list[str] | None = None,
    hot_spread: int = 64,
) -> DataFrame:
    """Left join sales to the name lookup; one output row per matching opportunity.

    The salt of an unnamed sale is a hash of its id and product, so it is the
    same whenever the row is recomputed; only those two columns are read for
    it, so column pruning still reaches the scan. Sales of ``hot`` names are
    spread over ``hot_spread`` salts, a join column of its own, and the lookup rows
    of those names are repeated once per salt, so no single task joins a hot name.
    """
    key = normalize_key("opportunity_name")
    row_hash = F.xxhash64("transaction_id", "product_id")
    salt = F.pmod(row_hash, F.lit(null_spread)).cast("string")
    join_key = F.when(key.isNull(), F.concat(F.lit(_UNNAMED), salt)).otherwise(F.concat(F.lit(_NAMED), key))
    if hot:
        hot_keys = [_NAMED + h for h in hot]
        part = F.when(join_key.isin(hot_keys), F.pmod(row_hash, F.lit(hot_spread)).cast("int")).otherwise(0)
        copies = F.when(
            F.col("__name_key").isin(hot_keys), F.sequence(F.lit(0), F.lit(hot_spread - 1))
        ).otherwise(F.array(F.lit(0)))
        lookup = lookup.select("__name_key", "customer_id", F.explode(copies).alias("__part"))
        keyed = sales.withColumns({"__name_key": join_key, "__part": part})
        return keyed.join(lookup, ["__name_key", "__part"], "left").drop("__name_key", "__part")
    keyed = sales.withColumn("__name_key", join_key)
    return keyed.join(lookup, "__name_key", "left").drop("__name_key")


def fact_sales(
    silver_transactions: DataFrame, silver_opportunity: DataFrame, hot: list[str] | None = None
) -> DataFrame:
    """Sales fact: clean sales with customer and integer date key (``hot``: names to salt)."""
    resolved = resolve_customers(silver_transactions, opportunity_lookup(silver_opportunity), hot=hot)
    return resolved.select(
        "transaction_id", "product_id", "store_id", "customer_id",
        date_key("transaction_date").alias("date_key"),
        "opportunity_name", "quantity", "selling_price", "discount_amount", "gross_amount",
        "net_sales_amount", "transaction_timestamp", "transaction_date", "payment_mode",
        "sales_channel",
    )


def fact_inventory(silver_inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Current stock per inventory record with its value at list price; records of unknown products stay."""
    prices = products.select("product_id", "unit_price")
    value = (F.col("stock_quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(20,2)")
    return silver_inventory.join(prices, "product_id", "left").select(
        "inventory_id", "product_id", "store_id", date_key("last_stock_update").alias("date_key"), "warehouse_location",
        "stock_quantity", "reorder_level", "inventory_status", value.alias("stock_value"), "last_stock_update",
    )


def sales_star_detail(
    fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Every fact row with customer, product and calendar attributes (left joins)."""
    c = customers.select("customer_id", "customer_name", "city", "state")
    p = products.select("product_id", "product_name", "category", "product_segment")
    # The calendar has one row per day of its range, a size fixed by the range.
    d = F.broadcast(calendar.select("date_key", "full_date", "month_name", "quarter", "year", "is_weekend"))
    joined = (
        fact.join(c, "customer_id", "left")
        .join(p, "product_id", "left")
        .join(d, "date_key", "left")
    )
    return joined.select(*STAR_COLUMNS)
