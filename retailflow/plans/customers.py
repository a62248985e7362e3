"""Who the customers are and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import normalize_key
from retailflow.operators.groups import linked_groups


def customer_master_map(customers: DataFrame) -> DataFrame:
    """Map customers that are the same company to the one of smallest id.

    Customers are the same if they share a name or a website (trimmed, in upper case), also through
    others. Each customer is linked to the smallest id with its name or website only, so a common
    value makes no more links than it has customers.
    """
    keys = F.array(*[F.struct(F.lit(column).alias("kind"), normalize_key(column).alias("value")) for column in ("customer_name", "website")])
    keyed = customers.select("customer_id", F.explode(keys).alias("key")).where("key.value <> ''")
    first = keyed.groupBy("key").agg(F.min("customer_id").alias("b"))
    groups = linked_groups(keyed.join(first, "key").select(F.col("customer_id").alias("a"), "b"))
    mapped = customers.select("customer_id", "customer_name").join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    mapped = mapped.withColumn("master_customer_id", F.coalesce("group_id", "customer_id"))
    sizes = mapped.groupBy("master_customer_id").agg(F.count("*").alias("account_count"))
    return mapped.join(sizes, "master_customer_id").select("customer_id", "customer_name", "master_customer_id", "account_count")


def customer_resolution(sales: DataFrame, opportunities: DataFrame, changes: DataFrame) -> DataFrame:
    """One customer for each opportunity name in ``sales``, with the sales under that name.

    A name belongs to the account of the opportunity that has it now, or else of one that had it
    before. If that gives several accounts, the name stays without a customer.
    """
    current = opportunities.select(normalize_key("name").alias("name_key"), "account_id").where("name_key is not null")
    names = changes.select(F.col("Id").alias("id"), normalize_key("Name").alias("name_key")).where("name_key is not null").distinct()
    former = names.join(opportunities.select("id", "account_id"), "id").join(current.select("name_key").distinct(), "name_key", "left_anti")
    offers = current.withColumn("kind", F.lit("current")).unionByName(former.select("name_key", "account_id", F.lit("former").alias("kind")))
    found = offers.where("account_id is not null").groupBy("name_key").agg(F.min("account_id").alias("low"), F.max("account_id").alias("high"), F.first("kind").alias("kind"))
    sold = (
        sales.select(normalize_key("opportunity_name").alias("name_key"), "net_sales_amount").where("name_key is not null").groupBy("name_key")
        .agg(F.count("*").alias("transaction_count"), F.sum("net_sales_amount").cast("decimal(22,2)").alias("total_revenue"))
    )
    one = F.col("low") == F.col("high")
    resolution = F.when(F.col("low").isNull(), "unknown").when(one, F.col("kind")).otherwise("ambiguous")
    return sold.join(found, "name_key", "left").select("name_key", F.when(one, F.col("low")).alias("customer_id"), resolution.alias("resolution"), "transaction_count", "total_revenue")


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy again in each later month.

    Purchases are summed by customer and month first; all later steps work on these sums.
    """
    month = (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("month")
    bought = (
        fact.where("quantity > 0 and customer_id is not null and transaction_date is not null")
        .groupBy("customer_id", month).agg(F.sum("net_sales_amount").alias("revenue"))
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohorts = bought.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    label = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return cohorts.select(label.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active_customers", "total_revenue")
