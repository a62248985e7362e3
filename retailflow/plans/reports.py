"""Report datasets of the sales dashboard, expressed as metric requests.

Every breakdown asks the metric model for revenue and transaction count at
one dimension; the model joins only the dimension table that holds it. Top-k
reports sort and limit in one step (Spark plans ``TakeOrderedAndProject``:
each partition keeps its own top k, so only k rows per partition move).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import normalize_key
from retailflow.plans.metrics import NOT_NULL, MetricModel

KPI_MEASURES = (
    "total_revenue", "transaction_count", "total_quantity_sold", "total_discount",
    "average_transaction_value", "unique_customers", "unique_products",
)
BREAKDOWN_MEASURES = ("transaction_count", "total_revenue")


def kpi_summary(model: MetricModel) -> DataFrame:
    """Headline row over all sales."""
    return model.query(KPI_MEASURES)


def revenue_by(model: MetricModel, dimension: str, order: Sequence[Column] | None = None) -> DataFrame:
    """Revenue and transaction count per value of one dimension (NULL group kept)."""
    result = model.query(BREAKDOWN_MEASURES, by=[dimension]).select(dimension, *BREAKDOWN_MEASURES)
    return result.orderBy(*order) if order else result


def revenue_by_month(model: MetricModel) -> DataFrame:
    """By month name, in calendar order (month names carry no year)."""
    result = model.query(BREAKDOWN_MEASURES, by=["month_name", "month"])
    return result.orderBy(F.col("month").asc_nulls_last()).select("month_name", *BREAKDOWN_MEASURES)


def ranked_top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(model: MetricModel, k: int = 10) -> DataFrame:
    """Products with the highest revenue; ties by id, then name (NULL last)."""
    grouped = model.query(
        ("total_revenue", "transaction_count", "total_quantity_sold"), by=["product_id", "product_name"]
    )
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]
    return ranked_top(grouped, order, k).select(
        "rank", "product_id", "product_name", "total_revenue", "transaction_count", "total_quantity_sold"
    )


def top_customers(model: MetricModel, k: int = 10) -> DataFrame:
    """Resolved customers with the highest revenue; ties by customer id."""
    grouped = model.query(
        ("total_revenue", "transaction_count"), by=["customer_id", "customer_name"],
        filters={"customer_id": NOT_NULL},
    )
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
    ]
    return ranked_top(grouped, order, k).select(
        "rank", "customer_id", "customer_name", "total_revenue", "transaction_count"
    )


def revenue_by_store(model: MetricModel) -> DataFrame:
    """Busiest stores first."""
    result = model.query(("transaction_count", "total_revenue", "total_quantity_sold"), by=["store_id"])
    return result.select(
        "store_id", "transaction_count", "total_revenue",
        F.col("total_quantity_sold").alias("total_quantity"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last())


def revenue_cumulative_daily(fact: DataFrame, year: int = 2026) -> DataFrame:
    """Daily revenue of one year with its running total.

    The running total is a window over the (at most 366) daily rows left
    after aggregation, so it needs no partitioning of the sales.
    """
    daily = (
        fact.filter(F.year("transaction_date") == year)
        .groupBy("transaction_date")
        .agg(F.sum("net_sales_amount").alias("daily_revenue"))
    )
    running = Window.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "transaction_date", "daily_revenue",
        F.sum("daily_revenue").over(running).alias("cumulative_revenue"),
    ).orderBy("transaction_date")


def returns_by_category(model: MetricModel) -> DataFrame:
    """Negative-quantity sales totalled by product category."""
    rows = model.rows(["category"]).filter(F.col("quantity") < 0)
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum(-F.col("quantity")).alias("returned_units"),
        F.sum(-F.col("net_sales_amount")).alias("returned_value"),
    )


def approx_distinct_by(
    model: MetricModel, dimension: str, column: str, alias: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` per dimension value.

    With ``rsd`` 1% the estimate stays well inside 5% of the exact count,
    using a fixed-size sketch per group instead of a set of all values.
    """
    rows = model.rows([dimension])
    return rows.groupBy(dimension).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(alias),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def product_segment_counts(dim_product: DataFrame) -> DataFrame:
    return dim_product.groupBy("product_segment").agg(F.count(F.lit(1)).alias("product_count"))


def revenue_steps(transactions: DataFrame, opportunities: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows and revenue from all typed sales to those that fall in the calendar, one row per step.

    ``transactions`` are the sales before drops. A name that n opportunities share repeats its sales n times in
    the fact; here sales are summed per name first and then multiplied, so the repeated rows are never built.
    """
    key = normalize_key("opportunity_name")
    grouped = transactions.groupBy(
        key.alias("name"),
        F.expr("transaction_id IS NULL OR product_id IS NULL").alias("dropped"),
        F.coalesce(F.col("transaction_date").between(F.lit(start), F.lit(end)), F.lit(False)).alias("dated"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("net_sales_amount").alias("revenue"), F.count_if(F.col("net_sales_amount").isNull()).alias("missing"))
    shared = opportunities.groupBy(normalize_key("name").alias("name")).agg(F.count(F.lit(1)).alias("copies"))
    sums = grouped.join(shared, "name", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    kept, dated = ~F.col("dropped"), F.col("dated")
    steps = (
        ("bronze", F.lit(1)), ("dropped", F.when(~kept, 1)), ("silver", F.when(kept, 1)),
        ("repeated", F.when(kept, F.col("copies") - 1)), ("fact", F.when(kept, F.col("copies"))),
        ("outside_calendar", F.when(kept & ~dated, F.col("copies"))), ("dated", F.when(kept & dated, F.col("copies"))),
    )
    total = lambda value, times, kind: F.coalesce(F.sum(F.col(value) * times.cast("decimal(10)")), F.lit(0)).cast(kind)
    totals = sums.agg(*[
        F.struct(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), total("n", times, "bigint").alias("row_count"),
            total("revenue", times, "decimal(22,2)").alias("revenue"), total("missing", times, "bigint").alias("no_revenue_count"),
        ).alias(name)
        for i, (name, times) in enumerate(steps, 1)
    ])
    return totals.select(F.inline(F.array(*[name for name, _ in steps])))
