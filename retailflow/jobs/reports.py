"""Dashboard and analysis report jobs over the sales star.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame: the
whole chain from raw feeds to the report is one plan, so Catalyst prunes the
feed columns a report does not use and pushes its filters to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.jobs.layers import Layers
from retailflow.plans import analysis, reports
from retailflow.plans.metrics import DIMENSIONS, MEASURES, NOT_NULL, field_metadata, shown_name


def _model(spark: SparkSession, source_dir: str):
    return Layers(spark, source_dir).model


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline row: revenue, transactions, units, discount, average value, unique customers and products."""
    return reports.kpi_summary(_model(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per calendar month name, in month order."""
    return reports.revenue_by_month(_model(spark, source_dir))


def revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per calendar quarter."""
    return reports.revenue_by(_model(spark, source_dir), "quarter", [F.col("quarter").asc_nulls_last()])


def revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per calendar day."""
    return reports.revenue_by(
        _model(spark, source_dir), "transaction_date", [F.col("transaction_date").asc_nulls_last()]
    )


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per product category."""
    return reports.revenue_by(_model(spark, source_dir), "category")


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per product price segment."""
    return reports.revenue_by(_model(spark, source_dir), "product_segment")


def revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per customer type."""
    return reports.revenue_by(_model(spark, source_dir), "customer_type")


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per customer billing city."""
    return reports.revenue_by(_model(spark, source_dir), "city")


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per customer billing state."""
    return reports.revenue_by(_model(spark, source_dir), "state")


def revenue_by_payment_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per payment mode as recorded."""
    return reports.revenue_by(_model(spark, source_dir), "payment_mode")


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per sales channel as recorded."""
    return reports.revenue_by(_model(spark, source_dir), "sales_channel")


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions on weekend days versus weekdays."""
    return reports.revenue_by(_model(spark, source_dir), "is_weekend")


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, ranked."""
    return reports.top_products(_model(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten resolved customers with the highest revenue, ranked."""
    return reports.top_customers(_model(spark, source_dir))


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, transactions and units per store, busiest first."""
    return reports.revenue_by_store(_model(spark, source_dir))


def metric_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight measures at each of the seventeen dimensions, in one pass."""
    return _model(spark, source_dir).metric_by_dimension()


def revenue_by_month_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, transactions and unique customers per month and category."""
    return _model(spark, source_dir).query(
        ("transaction_count", "total_revenue", "unique_customers"), by=["month_name", "category"]
    )


def metric_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """An example request: revenue, average value and customers of card and UPI
    sales in 2026, by product segment and customer type."""
    return _model(spark, source_dir).query(
        ("total_revenue", "average_transaction_value", "unique_customers", "transaction_count"),
        by=["product_segment", "customer_type"],
        filters={"year": 2026, "payment_mode": ["Card", "UPI"]},
    )


def product_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of current products per price segment."""
    return reports.product_segment_counts(Layers(spark, source_dir).dim_product)


def revenue_cumulative_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of the year with its running total."""
    return reports.revenue_cumulative_daily(Layers(spark, source_dir).fact_sales)


def returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative-quantity sales (returns) totalled per product category."""
    return reports.returns_by_category(_model(spark, source_dir))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++), exact row counts."""
    return reports.approx_distinct_by(
        _model(spark, source_dir), "month_name", "customer_id", "approx_unique_customers"
    )


def approx_unique_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products sold per category (HyperLogLog++), exact row counts."""
    return reports.approx_distinct_by(
        _model(spark, source_dir), "category", "product_id", "approx_unique_products"
    )


def row_counts_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the bronze transactions and of the sales fact."""
    lay = Layers(spark, source_dir)
    bronze = lay.bronze_transactions.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze_transaction").alias("table_name"), "row_count"
    )
    fact = lay.fact_sales.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("fact_sales").alias("table_name"), "row_count"
    )
    return bronze.unionByName(fact)


# Requests with conditions across tables: name, condition, grouping.
FILTERED_REQUESTS = (
    ("second_quarter", "transaction_date BETWEEN DATE'2026-04-01' AND DATE'2026-06-30'", "category"),
    ("large_not_store", "net_sales_amount > 100000 AND sales_channel <> 'Store'", "payment_mode"),
    ("unknown_category", "category IS NULL", "sales_channel"),
    ("weekend_or_undated", "is_weekend OR transaction_date IS NULL", "product_segment"),
)


def filtered_metric_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, average value and customers for four conditions, each over the tables that it names."""
    model, answers = _model(spark, source_dir), None
    measures = ("transaction_count", "total_revenue", "average_transaction_value", "unique_customers")
    for name, condition, by in FILTERED_REQUESTS:
        found = model.query(measures, by=[by], where=condition)
        found = found.select(F.lit(name).alias("request"), F.col(by).cast("string").alias("group_value"), *measures)
        answers = found if answers is None else answers.unionByName(found)
    return answers


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the revenue of the raw sales becomes the revenue of the dashboard, step by step."""
    lay = Layers(spark, source_dir)
    return reports.revenue_steps(lay.transaction_rows, lay.opportunity_names, lay.calendar_start, lay.calendar_end)


def opportunity_amount_vs_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal amount of each CRM opportunity against the revenue sold under its name."""
    lay = Layers(spark, source_dir)
    return analysis.opportunity_amount_vs_sales(lay.silver_opportunity, lay.silver_transactions)


FIELD_CATALOG_SCHEMA = T.StructType([
    T.StructField("field_kind", T.StringType()),
    T.StructField("field_key", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
    T.StructField("display_format", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("description", T.StringType()),
])


def metric_field_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure and dimension with display name, synonyms and format.

    The descriptors come from the model's definitions; each dimension is
    joined with its distinct-value and NULL counts measured on the star
    (from the one-pass all-dimension evaluation), so a question-answering
    front end knows how selective each field is.
    """
    rows = [
        ("measure", m.key, m.display, list(m.synonyms), m.fmt, "fact", m.description) for m in MEASURES
    ] + [
        ("dimension", d.key, shown_name(d), list(d.synonyms), d.fmt or "text", d.source, f"{d.source}.{d.column}")
        for d in DIMENSIONS
    ]
    fields = spark.createDataFrame(rows, FIELD_CATALOG_SCHEMA)
    profile = (
        _model(spark, source_dir)
        .metric_by_dimension(measures=("transaction_count",))
        .groupBy("dimension")
        .agg(
            F.count(F.col("dimension_value")).alias("distinct_values"),
            F.sum(F.when(F.col("dimension_value").isNull(), F.col("transaction_count")).otherwise(0))
            .alias("null_rows"),
        )
    )
    keys = F.create_map(*[F.lit(x) for d in DIMENSIONS for x in (d.display, d.key)])
    profile = profile.withColumn("dimension", keys[F.col("dimension")])
    return fields.join(profile, fields[FIELD_CATALOG_SCHEMA.fieldNames()[1]] == profile.dimension, "left").drop("dimension")


