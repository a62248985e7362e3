"""Data checks: ingest audits, duplicates, code profiles and star integrity.

All checks are aggregations that reduce the data map-side before any
shuffle; none lists pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import normalize_key, parse_timestamp
from retailflow.operators.history import END_AT, START_AT, interval_checks, latest_per_key
from retailflow.operators.quality import Rule
from retailflow.operators.sequence import needs_split, with_neighbor
from retailflow.plans.silver import OPPORTUNITY_STAGES, PAYMENT_MODES
from retailflow.sources.feeds import POS_BUSINESS_COLUMNS, deal_evenly

# Header of a point-of-sale CSV file, in the declared column order.
EXPECTED_POS_HEADER = POS_BUSINESS_COLUMNS


def bronze_ingest_audit(bronze: DataFrame) -> DataFrame:
    """Rows, rescued rows and ingestion time range per landed source file."""
    return bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("_rescued_data").alias("rescued_count"),
        F.min("_ingestion_timestamp").alias("first_ingested_at"),
        F.max("_ingestion_timestamp").alias("last_ingested_at"),
    )


def timestamp_parse_failures(bronze: DataFrame) -> DataFrame:
    """Raw timestamp texts of kept sales that do not parse, with their row counts."""
    kept = bronze.filter(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
    failed = kept.filter(
        F.col("transaction_timestamp").isNotNull() & parse_timestamp("transaction_timestamp").isNull()
    )
    return failed.groupBy(F.col("transaction_timestamp").alias("raw_timestamp")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def landing_header_check(landing: DataFrame, expected: Sequence[str] = EXPECTED_POS_HEADER) -> DataFrame:
    """Files whose header names differ from ``expected``: reordered, extra or missing columns."""
    headers = landing.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line").alias("header"),
        F.transform(F.split(F.col("line"), ","), lambda n: F.trim(n)).alias("__names"),
    )
    data_lines = (
        landing.filter((F.col("line_no") > 1) & (F.length(F.trim(F.col("line"))) > 0))
        .groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"))
    )
    exp = F.array(*[F.lit(n) for n in expected])
    missing = F.size(F.array_except(exp, F.col("__names"))) > 0
    same_set = F.size(F.array_except(F.col("__names"), exp)) == 0
    status = (
        F.when(F.col("__names") == exp, F.lit(None))
        .when(missing, F.lit("missing_columns"))
        .when(same_set, F.lit("reordered"))
        .otherwise(F.lit("extra_columns"))
    )
    checked = headers.join(data_lines, "file_path", "left").select(
        "file_path", "header", status.alias("status"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )
    return checked.filter(F.col("status").isNotNull())


def duplicate_transaction_ids(bronze: DataFrame) -> DataFrame:
    """Ids on several bronze rows: rows, distinct business versions and files."""
    version = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in POS_BUSINESS_COLUMNS])
    file = F.when(F.col("_source_file").isNotNull(), F.xxhash64("_source_file"))
    # Rows are reduced to their id and two hashes before they are shuffled.
    rows = bronze.filter("transaction_id IS NOT NULL").select("transaction_id", version.alias("version"), file.alias("file"))
    repeated = rows.groupBy("transaction_id").count().filter("count > 1")
    return (
        rows.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("version").alias("version_count"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def deduplicated_transactions(bronze: DataFrame) -> DataFrame:
    """One bronze row per id, the latest ingested winning; empty-string ids all stay."""
    cols = [*POS_BUSINESS_COLUMNS, "_ingestion_timestamp", "_source_file"]
    rows = bronze.select(*cols)
    keyed = rows.filter(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    # Few ids repeat, so sales are dealt by id before they are sorted and combined, not after.
    latest = latest_per_key(deal_evenly(keyed, ["transaction_id"], bronze.count()), ["transaction_id"], ["_ingestion_timestamp"])
    blank = rows.filter(F.col("transaction_id") == "")
    return latest.unionByName(blank).select(*cols)


def orphan_fact_report(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows that miss their dimensions, counted per reason."""
    c = customers.select("customer_id").distinct().withColumn("__has_customer", F.lit(True))
    p = products.select("product_id").distinct().withColumn("__has_product", F.lit(True))
    d = calendar.select("date_key").distinct().withColumn("__has_date", F.lit(True))
    flagged = (
        fact.select("customer_id", "product_id", "date_key")
        .join(c, "customer_id", "left").join(p, "product_id", "left").join(d, "date_key", "left")
    )
    checks = [
        ("no_customer", F.col("customer_id").isNull()),
        ("customer_not_in_dimension", F.col("customer_id").isNotNull() & F.col("__has_customer").isNull()),
        ("product_not_in_dimension", F.col("__has_product").isNull()),
        ("no_date", F.col("date_key").isNull()),
        ("date_outside_calendar", F.col("date_key").isNotNull() & F.col("__has_date").isNull()),
    ]
    counts = flagged.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("row_count")) for name, _ in checks
    ])))


def opportunity_name_collisions(silver_opportunity: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Normalised names held by several opportunities, with the sales they multiply."""
    named = silver_opportunity.filter(F.col("name").isNotNull()).select(
        normalize_key("name").alias("normalized_name"), "account_id"
    )
    shared = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("opportunity_count"),
        F.count_distinct("account_id").alias("account_count"),
    ).filter(F.col("opportunity_count") >= 2)
    sales = (
        silver_transactions.select(normalize_key("opportunity_name").alias("normalized_name"))
        .filter(F.col("normalized_name").isNotNull())
        .groupBy("normalized_name").agg(F.count(F.lit(1)).alias("affected_sales"))
    )
    return shared.join(sales, "normalized_name", "left").select(
        "normalized_name", "opportunity_count", "account_count",
        F.coalesce(F.col("affected_sales"), F.lit(0)).cast("bigint").alias("affected_sales"),
    )


def invalid_code_values(bronze: DataFrame, silver_opportunity: DataFrame) -> DataFrame:
    """Disallowed payment modes and stages (NULL included) with their row counts."""
    def profile(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
        bad = df.filter(~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))
        return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(column).alias("column_name"), "value", "row_count"
        )
    return profile(bronze, "payment_mode", PAYMENT_MODES).unionByName(
        profile(silver_opportunity, "stage_name", OPPORTUNITY_STAGES)
    )


def history_integrity_check(product_history: DataFrame, account_history: DataFrame) -> DataFrame:
    """Overlap, multiple-open and empty-interval counts of both type-2 histories."""
    product = interval_checks(product_history, ["product_id"], START_AT, END_AT).select(
        F.lit("product_history").alias("table_name"), "check_name", "violation_count"
    )
    account = interval_checks(account_history, ["Id"], START_AT, END_AT).select(
        F.lit("account_history").alias("table_name"), "check_name", "violation_count"
    )
    return product.unionByName(account)


def rule_failures_by_day(typed: DataFrame, rules: Sequence[Rule], day: str = "_ingestion_timestamp") -> DataFrame:
    """Rows and rule failures per ingestion day, one row per (day, rule).

    A trend of each rule's failures shows when a source started sending bad
    values; it is one aggregation, partial per day before the shuffle.
    """
    daily = typed.groupBy(F.to_date(day).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(r.failed()).alias(f"__f{i}") for i, r in enumerate(rules)],
    )
    return daily.select("ingest_date", F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 F.col("__rows").alias("row_count"), F.col(f"__f{i}").alias("failed_count"))
        for i, r in enumerate(rules)
    ])))


def product_price_changes(product_history: DataFrame) -> DataFrame:
    """List price of each catalog version next to the previous version's price.

    Versions of one raw product id are taken in start order; the first has no
    previous price. Prices are rounded to decimal(10,2) as in the silver table.
    """
    versions = product_history.select(
        "product_id", F.col(START_AT).alias("start_at"), F.col(END_AT).alias("end_at"),
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
    )
    split = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions")) if needs_split(versions, ["product_id"]) else None
    paired = with_neighbor(versions, ["product_id"], ["start_at"], ["unit_price"], "previous", "previous_", split)
    return paired.select(
        "product_id", "start_at", "end_at", "unit_price",
        F.col("previous_unit_price"),
        (F.col("unit_price") - F.col("previous_unit_price")).alias("price_change"),
    )
