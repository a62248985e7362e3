"""Plan shapes and properties of the jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.jobs import checks, reports, tables
from retailflow.jobs.layers import Layers
from retailflow.operators.history import latest_per_key
from retailflow.plans import checks as check_plans, silver
from retailflow.plans.metrics import DIMENSIONS, PRODUCT
from retailflow.sources.feeds import deal_evenly

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

LAZY_JOBS = [
    reports.kpi_summary, reports.revenue_by_category, reports.revenue_by_city, reports.top_products,
    reports.top_customers, reports.metric_by_dimension, reports.revenue_by_month_and_category,
    reports.revenue_cumulative_daily, reports.returns_by_category, reports.approx_unique_customers_by_month,
    tables.sales_star_detail, tables.transaction_quality_report, checks.orphan_fact_report,
    checks.sales_with_list_price_at_sale, checks.opportunity_name_collisions, checks.history_integrity_check,
    checks.duplicate_transaction_ids, checks.deduplicated_transactions, checks.sales_vs_stock_by_product,
    checks.store_stock_cover_days, checks.customer_revenue_by_parent_industry, checks.rule_failures_by_ingest_day,
    checks.product_price_changes,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [f for f in FORBIDDEN if f in text]


def test_fact_only_report_joins_no_dimension(spark, sf001):
    text = plan_text(reports.revenue_by_payment_mode(spark, sf001))
    for table in ("product_changes", "account_changes"):
        assert table not in text
    assert "pos_transactions" in text and "opportunity_changes" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = reports.revenue_by_payment_mode(spark, sf001)
    scans = [n for n in df._jdf.queryExecution().executedPlan().toString().split("\n") if "pos_transactions" in n]
    assert scans and all("transaction_timestamp" not in s and "store_id" not in s for s in scans)


def test_type1_state_equals_open_type2_versions(spark, odd):
    changes = Layers(spark, odd).product_changes.filter(F.col("product_id").isNotNull() & F.col("updated_at").isNotNull())
    tracked = list(silver.PRODUCT_TRACKED)
    latest = latest_per_key(changes, ["product_id"], ["_commit_lsn"])
    live = {r.product_id: tuple(r[c] for c in tracked)
            for r in latest.filter(F.col("_change_type") != "DELETE").collect()}
    history = silver.product_history(changes)
    open_rows = {r.product_id: tuple(r[c] for c in tracked) for r in history.filter(F.col("__END_AT").isNull()).collect()}
    # A version opened and closed at the same instant is not kept, so compare keys both sides have.
    assert set(open_rows) <= set(live)
    assert all(live[k] == v for k, v in open_rows.items())


def test_kept_plus_dropped_equals_input(spark, odd):
    lay = Layers(spark, odd)
    total = lay.bronze_transactions.count()
    kept = lay.silver_transactions.count()
    dropped = lay.bronze_transactions.filter(F.col("transaction_id").isNull() | F.col("product_id").isNull()).count()
    assert kept + dropped == total


def test_additive_measures_sum_to_total_per_dimension(spark, odd):
    model = Layers(spark, odd).model
    total = model.query(["transaction_count", "total_quantity_sold"]).first()
    by_dim = model.metric_by_dimension(measures=("transaction_count", "total_quantity_sold")).groupBy("dimension").agg(
        F.sum("transaction_count").alias("n"), F.sum("total_quantity_sold").alias("q"))
    sums = {r.dimension: (r.n, r.q) for r in by_dim.collect()}
    for d in DIMENSIONS:
        if d.source != PRODUCT:
            assert sums[d.display] == (total.transaction_count, total.total_quantity_sold), d.display
        else:
            assert sums[d.display][0] >= total.transaction_count


def test_repeated_ids_are_found_on_narrow_rows(spark, sf001):
    plan = check_plans.duplicate_transaction_ids(Layers(spark, sf001).bronze_transactions)._jdf.queryExecution().optimizedPlan().toString()
    above, join, _ = plan.partition("Join LeftSemi")
    assert join and "selling_price" not in above and "_source_file" not in above


def test_sales_are_dealt_to_tasks_of_even_size_before_they_are_combined(spark, sf001):
    _, exchange, below = plan_text(check_plans.deduplicated_transactions(Layers(spark, sf001).bronze_transactions)).partition("Exchange hashpartitioning(transaction_id")
    assert exchange and "Aggregate" not in below
    numbers = spark.range(100)
    assert deal_evenly(numbers, ["id"], 100, most=1).rdd.getNumPartitions() == 100
    assert deal_evenly(numbers, ["id"], 0).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
