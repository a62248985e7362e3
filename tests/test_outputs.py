"""Jobs without a complete reference statement, checked other ways."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.jobs import refresh, reports, tables
from retailflow.jobs.layers import Layers
from retailflow.plans.metrics import DIMENSIONS, MEASURES
from retailflow.plans.sql import RUN_TIME_TABLE_SQL

from compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(RUN_TIME_TABLE_SQL))
def test_tables_match_sql_apart_from_run_time(spark, sf001, name):
    sql, run_time_column = RUN_TIME_TABLE_SQL[name]
    df = getattr(tables, name)(spark, sf001)
    assert run_time_column in df.columns
    assert_same_rows(df.drop(run_time_column), sf001, sql)


def test_preview_rows_come_from_detail(spark, sf001):
    preview = [tuple(r) for r in tables.sales_detail_preview(spark, sf001).collect()]
    detail = Counter(tuple(r) for r in tables.sales_star_detail(spark, sf001).collect())
    assert len(preview) == 20
    assert not Counter(preview) - detail


@pytest.mark.parametrize("job,dim,col", [
    (reports.approx_unique_customers_by_month, "month_name", "customer_id"),
    (reports.approx_unique_products_by_category, "category", "product_id"),
])
def test_approximate_counts_within_five_percent(spark, sf001, job, dim, col):
    approx = {r[0]: (r[1], r[2]) for r in job(spark, sf001).collect()}
    rows = Layers(spark, sf001).model.rows([dim])
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy(dim).agg(F.countDistinct(col), F.count("*")).collect()}
    assert approx.keys() == exact.keys()
    for key, (estimate, count) in approx.items():
        true, true_count = exact[key]
        assert count == true_count
        assert (estimate == 0) if true == 0 else abs(estimate - true) <= 0.05 * true


def test_field_catalog_lists_every_field(spark, sf001):
    rows = reports.metric_field_catalog(spark, sf001).collect()
    assert sorted(r.field_key for r in rows if r.field_kind == "measure") == sorted(m.key for m in MEASURES)
    dims = {r.display_name: r for r in rows if r.field_kind == "dimension"}
    assert set(dims) == {d.label or d.display for d in DIMENSIONS}
    assert {"Month", "Brand"} <= set(dims)
    assert all(r.distinct_values is not None and r.distinct_values > 0 for r in dims.values())


def test_dashboard_datasets_equal_individual_reports(spark, sf001):
    summary = {r.dataset: r for r in refresh.dashboard_refresh(spark, sf001).collect()}
    assert set(summary) == set(refresh.DASHBOARD_DATASETS)
    for name in ("kpi_summary", "revenue_by_category", "top_customers", "revenue_daily"):
        assert summary[name].row_count == getattr(reports, name)(spark, sf001).count()
    written = spark.read.parquet(summary["revenue_by_category"].location)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, reports.revenue_by_category(spark, sf001).collect()))


def test_metric_request_filters_and_groups(spark, sf001):
    model = Layers(spark, sf001).model
    got = reports.metric_request(spark, sf001)
    rows = model.rows(["product_segment", "customer_type", "year", "payment_mode"]).filter(
        (F.col("year") == 2026) & F.col("payment_mode").isin("Card", "UPI"))
    assert got.agg(F.sum("transaction_count")).first()[0] == rows.count()
