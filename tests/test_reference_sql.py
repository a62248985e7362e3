"""Each job with reference SQL returns the same rows as DuckDB over the raw feeds."""

from __future__ import annotations

import pytest

from retailflow.jobs import checks, customers, reports, streams, tables
from retailflow.plans.sql import ORACLE_SQL

from compare import assert_same_rows

JOB_MODULES = (reports, tables, checks, streams, customers)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


# Jobs whose input is first prepared outside the library are checked elsewhere.
LIBRARY_JOBS = sorted(n for n in ORACLE_SQL if job(n) is not None)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["revenue_by_category", "kpi_summary", "product_history", "top_customers",
                                  "transaction_quality_report", "duplicate_transaction_ids", "customer_retention",
                                  "product_display_names"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(job(name)(spark, odd), odd, ORACLE_SQL[name])
