"""The one-pass all-dimension evaluation equals one request per dimension."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retailflow.jobs.layers import Layers
from retailflow.plans.metrics import DIMENSIONS, MEASURES, MetricModel

from compare import normalized


def brute_force(model):
    parts = []
    keys = [m.key for m in MEASURES]
    for d in DIMENSIONS:
        part = model.query(keys, by=[d.key]).select(
            F.lit(d.display).alias("dimension"), F.col(d.key).cast("string").alias("dimension_value"), *keys
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_metric_by_dimension_equals_single_requests(spark, odd):
    model = Layers(spark, odd).model
    fast = model.metric_by_dimension()
    slow = brute_force(model)
    assert fast.columns == slow.columns
    assert normalized([tuple(r) for r in fast.collect()]) == normalized([tuple(r) for r in slow.collect()])


def test_additive_measures_sum_to_kpi_for_fact_dimensions(spark, sf001):
    model = Layers(spark, sf001).model
    total = model.query(["transaction_count", "total_quantity_sold"]).first()
    by_mode = model.query(["transaction_count", "total_quantity_sold"], by=["payment_mode"]).agg(
        F.sum("transaction_count"), F.sum("total_quantity_sold")
    ).first()
    assert tuple(by_mode) == tuple(total)


def test_conditions_join_only_the_tables_they_name(spark, odd):
    model = Layers(spark, odd).model
    assert sorted(model.fields_of("(is_weekend OR category = 'state') AND selling_price > 5")) == ["category", "is_weekend", "selling_price"]
    assert model.fields_of((F.col("quantity") > 1) | F.col("city").isNull()) == ["quantity", "city"]
    with pytest.raises(AnalysisException):
        model.fields_of("no_such_field = 1")
    counted = model.query(["transaction_count"], where="quantity > 1 AND payment_mode = 'UPI'").first()[0]
    assert counted == model.fact.where("quantity > 1 AND payment_mode = 'UPI'").count()


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_dimension_tables_meet_rows_by_their_own_keys(spark, odd):
    """A key that is empty for most rows would bring these rows together in one task."""
    joins = re.findall(r"Join LeftOuter, \((\w+)#\d+ = (\w+)#", optimized(Layers(spark, odd).model.metric_by_dimension()))
    assert joins and {key for pair in joins for key in pair} <= {"__name_key", "date_key", "product_id", "customer_id"}


def test_sums_alone_need_no_pairs_of_customers_and_products(spark, odd, monkeypatch):
    monkeypatch.setattr(MetricModel, "_distinct_members", lambda *_: pytest.fail("no distinct count was asked for"))
    found = Layers(spark, odd).model.metric_by_dimension(measures=("transaction_count",))
    assert found.columns == ["dimension", "dimension_value", "transaction_count"]
