"""Silver and gold builds on small rows built here (made-up values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.plans import gold, silver
from retailflow.plans.metrics import MetricModel
from retailflow.functions.calendar import dim_calendar
from retailflow.operators.quality import quality_report
from retailflow.sources.feeds import BRONZE_TRANSACTION_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def bronze(spark, rows):
    full = [r + (None, T0, "f.csv") for r in rows]
    return spark.createDataFrame(full, BRONZE_TRANSACTION_SCHEMA)


def opportunities(spark, rows):
    schema = ("Id string, AccountId string, Name string, StageName string, ForecastCategory string, "
              "Type string, LeadSource string, IsDeleted boolean, IsClosed boolean, IsWon boolean, "
              "Amount decimal(18,2), Probability double, CloseDate date, CreatedDate timestamp, "
              "LastModifiedDate timestamp")
    full = [(i, a, n, "Prospecting", None, None, None, d, False, False, None, None, None, T0, t)
            for i, a, n, d, t in rows]
    return spark.createDataFrame(full, schema)


def test_fact_name_join_fans_out_and_keeps_unmatched(spark):
    sales = bronze(spark, [
        ("T1", " deal a ", "P1", "S1", 1, 10.0, 0.0, "05-Jan-2026 01.02.03 PM", "UPI", "Store"),
        ("T2", "nobody", "P1", "S1", 1, 10.0, 0.0, "05-Jan-2026 01.02.03 PM", "UPI", "Store"),
        ("T3", None, "P1", "S1", 1, 10.0, 0.0, "05-Jan-2026 01.02.03 PM", "UPI", "Store"),
        ("", "Deal A", "P1", "S1", 1, 10.0, None, "n/a", "Cheque", None),
        (None, "Deal A", "P1", "S1", 1, 10.0, 0.0, "n/a", "UPI", None),
    ])
    opp = opportunities(spark, [
        ("O1", "A1", "Deal A", False, T0), ("O2", "A2", "DEAL A", True, T0), ("O3", "A3", None, False, T0),
    ])
    fact = gold.fact_sales(silver.silver_transactions(sales), silver.silver_opportunity(opp))
    got = sorted((r.transaction_id, r.customer_id) for r in fact.collect())
    assert got == [("", "A1"), ("", "A2"), ("T1", "A1"), ("T1", "A2"), ("T2", None), ("T3", None)]


def test_transaction_rules_count_before_drops(spark):
    sales = bronze(spark, [
        (None, "x", None, "S", None, -1.0, -5.0, "n/a", "upi", None),
        ("T", "x", "P", "S", 2, 1.2e8, 1.0, "n/a", "UPI", None),
    ])
    rows = silver.transaction_rows(sales)
    report = {r.rule_name: (r.passed_count, r.failed_count)
              for r in quality_report(rows, silver.TRANSACTION_RULES, "transactions").collect()}
    assert report == {
        "non_null_transaction_id": (1, 1), "non_null_product_id": (1, 1), "valid_quantity": (1, 1),
        "valid_selling_price": (0, 2), "valid_discount_amount": (1, 1), "valid_payment_mode": (1, 1),
    }
    assert silver.silver_transactions(sales).count() == 1


def test_dim_customer_excludes_closed_deleted_and_unknown(spark):
    cols = list(silver.ACCOUNT_SOURCE_COLUMNS)
    def acct(i, deleted, modified, name="n"):
        r = {c: None for c in cols}
        r.update(Id=i, Name=name, IsDeleted=deleted, CreatedDate=T0, LastModifiedDate=modified)
        return tuple(r[c] for c in cols)
    schema = ", ".join(f"{c} {'boolean' if c == 'IsDeleted' else 'decimal(18,2)' if c == 'AnnualRevenue' else 'int' if c == 'NumberOfEmployees' else 'timestamp' if c in ('CreatedDate', 'LastModifiedDate') else 'string'}" for c in cols)
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    changes = spark.createDataFrame([
        acct("A1", False, t1, "old"), acct("A1", False, t2, "new"),
        acct("A2", False, t1), acct("A2", True, t2),
        acct("A3", None, t1),
        acct("A4", False, t1),
    ], schema)
    dims = gold.dim_customer(silver.silver_account(silver.account_history(changes)))
    assert sorted((r.customer_id, r.customer_name) for r in dims.collect()) == [("A1", "New"), ("A4", "N")]


def test_average_transaction_value_is_revenue_over_rows(spark):
    sales = bronze(spark, [
        ("T1", "x", "P", "S", 1, 10.0, 0.0, "05-Jan-2026 01.02.03 PM", "UPI", "Store"),
        ("T2", "x", "P", "S", 1, 10.0, None, "05-Jan-2026 01.02.03 PM", "UPI", "Store"),
    ])
    opp = opportunities(spark, [("O1", "A1", "y", False, T0)])
    fact = gold.fact_sales(silver.silver_transactions(sales), silver.silver_opportunity(opp))
    empty_products = spark.createDataFrame([], "product_id string, category string")
    empty_customers = spark.createDataFrame([], "customer_id string, customer_type string")
    model = MetricModel(fact, dim_calendar(spark), empty_products, empty_customers)
    row = model.query(["average_transaction_value", "total_revenue", "transaction_count"]).first()
    assert row.average_transaction_value == Decimal("5.000000000000000000")
    none = MetricModel(fact.filter("false"), dim_calendar(spark), empty_products, empty_customers)
    assert none.query(["average_transaction_value"]).first()[0] is None


def test_product_catalog_price_rules(spark):
    history = spark.createDataFrame(
        [("p1", "A", "c", "s", "b", "sup", 50000.004, dt.date(2020, 1, 1), T0, T0, None),
         ("P2", "B", "c", "s", "b", "sup", 0.004, dt.date(2020, 1, 1), T0, T0, None),
         ("P3", "C", "c", "s", "b", "sup", None, dt.date(2020, 1, 1), T0, T0, None),
         (" ", "D", "c", "s", "b", "sup", 5.0, dt.date(2020, 1, 1), T0, T0, None)],
        "product_id string, product_name string, category string, subcategory string, brand string, "
        "supplier_name string, unit_price double, launch_date date, updated_at timestamp, "
        "__START_AT timestamp, __END_AT timestamp")
    out = silver.silver_product_catalog(history).collect()
    assert [(r.product_id, r.unit_price, r.product_segment) for r in out] == [("P1", Decimal("50000.00"), "PREMIUM")]


def test_written_tables_carry_comments(spark, sf001):
    from retailflow.jobs.warehouse import TABLE_COMMENTS, Warehouse
    from retailflow.session import new_work_dir

    wh = Warehouse(spark, sf001, root=new_work_dir(spark, "test_comments"))
    wh.build_history("product_history")
    wh.build_silver("product_catalog")
    assert wh.store.comment("product_catalog") == TABLE_COMMENTS["product_catalog"]
    # clustered layout: files hold disjoint category ranges
    files = wh.store.read("product_catalog").select("category", F.input_file_name().alias("f"))
    ranges = sorted((r[1], r[2]) for r in files.groupBy("f").agg(F.min("category"), F.max("category")).collect()
                    if r[1] is not None)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_salting_hot_names_gives_the_same_fact(spark, sf001):
    from collections import Counter

    from retailflow.jobs.layers import Layers

    lay = Layers(spark, sf001)
    hot = gold.hot_names(lay.silver_transactions, partitions=200)
    assert hot  # the walk-in and bulk-order names dominate this sample
    salted = gold.fact_sales(lay.silver_transactions, lay.opportunity_names, hot=hot)
    plain = gold.fact_sales(lay.silver_transactions, lay.opportunity_names)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_a_hot_name_matches_only_itself(spark):
    """Made-up sales of one name, next to an opportunity whose name looks like a salted one."""
    from collections import Counter

    sales = spark.range(200).selectExpr("cast(id as string) transaction_id", "'P1' product_id", "'Big' opportunity_name")
    names = spark.createDataFrame([("Big", "001"), ("Big|5", "002")], "name string, account_id string")
    lookup = gold.opportunity_lookup(names)
    salted = gold.resolve_customers(sales, lookup, hot=["BIG"])
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, gold.resolve_customers(sales, lookup).collect()))
    assert salted.count() == 200


def test_frequent_names_of_a_large_table_are_joined_by_several_tasks(spark, sf001, monkeypatch):
    from collections import Counter

    from retailflow.jobs.layers import Layers

    lay = Layers(spark, sf001)
    plain = lay.fact_sales
    many = lay.bronze_transactions.repartition(spark.sparkContext.defaultParallelism)
    assert gold.frequent_names(many) == []
    found = gold.frequent_names(many, most=1000)
    assert "WALK-IN" in found
    monkeypatch.setattr(gold, "frequent_names", lambda sales: found)
    spread = Layers(spark, sf001, bronze_transactions=many).fact_sales
    assert "__part" in spread._jdf.queryExecution().analyzed().toString()
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
