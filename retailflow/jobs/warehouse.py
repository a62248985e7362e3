"""Materialising the warehouse: bronze landings, silver and gold tables.

``Warehouse`` writes tables into a ``TableStore`` in dependency order. Each
silver table is written from its rows-before-drops with the quality counters
attached by ``observe``, so the rule counts come from the same pass that
writes the table. Once a table is written, later plans read the written copy,
which cuts the lineage at every layer: a lost executor recomputes from the
last written table, not from the raw feeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.jobs.layers import Layers
from retailflow.operators.quality import REPORT_SCHEMA, apply_drop_rules, observe_rules, observed_report
from retailflow.plans import gold
from retailflow.plans.silver import RULES_BY_TABLE
from retailflow.session import new_work_dir
from retailflow.sources import feeds
from retailflow.sources.store import TableStore, clustered

SILVER_TABLES = ("transactions", "product_catalog", "account", "opportunity", "inventory")
GOLD_TABLES = ("dim_customer", "dim_product", "dim_calendar", "fact_sales")
# Physical layout: products are clustered by the columns reports filter on;
# the id lets a large category spread over several files.
CLUSTER_BY = {"product_catalog": ("category", "product_segment", "product_id")}

# What each written table holds, stored with it.
TABLE_COMMENTS = {
    "bronze_product_changes": "Product catalog database change feed as received",
    "bronze_account_changes": "CRM account extract as received",
    "bronze_opportunity_changes": "CRM opportunity extract as received",
    "bronze_inventory_changes": "Stock database change feed as received",
    "product_history": "Every version of each product with validity bounds",
    "account_history": "Every version of each CRM account with validity bounds",
    "transactions": "Typed and validated point-of-sale rows with gross and net amounts",
    "product_catalog": "Cleaned product versions with price segment and active flag, clustered by category and segment",
    "account": "Cleaned CRM account versions with active flag",
    "opportunity": "Latest version of each CRM opportunity with deal size",
    "inventory": "Current stock row of each inventory record with stock status",
    "dim_customer": "Current, non-deleted customers with billing geography",
    "dim_product": "Active product versions",
    "dim_calendar": "One row per calendar day with day, week, month, quarter and weekend attributes",
    "fact_sales": "Clean sales with resolved customer and integer date key",
}

# Layers attribute holding each silver table.
_SILVER_ATTR = {
    "transactions": "silver_transactions",
    "product_catalog": "silver_product_catalog",
    "account": "silver_account",
    "opportunity": "silver_opportunity",
    "inventory": "silver_inventory",
}
# Change feeds landed in bronze as they arrive.
_BRONZE_FEEDS = {
    "product_changes": feeds.PRODUCT_CHANGES,
    "account_changes": feeds.ACCOUNT_CHANGES,
    "opportunity_changes": feeds.OPPORTUNITY_CHANGES,
    "inventory_changes": feeds.INVENTORY_CHANGES,
}
_LAYER_FEED_ATTR = {
    "product_changes": "product_changes",
    "account_changes": "account_changes",
    "opportunity_changes": "opportunity_changes",
    "inventory_changes": "inventory_changes",
}


def run_together(steps: Iterable[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure.

    Tables of one layer do not depend on each other, so their jobs can share
    the cluster; the next layer starts only after every step returned.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=min(max_workers, max(len(steps), 1))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        run_time: str | None = None,
        bronze_transactions: DataFrame | None = None,
    ):
        self.spark = spark
        self.store = TableStore(spark, root or new_work_dir(spark, "warehouse"))
        self.layers = Layers(spark, source_dir, run_time=run_time, bronze_transactions=bronze_transactions)
        self.quality: dict[str, DataFrame] = {}

    def _pin(self, attr: str, df: DataFrame) -> DataFrame:
        """Make later plans read the written table instead of recomputing it."""
        self.layers.__dict__[attr] = df
        return df

    # -- bronze ----------------------------------------------------------
    def land_change_feed(self, name: str) -> DataFrame:
        """Land a database or CRM change feed in bronze as it was received."""
        attr = _LAYER_FEED_ATTR[name]
        written = self.store.write(f"bronze_{name}", getattr(self.layers, attr), comment=TABLE_COMMENTS[f"bronze_{name}"])
        return self._pin(attr, written)

    def land_all_feeds(self) -> None:
        run_together([lambda n=name: self.land_change_feed(n) for name in _BRONZE_FEEDS])

    # -- silver ----------------------------------------------------------
    def build_history(self, name: str) -> DataFrame:
        """Write a type-2 history ('product_history' or 'account_history')."""
        written = self.store.write(name, getattr(self.layers, name), comment=TABLE_COMMENTS[name])
        return self._pin(name, written)

    def build_silver(self, table: str) -> DataFrame:
        """Write one silver table, counting every rule over the rows before drops."""
        rules = RULES_BY_TABLE[table]
        rows = self.layers.rows_before_drops(table)
        if table in CLUSTER_BY:
            # Cluster first: the range partitioner samples its input in a
            # separate job, which must not pass through the counters.
            rows = clustered(rows, CLUSTER_BY[table])
        observed, observation = observe_rules(rows, rules, f"quality_{table}_{uuid.uuid4().hex}")
        kept = apply_drop_rules(observed, rules)
        written = self.store.write(table, kept, comment=TABLE_COMMENTS[table])
        self.quality[table] = observed_report(self.spark, observation, rules, table)
        return self._pin(_SILVER_ATTR[table], written)

    def build_all_silver(self) -> None:
        run_together([
            lambda h=name: self.build_history(h)
            for name in ("product_history", "account_history") if name not in self.layers.__dict__
        ])
        # Plans that several builds share are created before the threads start.
        for table in SILVER_TABLES:
            self.layers.rows_before_drops(table)
        run_together([lambda t=table: self.build_silver(t) for table in SILVER_TABLES])

    def quality_report(self) -> DataFrame:
        """Counts of all rules of the silver tables written so far."""
        parts = [self.quality[t] for t in SILVER_TABLES if t in self.quality]
        if not parts:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        report = parts[0]
        for part in parts[1:]:
            report = report.unionByName(part)
        return report

    # -- gold ------------------------------------------------------------
    def build_gold(self, table: str) -> DataFrame:
        if table == "fact_sales":
            plan = self._fact_with_hot_names_salted()
        else:
            plan = getattr(self.layers, table)
        written = self.store.write(table, plan, comment=TABLE_COMMENTS[table])
        return self._pin(table, written)

    def _fact_with_hot_names_salted(self) -> DataFrame:
        """The fact plan, with any hot opportunity name spread over salted join keys."""
        sales = self.layers.silver_transactions
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        hot = gold.hot_names(sales, partitions)
        return gold.fact_sales(sales, self.layers.opportunity_names, hot=hot) if hot else self.layers.fact_sales

    def build_all_gold(self) -> None:
        for table in GOLD_TABLES:
            getattr(self.layers, table)
        self.layers.opportunity_names
        run_together([lambda t=table: self.build_gold(t) for table in GOLD_TABLES])

    # -- everything --------------------------------------------------------
    def refresh(self) -> DataFrame:
        """Land feeds, rebuild silver, then gold; one row per rebuilt table with its count.

        Each layer starts only after every table of the previous layer was
        written; a failure raises and stops the later layers. Tables within
        a layer are written as concurrent jobs.
        """
        self.land_all_feeds()
        self.build_all_silver()
        self.build_all_gold()
        return self.row_counts([*SILVER_TABLES, *GOLD_TABLES])

    def row_counts(self, tables) -> DataFrame:
        counts = None
        for table in tables:
            part = self.store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
            counts = part if counts is None else counts.unionByName(part)
        return counts.select(F.col("table_name").cast(T.StringType()), F.col("row_count").cast(T.LongType()))
