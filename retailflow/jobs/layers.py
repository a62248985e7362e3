"""Lazy plans of every warehouse table, built from a folder of raw feeds.

``Layers`` only builds DataFrame plans; nothing runs until a job acts on
them. Each property is built once per object, so a job that needs the fact
and a dimension shares one definition of the silver tables underneath.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retailflow.functions.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, dim_calendar
from retailflow.plans import gold, silver
from retailflow.plans.metrics import MetricModel
from retailflow.session import ensure_utc
from retailflow.sources import feeds


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        run_time: str | None = None,
        calendar_start: dt.date = DEFAULT_CALENDAR_START,
        calendar_end: dt.date = DEFAULT_CALENDAR_END,
        bronze_transactions: DataFrame | None = None,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.run_time = run_time
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._bronze = bronze_transactions

    def feed(self, name: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.source_dir, name)

    # -- bronze ----------------------------------------------------------
    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return feeds.spread(self._received_sales)

    @cached_property
    def _received_sales(self) -> DataFrame:
        return self._bronze if self._bronze is not None else self.feed(feeds.POS_TRANSACTIONS)

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.feed(feeds.PRODUCT_CHANGES)

    @cached_property
    def account_changes(self) -> DataFrame:
        return self.feed(feeds.ACCOUNT_CHANGES)

    @cached_property
    def opportunity_changes(self) -> DataFrame:
        return self.feed(feeds.OPPORTUNITY_CHANGES)

    @cached_property
    def inventory_changes(self) -> DataFrame:
        return self.feed(feeds.INVENTORY_CHANGES)

    # -- silver ----------------------------------------------------------
    @cached_property
    def transaction_rows(self) -> DataFrame:
        return silver.transaction_rows(self.bronze_transactions, self.run_time)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(self.bronze_transactions, self.run_time)

    @cached_property
    def product_history(self) -> DataFrame:
        return silver.product_history(self.product_changes)

    @cached_property
    def product_rows(self) -> DataFrame:
        return silver.product_rows(self.product_history, self.product_changes, self.run_time)

    @cached_property
    def silver_product_catalog(self) -> DataFrame:
        return silver.silver_product_catalog(self.product_history, self.run_time)

    @cached_property
    def account_history(self) -> DataFrame:
        return silver.account_history(self.account_changes)

    @cached_property
    def account_rows(self) -> DataFrame:
        return silver.account_rows(self.account_history, self.account_changes, self.run_time)

    @cached_property
    def silver_account(self) -> DataFrame:
        return silver.silver_account(self.account_history, self.run_time)

    @cached_property
    def opportunity_rows(self) -> DataFrame:
        state = silver.opportunity_state(self.opportunity_changes)
        return silver.opportunity_rows(state, self.opportunity_changes, self.run_time)

    @cached_property
    def silver_opportunity(self) -> DataFrame:
        return silver.silver_opportunity(self.opportunity_changes, self.run_time)

    @cached_property
    def inventory_rows(self) -> DataFrame:
        state = silver.inventory_state(self.inventory_changes)
        return silver.inventory_rows(state, self.inventory_changes, self.run_time)

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return silver.silver_inventory(self.inventory_changes, self.run_time)

    # -- gold ------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_account, self.run_time)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_product_catalog, self.run_time)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dim_calendar(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def opportunity_names(self) -> DataFrame:
        if "silver_opportunity" in self.__dict__:
            return self.silver_opportunity
        return silver.opportunity_names(self.opportunity_changes)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Sales of a table that has to be spread over the cores are few; in others, frequent names are joined by several tasks."""
        few = self.bronze_transactions is not self._received_sales
        hot = None if few else gold.frequent_names(self._received_sales)
        return gold.fact_sales(self.silver_transactions, self.opportunity_names, hot=hot)

    @cached_property
    def model(self) -> MetricModel:
        return MetricModel(
            self.fact_sales, lambda: self.dim_calendar, lambda: self.dim_product, lambda: self.dim_customer
        )

    def rows_before_drops(self, table: str) -> DataFrame:
        """Rows of silver table ``table`` before its drop rules (built only for that table)."""
        return getattr(self, _ROWS_BEFORE_DROPS[table])


_ROWS_BEFORE_DROPS = {
    "transactions": "transaction_rows",
    "product_catalog": "product_rows",
    "account": "account_rows",
    "opportunity": "opportunity_rows",
    "inventory": "inventory_rows",
}
