"""The metric model: one set of measure and dimension definitions over the star.

A request names measures, a grouping (any subset of the dimensions) and
optional filters. The model left-joins to the fact only the dimension tables
that the grouping and filters use, then aggregates; non-additive measures
(average value, distinct counts) are recomputed at the requested grain.
Each output column carries the field's display name, synonyms and format in
its metadata, for search and question answering on top of the results.

``metric_by_dimension`` evaluates every measure at every single dimension. Sales
are summed once for each day, product, customer and set of codes, and only these
few sums meet the dimension tables. Distinct counts start from distinct pairs, such
as a day and a customer, and count each value's members after removing repeats, so
that no step carries a sale once for each dimension. A product id that occurs twice
in the product dimension repeats only the product entries, exactly as a join of the
fact to that dimension alone would.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT, CALENDAR, PRODUCT, CUSTOMER = "fact", "calendar", "product", "customer"
JOIN_KEYS = {CALENDAR: "date_key", PRODUCT: "product_id", CUSTOMER: "customer_id"}
MEASURE_INPUTS = ("customer_id", "product_id", "quantity", "gross_amount", "net_sales_amount", "discount_amount")


@dataclass(frozen=True)
class Measure:
    key: str
    display: str
    sql: str
    fmt: str
    synonyms: tuple[str, ...] = ()
    description: str = ""

    def column(self) -> Column:
        return F.expr(self.sql).alias(self.key, metadata=field_metadata(self))


@dataclass(frozen=True)
class Dimension:
    key: str
    display: str
    source: str
    column: str
    synonyms: tuple[str, ...] = ()
    fmt: str = ""
    label: str = ""


def shown_name(f: Measure | Dimension) -> str:
    """The name that reports show; ``display`` is the one that requests and results use."""
    return getattr(f, "label", "") or f.display


def field_metadata(f: Measure | Dimension) -> dict:
    return {"display_name": shown_name(f), "synonyms": list(f.synonyms), "format": f.fmt}


# Measures of the sales metric model: key, display name, SQL aggregate, display
# format, synonyms. Money is shown in INR with two decimals, counts without.
MEASURES = (
    Measure("transaction_count", "Transaction Count", "count(1)", "number:0",
            ("transactions", "count", "order count"), "Number of sales fact rows"),
    Measure("total_revenue", "Total Revenue", "sum(net_sales_amount)", "currency:INR:2",
            ("revenue", "sales", "total sales", "net sales"), "Sum of net sales amount"),
    Measure("total_gross_amount", "Total Gross Amount", "sum(gross_amount)", "currency:INR:2",
            ("gross revenue", "gross sales"), "Sum of gross amount"),
    Measure("total_quantity_sold", "Total Quantity", "sum(quantity)", "number:0",
            ("quantity", "units sold"), "Sum of units; returns subtract"),
    Measure("total_discount", "Total Discount", "sum(discount_amount)", "currency:INR:2",
            ("discounts",), "Sum of row discounts"),
    Measure("average_transaction_value", "Avg Transaction Value",
            "try_divide(sum(net_sales_amount), count(1))", "currency:INR:2",
            ("avg revenue", "average order value", "aov"), "Total revenue divided by transaction count"),
    Measure("unique_customers", "Unique Customers", "count(DISTINCT customer_id)", "number:0",
            ("customer count", "distinct customers"), "Distinct resolved customer ids"),
    Measure("unique_products", "Unique Products", "count(DISTINCT product_id)", "number:0",
            ("product count",), "Distinct product ids sold"),
)
MEASURES_BY_KEY = {m.key: m for m in MEASURES}

# Dimensions: output key, display name, table, column, synonyms, format.
DIMENSIONS = (
    Dimension("transaction_date", "Transaction Date", CALENDAR, "full_date",
              ("date", "sale date", "transaction day"), "date:yyyy-MM-dd"),
    Dimension("year", "Year", CALENDAR, "year"),
    Dimension("quarter", "Quarter", CALENDAR, "quarter"),
    Dimension("month_name", "Month Name", CALENDAR, "month_name", ("month",), label="Month"),
    Dimension("is_weekend", "Is Weekend", CALENDAR, "is_weekend"),
    Dimension("category", "Product Category", PRODUCT, "category", ("category",)),
    Dimension("subcategory", "Product Subcategory", PRODUCT, "subcategory", ("subcategory",)),
    Dimension("product_segment", "Product Segment", PRODUCT, "product_segment", ("segment",)),
    Dimension("brand", "Product Brand", PRODUCT, "brand", ("brand",), label="Brand"),
    Dimension("payment_mode", "Payment Mode", FACT, "payment_mode", ("payment method", "payment type")),
    Dimension("sales_channel", "Sales Channel", FACT, "sales_channel", ("channel",)),
    Dimension("customer_type", "Customer Type", CUSTOMER, "customer_type", ("customer segment",)),
    Dimension("customer_name", "Customer Name", CUSTOMER, "customer_name", ("customer",)),
    Dimension("city", "City", CUSTOMER, "city", ("customer city",)),
    Dimension("state", "State", CUSTOMER, "state", ("customer state",)),
    Dimension("country", "Country", CUSTOMER, "country", ("customer country",)),
    Dimension("industry", "Industry", CUSTOMER, "industry", ("customer industry",)),
)
# Grouping helpers that are not published as dimensions: identifiers for
# top-k reports and the month number for ordering months.
HIDDEN_DIMENSIONS = (
    Dimension("month", "Month Number", CALENDAR, "month"),
    Dimension("product_id", "Product Id", FACT, "product_id"),
    Dimension("product_name", "Product Name", PRODUCT, "product_name"),
    Dimension("customer_id", "Customer Id", FACT, "customer_id"),
    Dimension("store_id", "Store Id", FACT, "store_id"),
)
DIMENSIONS_BY_KEY = {d.key: d for d in (*DIMENSIONS, *HIDDEN_DIMENSIONS)}

NOT_NULL = object()


ENTRY_ARRAY_TYPE = "array<struct<dimension:string,dimension_value:string>>"


TableSource = DataFrame | Callable[[], DataFrame]


class _LazyTables(dict):
    """Dimension tables given as frames or as functions building them on first use."""

    def __getitem__(self, key: str) -> DataFrame:
        value = super().__getitem__(key)
        if callable(value) and not isinstance(value, DataFrame):
            value = value()
            super().__setitem__(key, value)
        return value


def _sized(source: str, table: DataFrame) -> DataFrame:
    """Broadcast the calendar: one row per day of its range, a size fixed by the
    range rather than by the data. Customer and product dimensions grow with
    the business, so their join strategy is left to adaptive execution, which
    broadcasts them only when their measured size is under the threshold."""
    return F.broadcast(table) if source == CALENDAR else table


def _grouping_id(keys: Sequence[str], present: Sequence[str]) -> int:
    """What ``grouping_id`` gives for a set: a bit for each key that it leaves out, the first key highest."""
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in present)


class MetricModel:
    """Measures and dimensions bound to one fact and its dimension tables.

    Dimension tables may be passed as functions; a table is built only when a
    request uses one of its dimensions.
    """

    def __init__(self, fact: DataFrame, calendar: TableSource, products: TableSource, customers: TableSource):
        self.fact = fact
        self.tables = _LazyTables({CALENDAR: calendar, PRODUCT: products, CUSTOMER: customers})

    # -- rows ------------------------------------------------------------
    def rows(self, dimension_keys: Sequence[str]) -> DataFrame:
        """Fact rows with the measure inputs and the given dimensions or fact columns.

        Only the tables holding those dimensions are joined (left), each
        projected to its key and the needed columns.
        """
        dims = [DIMENSIONS_BY_KEY[k] for k in dict.fromkeys(dimension_keys) if k in DIMENSIONS_BY_KEY]
        fact_cols = set(MEASURE_INPUTS) | {k for k in dimension_keys if k not in DIMENSIONS_BY_KEY}
        fact_cols.update(d.column for d in dims if d.source == FACT)
        fact_cols.update(JOIN_KEYS[d.source] for d in dims if d.source != FACT)
        rows = self.fact.select(*sorted(fact_cols))
        for source in (CALENDAR, PRODUCT, CUSTOMER):
            wanted = [d for d in dims if d.source == source]
            if not wanted:
                continue
            key = JOIN_KEYS[source]
            table = self.tables[source].select(
                key, *[F.col(d.column).alias(d.key) for d in wanted if d.key != key]
            )
            rows = rows.join(_sized(source, table), key, "left")
        return rows

    def fields_of(self, condition: Column | str) -> list[str]:
        """The dimensions and fact columns that a condition names, as Spark resolves them."""
        found: list[str] = []
        # Spark logs every name it can't resolve, which is how the names are found here.
        loggers = [PySparkLogger.getLogger(f"{kind}QueryContextLogger") for kind in ("SQL", "DataFrame")]
        for logger in loggers:
            logger.disabled = True
        try:
            while True:
                known = self.fact.sparkSession.range(0).select(F.lit(None).alias("__none"), *[F.lit(None).alias(n) for n in found])
                try:
                    known.where(condition).schema
                    return found
                except AnalysisException as unknown:
                    name = (unknown.getMessageParameters() or {}).get("objectName", "").replace("`", "")
                    if name in found or (name not in DIMENSIONS_BY_KEY and name not in self.fact.columns):
                        raise
                    found.append(name)
        finally:
            for logger in loggers:
                logger.disabled = False

    # -- requests --------------------------------------------------------
    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        filters: Mapping[str, object] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Evaluate ``measures`` grouped by dimensions ``by`` after ``filters`` and ``where``.

        ``where`` is any condition over dimensions and fact columns, such as
        ``"is_weekend OR transaction_date IS NULL"``; only the tables that it or ``by`` names are joined.

        A filter value may be a scalar (equality), a list or tuple (any of), None
        (missing), ``NOT_NULL``, or a function of the dimension's column that gives a
        condition, such as ``lambda day: day.between("2026-04-01", "2026-06-30")``. The NULL group of a dimension is kept.
        """
        filters = dict(filters or {})
        named = self.fields_of(where) if where is not None else []
        rows = self.rows([*by, *filters, *named])
        if where is not None:
            rows = rows.where(where)
        for key, value in filters.items():
            c = F.col(key)
            if value is NOT_NULL:
                rows = rows.filter(c.isNotNull())
            elif value is None:
                rows = rows.filter(c.isNull())
            elif callable(value):
                rows = rows.filter(value(c))
            elif isinstance(value, (list, tuple, set)):
                rows = rows.filter(c.isin(list(value)))
            else:
                rows = rows.filter(c == F.lit(value))
        grouped = [F.col(k).alias(k, metadata=field_metadata(DIMENSIONS_BY_KEY[k])) for k in by]
        return rows.groupBy(*grouped).agg(*[MEASURES_BY_KEY[m].column() for m in measures])

    def metric_by_dimension(
        self,
        measures: Sequence[str] = tuple(m.key for m in MEASURES),
        dimensions: Sequence[str] = tuple(d.key for d in DIMENSIONS),
    ) -> DataFrame:
        """Every measure at every single dimension, one row per (dimension, value)."""
        dims = [DIMENSIONS_BY_KEY[k] for k in dimensions]
        of = {source: [d for d in dims if d.source == source] for source in (FACT, CALENDAR, PRODUCT, CUSTOMER)}
        chosen = [MEASURES_BY_KEY[m] for m in measures]
        sums = self._sums_per_key(of)
        kinds = {f.name: f.dataType.simpleString() for f in sums.schema.fields}
        found = sums.select("*", F.lit(0).cast("long").alias("__customer_id"), F.lit(0).cast("long").alias("__product_id"))
        counted = [c for c in ("customer_id", "product_id") if any(f"DISTINCT {c}" in m.sql for m in chosen)]
        for source in (s for s in of if of[s]):
            members = [c for c in counted if c != JOIN_KEYS.get(source)]
            if members:
                found = found.unionByName(self._distinct_members(source, of[source], members), allowMissingColumns=True)

        def over_parts(sql: str) -> str:
            """The measure over these parts: counts become sums, and sums keep the type that they have over sales."""
            sql = re.sub(r"sum\((\w+)\)", lambda m: f"cast(sum({m[1]}) AS {kinds[m[1]]})", sql.replace("count(1)", "sum(__sales)"))
            return re.sub(r"count\(DISTINCT (\w+)\)", r"(count(DISTINCT \1) + sum(__\1))", sql)

        return found.groupBy("dimension", "dimension_value").agg(
            *[F.expr(over_parts(m.sql)).alias(m.key, metadata=field_metadata(m)) for m in chosen]
        )

    def _sums_per_key(self, of: Mapping[str, list[Dimension]]) -> DataFrame:
        """Sales summed for each day, product, customer and set of codes, one row per dimension value of each."""
        codes = list(dict.fromkeys(d.column for d in of[FACT])) or ["payment_mode"]
        sets = {source: [key] for source, key in JOIN_KEYS.items() if of[source]} | ({FACT: codes} if of[FACT] else {})
        keys = [key for s in sets.values() for key in s]
        rows = self.fact.groupingSets([[F.col(c) for c in s] for s in sets.values()], *keys).agg(
            F.grouping_id().alias("__missing"), F.count(F.lit(1)).alias("__sales"),
            *[F.sum(c).alias(c) for c in ("quantity", "gross_amount", "net_sales_amount", "discount_amount")],
        )
        every = F.lit(None).cast(ENTRY_ARRAY_TYPE)
        for source, present in sets.items():
            if source != FACT:
                table = self.tables[source].select(JOIN_KEYS[source], *[F.col(d.column).alias(f"__d_{d.key}") for d in of[source]])
                rows = rows.join(_sized(source, table), JOIN_KEYS[source], "left")
            entries = F.array(*[
                F.struct(F.lit(d.display).alias("dimension"), F.col(d.column if source == FACT else f"__d_{d.key}").cast("string").alias("dimension_value"))
                for d in of[source]
            ])
            every = F.when(F.col("__missing") == _grouping_id(keys, present), entries.cast(ENTRY_ARRAY_TYPE)).otherwise(every)
        ids = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("customer_id", "product_id")]
        return rows.select(*ids, "__sales", "quantity", "gross_amount", "net_sales_amount", "discount_amount", F.inline(every))

    def _distinct_members(self, source: str, dims: Sequence[Dimension], members: Sequence[str]) -> DataFrame:
        """How many distinct customers or products (``members``) the sales of each dimension value have.

        Sales are reduced to distinct pairs of a key and a member before the dimension table is joined.
        """
        keys = list(dict.fromkeys(d.column for d in dims)) if source == FACT else [JOIN_KEYS[source]]
        if len(members) > 1:
            pairs = self.fact.groupingSets([[*keys, m] for m in members], *keys, *members).agg(F.grouping_id().alias("__missing"))
        else:
            pairs = self.fact.select(*sorted([*keys, *members])).distinct()
        if source != FACT:
            table = self.tables[source].select(*keys, *[F.col(d.column).alias(f"__d_{d.key}") for d in dims])
            pairs = pairs.join(_sized(source, table), keys, "left")
        names = [f"__v_{d.key}" for d in dims]
        values = pairs.select(
            *members, *[F.col(d.column if source == FACT else f"__d_{d.key}").cast("string").alias(n) for d, n in zip(dims, names)]
        )
        single = values.groupingSets([[n, *members] for n in names], *names, *members).agg(F.grouping_id().alias("__missing"))
        dimension = F.coalesce(*[
            F.when(F.col("__missing") == _grouping_id([*names, *members], [n, *members]), F.lit(d.display)) for d, n in zip(dims, names)
        ])
        return single.groupBy(dimension.alias("dimension"), F.coalesce(*names).alias("dimension_value")).agg(
            *[F.count(m).alias(f"__{m}") for m in members]
        )

    # -- catalog ---------------------------------------------------------
    @staticmethod
    def fields() -> list[Measure | Dimension]:
        return [*MEASURES, *DIMENSIONS]
