"""Named row-level quality rules.

A rule is a name, a SQL predicate over a table's output columns and an action:
``drop`` removes failing rows, ``warn`` keeps them and only counts them. A
predicate that evaluates to NULL fails.

Counting happens in one of two ways:

* ``observe_rules`` attaches a ``count_if`` per rule to the plan with
  ``DataFrame.observe``; the counts are collected as a side effect of the action
  that writes the table, so the rows are read only once.
* ``quality_report`` is a lazy aggregate producing one row per rule, for
  reports that are not tied to a write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP = "drop"
WARN = "warn"

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("passed_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
])


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def passed(self) -> Column:
        """True only when the predicate is true (NULL counts as a failure)."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def failed(self) -> Column:
        return ~self.passed()


def drop_rules(rules: Iterable[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == DROP]


def apply_drop_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Keep rows passing every drop rule; warn rules remove nothing."""
    cond = None
    for rule in drop_rules(rules):
        cond = rule.passed() if cond is None else cond & rule.passed()
    return df if cond is None else df.filter(cond)


def _count_columns(rules: Sequence[Rule]) -> list[Column]:
    return [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(r.failed()).alias(f"__failed_{i}") for i, r in enumerate(rules)
    ]


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counters to ``df``; read them after an action."""
    observation = Observation(name)
    return df.observe(observation, *_count_columns(rules)), observation


def observed_report(
    spark: SparkSession, observation: Observation, rules: Sequence[Rule], table_name: str
) -> DataFrame:
    """Report rows from counters collected by ``observe_rules`` (call after the action)."""
    metrics = observation.get
    total = int(metrics.get("__rows", 0) or 0)
    rows = []
    for i, rule in enumerate(rules):
        failed = int(metrics.get(f"__failed_{i}", 0) or 0)
        rows.append((table_name, rule.name, rule.action, total - failed, failed))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_report(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """One row per rule: table, rule, action, passed and failed counts (lazy, one pass)."""
    counts = df.agg(*_count_columns(rules))
    entries = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(r.name).alias("rule_name"),
            F.lit(r.action).alias("action"),
            (F.col("__rows") - F.col(f"__failed_{i}")).alias("passed_count"),
            F.col(f"__failed_{i}").alias("failed_count"),
        )
        for i, r in enumerate(rules)
    ])
    return counts.select(F.inline(entries))


def rule_violations(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, failed rule) with the ``keep`` columns, rule name and action."""
    failed = F.array(*[
        F.when(r.failed(), F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action")))
        for r in rules
    ])
    return (
        df.select(*keep, F.filter(failed, lambda x: x.isNotNull()).alias("__failed"))
        .select(*keep, F.inline("__failed"))
    )
