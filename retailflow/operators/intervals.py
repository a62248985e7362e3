"""Point-in-interval joins: match each event to the versions valid at its time.

Joining events to versions on the key alone and then filtering on time would
pair every event with every version of its key. Instead both sides are cut
into coarse time buckets (months): each version is repeated once per month
that it overlaps and its key has events in, and each event carries its own month, so the equi-join on
``(key, month)`` meets only the versions that can contain the event. The
exact bound check then runs on that small candidate set. An event far in
the past or future adds its own month only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_bucket(ts: Column) -> Column:
    """Months since year 0 of a timestamp (a coarse, monotone bucket id)."""
    return F.year(ts) * 12 + F.month(ts) - 1


def interval_left_join(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    event_time: str,
    start_col: str,
    end_col: str,
    payload: Sequence[str],
) -> DataFrame:
    """Left join: each event with every interval of its key where ``start <= t < end``.

    ``end`` NULL means open. Events without a matching interval keep NULL
    payload columns; events with a NULL time match nothing. Output: all event
    columns plus ``payload``.
    """
    months = (
        events.where(F.col(event_time).isNotNull())
        .select(*[F.col(k).alias(f"__iv_{k}") for k in keys], month_bucket(F.col(event_time)).alias("__iv_bucket"))
        .distinct()
    )
    versions = intervals.select(
        *[F.col(k).alias(f"__iv_{k}") for k in keys],
        F.col(start_col).alias("__iv_start"),
        F.col(end_col).alias("__iv_end"),
        *[F.col(p).alias(f"__iv_{p}") for p in payload],
    )
    spread = versions.join(months, [f"__iv_{k}" for k in keys]).where(
        (F.col("__iv_bucket") >= month_bucket(F.col("__iv_start")))
        & (F.col("__iv_end").isNull() | (F.col("__iv_bucket") <= month_bucket(F.col("__iv_end"))))
    )
    probe = events.withColumn("__ev_bucket", month_bucket(F.col(event_time)))
    cond = [probe[k] == spread[f"__iv_{k}"] for k in keys] + [
        probe["__ev_bucket"] == spread["__iv_bucket"],
        spread["__iv_start"] <= probe[event_time],
        spread["__iv_end"].isNull() | (probe[event_time] < spread["__iv_end"]),
    ]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = probe.join(spread, cond_all, "left")
    return joined.select(*[probe[c] for c in events.columns], *[F.col(f"__iv_{p}").alias(p) for p in payload])
