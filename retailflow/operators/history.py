"""Change history: type-2 (versioned) and type-1 (current state) tables.

Type 2 keeps one row per version of a key with validity bounds
``[start, end)``; an open version has a NULL end. It is built from a change
log with two passes over ``(key, sequence)``: the previous change decides
whether a change opens a version (its tracked values differ, null-safely,
from the version that is open), the next event closes it. A key holding a
large share of all changes is split over several tasks. Deletes close the open
version and open none. Because the log is recomputed per key, batches may
arrive in any order: the result depends only on the set of changes.

Type 1 keeps the latest change per key. It is a grouped ``max`` over a struct
that starts with the sequence columns, so it aggregates partially before the
shuffle (Spark sorts each task's rows by key for it); ties fall to the remaining fields,
which keeps the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.sequence import needs_split, running_sum_before, with_neighbor

START_AT = "__START_AT"
END_AT = "__END_AT"


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    tracked: Sequence[str],
    event_time: str,
    columns: Sequence[str],
    is_delete: Column | None = None,
    start_col: str = START_AT,
    end_col: str = END_AT,
    split_hot_keys: bool | None = None,
) -> DataFrame:
    """Versions of each key from a change log.

    ``order_by`` must order the changes of one key totally. A change opens a
    version when no version is open or its ``tracked`` values differ from the
    open one; it then closes the open version at its ``event_time``. A change
    for which ``is_delete`` is true closes the open version and opens none.
    Versions whose start equals their end are dropped. Output: ``columns``
    plus ``start_col`` and ``end_col``.

    ``split_hot_keys``: None measures whether one key holds a large share of
    the changes and, if so, splits its changes over several tasks (see
    ``operators.sequence``); True or False forces the choice.
    """
    order_names = []
    order_exprs = []
    for i, c in enumerate(order_by):
        if isinstance(c, str):
            order_names.append(c)
        else:
            order_exprs.append(c.alias(f"__order_{i}"))
            order_names.append(f"__order_{i}")
    needed = list(dict.fromkeys([*keys, *columns, *tracked, event_time,
                                 *[c for c in order_by if isinstance(c, str)]]))
    deleted = (is_delete if is_delete is not None else F.lit(False)).alias("__deleted")
    marked = changes.select(
        *needed, *order_exprs, deleted, F.struct(*[F.col(c) for c in tracked]).alias("__values")
    )
    if split_hot_keys is None:
        split_hot_keys = needs_split(marked, keys)
    parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")) if split_hot_keys else None

    with_prev = with_neighbor(marked, keys, order_names, ["__deleted", "__values"], "previous", "__prev_", parts)
    prev_deleted = F.col("__prev___deleted")
    opens = ~F.col("__deleted") & (
        prev_deleted.isNull() | prev_deleted | ~F.col("__values").eqNullSafe(F.col("__prev___values"))
    )
    events = with_prev.withColumn("__opens", opens).filter(F.col("__opens") | F.col("__deleted"))
    closed = with_neighbor(events, keys, order_names, [event_time], "next", "__next_", parts)
    versions = closed.filter(F.col("__opens")).select(
        *columns, F.col(event_time).alias(start_col), F.col(f"__next_{event_time}").alias(end_col)
    )
    versions = versions.filter(F.col(end_col).isNull() | (F.col(end_col) != F.col(start_col)))
    return versions.select(*columns, start_col, end_col)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` values per key (type-1 state).

    Rows tied on ``order_by`` are decided by the remaining columns, so the
    result is deterministic and repeated rows collapse to one.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in [*order_by, *rest]])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*[F.col(k) for k in keys], *[F.col("__latest")[c].alias(c) for c in [*order_by, *rest]])
        .select(*df.columns)
    )


def scd1_upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Current state after applying ``batch``: per key the latest row of either side.

    An older change in the batch never overwrites a newer stored one, and
    applying the same batch twice gives the same state. Delete markers must be
    kept in ``stored`` so that late older changes cannot revive a key.
    """
    return latest_per_key(stored.unionByName(batch), keys, order_by)


def valid_at(df: DataFrame, instant: Column, start_col: str, end_col: str) -> DataFrame:
    """Versions valid at ``instant``: ``start <= instant < end`` (NULL end is open)."""
    return df.filter(
        (F.col(start_col) <= instant) & (F.col(end_col).isNull() | (instant < F.col(end_col)))
    )


def interval_checks(
    history: DataFrame, keys: Sequence[str], start_col: str = START_AT, end_col: str = END_AT
) -> DataFrame:
    """Counts of integrity violations of a type-2 table, one row per check.

    * ``overlap`` - pairs of versions of one key whose ``[start, end)`` intersect
      (an open end is infinite). Counted with a sweep over start and end events
      per key (a running count of open versions), so no pairs are materialised;
      a hot key's events are split into range segments.
    * ``multiple_open`` - keys with more than one open version.
    * ``empty_interval`` - versions with ``end <= start``.
    """
    proper = history.filter(F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col)))
    starts = proper.select(*keys, F.col(start_col).alias("__t"), F.lit(1).alias("__kind"))
    ends = proper.filter(F.col(end_col).isNotNull()).select(
        *keys, F.col(end_col).alias("__t"), F.lit(-1).alias("__kind")
    )
    # Ends sort before starts at the same instant: [a, t) and [t, b) do not meet.
    events = starts.unionByName(ends)
    split = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) if needs_split(events, keys) else None
    sweep = running_sum_before(events, keys, ["__t", "__kind"], "__kind", "__open_before", split)
    overlap = sweep.filter(F.col("__kind") == 1).agg(
        F.coalesce(F.sum("__open_before"), F.lit(0)).cast("bigint").alias("violation_count")
    ).select(F.lit("overlap").alias("check_name"), "violation_count")
    multiple_open = (
        history.filter(F.col(end_col).isNull()).groupBy(*keys).count().filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violation_count"))
        .select(F.lit("multiple_open").alias("check_name"), "violation_count")
    )
    empty = history.agg(
        F.count_if(F.col(end_col).isNotNull() & (F.col(end_col) <= F.col(start_col))).alias("violation_count")
    ).select(F.lit("empty_interval").alias("check_name"), "violation_count")
    return overlap.unionByName(multiple_open).unionByName(empty)
