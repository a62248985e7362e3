"""Previous / next row values within a key, safe for hot keys.

The plain form is a window ``lag`` / ``lead`` over ``partitionBy(key)``,
one shuffle by key. When one key holds a large share of the rows, that key
becomes a single task. The split form instead range-partitions the rows by
``(key, order)``: range bounds come from a sample, so a hot key's rows are
cut into several ordered segments of similar size. Each segment computes its
own lag/lead; only a segment's first (or last) row needs a value from the
neighbouring segment, which comes from a small table holding one boundary row
per segment. The segmented rows are checkpointed (to ``spark.checkpoint.dir``)
because the sampled range bounds must be the same for both uses.

``needs_split`` decides whether the split form is needed (one aggregation
over the key columns only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root


def largest_key(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Rows of the largest key and rows in total (one aggregation over the key columns)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    row = counts.agg(F.max("n").alias("top"), F.sum("n").alias("total")).first()
    if not row or not row["total"]:
        return 0, 0
    return int(row["top"]), int(row["total"])


def needs_split(
    df: DataFrame, keys: Sequence[str], partitions: int | None = None, min_rows: int = 1_000_000
) -> bool:
    """True when one key holds more rows than several shuffle partitions should,
    and enough rows (``min_rows``) that one task for it would be slow."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top, total = largest_key(df, keys)
    return top >= min_rows and top * n > 4 * total


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    direction: str = "previous",
    prefix: str = "__prev_",
    split_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous (or next) row of the same key.

    Rows of a key are ordered by ``order`` (ascending, which must be total).
    With ``split_partitions`` set, the split form described above is used.
    """
    offset = F.lag if direction == "previous" else F.lead
    if not split_partitions:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[offset(c).over(w).alias(prefix + c) for c in columns])

    # Range bounds come from a sample, so the segment of a row is fixed by
    # checkpointing once; both uses below then read the same segments.
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(split_partitions, *keys, *order)
        .withColumn("__seg", F.spark_partition_id())
        .checkpoint()
    )
    w = Window.partitionBy(*keys, "__seg").orderBy(*order)
    edge = F.row_number().over(
        w if direction == "previous" else Window.partitionBy(*keys, "__seg").orderBy(*[F.col(o).desc() for o in order])
    ) == 1
    local = ranged.select("*", *[offset(c).over(w).alias(prefix + c) for c in columns], edge.alias("__edge"))
    packed = F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"__v_{c}") for c in columns])
    # Boundary row of each segment: its last row (for "previous") or first row (for "next").
    ends = ranged.groupBy(*keys, "__seg").agg((F.max if direction == "previous" else F.min)(packed).alias("__end"))
    across = Window.partitionBy(*keys).orderBy("__seg")
    boundary = ends.select(*keys, "__seg", offset("__end").over(across).alias("__neighbor"))
    joined = local.join(boundary, [*keys, "__seg"], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("__edge"), F.col("__neighbor")[f"__v_{c}"]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in columns
        ],
    )


def running_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    split_partitions: int | None = None,
) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over earlier rows of the same key (0 for the first).

    The split form sums within each range segment and adds the totals of the
    key's earlier segments, taken from a one-row-per-segment table.
    """
    if not split_partitions:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(alias, F.coalesce(F.sum(value).over(w), F.lit(0)))

    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(split_partitions, *keys, *order)
        .withColumn("__seg", F.spark_partition_id())
        .checkpoint()
    )
    w = Window.partitionBy(*keys, "__seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = ranged.groupBy(*keys, "__seg").agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "__seg", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    joined = local.join(offsets, [*keys, "__seg"], "left")
    return joined.select(*df.columns, (F.col("__local") + F.col("__offset")).alias(alias))
