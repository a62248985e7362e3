"""Joins of rows with frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, lookup: DataFrame, on: list[str], by: str, how: str = "left", parts: int = 16) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup``, with the rows of one key dealt to ``parts`` tasks by column ``by``.

    The lookup's rows are repeated once for each part, so a key that a third of all rows hold
    does not end in one task.
    """
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return salted.join(copies, [*on, "_part"], how).drop("_part")
