"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row even if ``use`` has it inside of lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column, block: int = 64) -> Column:
    """Running sums of an array of integers.

    Appending to an array copies it, so sums are taken in blocks, then those of the blocks are added.
    """

    def sums(part: Column) -> Column:
        zero = F.array(F.lit(0))
        return F.slice(F.aggregate(part, zero, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))), 2, F.greatest(F.size(part), F.lit(1)))

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), sums(F.transform(blocks, lambda b: F.element_at(b, -1))))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, start: F.transform(b, lambda x: x + start)))

    def split(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / block).cast("int"))
        return bind(F.transform(starts, lambda k: sums(F.slice(array, k * block + 1, block))), joined)

    return bind(values, lambda x: F.when(F.size(x) > 0, split(x)).otherwise(x))
