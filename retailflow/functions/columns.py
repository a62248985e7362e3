"""Column expressions used by the silver and gold builds.

Every function maps Columns to a Column built from Spark's built-in
expressions, so the work stays in the JVM inside whole-stage codegen. Casts
that can overflow or parse that can fail use the ``try_`` forms: under ANSI
mode a single bad value would otherwise abort the whole job; here the value
becomes NULL and the row survives (and the quality reports show it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layout of point-of-sale timestamps, e.g. "05-Jan-2026 01.02.03 PM".
POS_TIMESTAMP_FORMAT = "dd-MMM-yyyy hh.mm.ss a"

# Price bands of the product catalog: unit price strictly above the bound.
PRODUCT_SEGMENT_BANDS = ((50000, "PREMIUM"), (10000, "MID_RANGE"))
PRODUCT_SEGMENT_DEFAULT = "BUDGET"

# Deal size bands of CRM opportunities: amount strictly above the bound.
DEAL_SIZE_BANDS = ((100000, "ENTERPRISE"), (25000, "MID_MARKET"))
DEAL_SIZE_DEFAULT = "SMALL"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_c(c)), F.lit(""))


def title_case(c: ColumnOrName) -> Column:
    """Trim, blank to NULL, then capitalise each space-separated word.

    The rest of each word is lower-cased, so ``iPhone`` becomes ``Iphone``.
    """
    return F.initcap(blank_to_null(c))


def normalize_key(c: ColumnOrName) -> Column:
    """Trim spaces and upper-case; an empty string stays empty."""
    return F.upper(F.trim(_c(c)))


def to_decimal(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Decimal of the value's shortest decimal text, rounded half-up.

    NULL when the value does not fit ``decimal(precision, scale)``.
    """
    return _c(c).try_cast(f"decimal({precision},{scale})")


def gross_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Quantity times the decimal unit price, as decimal(12,2)."""
    return (_c(quantity).cast("decimal(10,0)") * _c(unit_price)).try_cast("decimal(12,2)")


def net_amount(gross: ColumnOrName, discount: ColumnOrName) -> Column:
    """Gross minus the row's discount (once per row, not per unit), decimal(12,2)."""
    return (_c(gross) - _c(discount)).try_cast("decimal(12,2)")


def parse_timestamp(c: ColumnOrName, fmt: str = POS_TIMESTAMP_FORMAT) -> Column:
    """Parse text with ``fmt`` in the session time zone; NULL when it does not match.

    Month names and AM/PM match in any letter case; day and hour need two digits.
    """
    return F.try_to_timestamp(_c(c), F.lit(fmt))


def date_key(d: ColumnOrName) -> Column:
    """Integer yyyyMMdd key of a date (NULL for NULL)."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def band(value: ColumnOrName, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose bound ``value`` exceeds, else ``default``.

    A NULL value compares as unknown at every bound and gets ``default``.
    """
    value = _c(value)
    expr = None
    for bound, label in bands:
        expr = F.when(value > F.lit(bound), F.lit(label)) if expr is None else expr.when(
            value > F.lit(bound), F.lit(label)
        )
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def product_segment(unit_price: ColumnOrName) -> Column:
    """PREMIUM above 50000, MID_RANGE above 10000, else BUDGET."""
    return band(unit_price, PRODUCT_SEGMENT_BANDS, PRODUCT_SEGMENT_DEFAULT)


def deal_size(amount: ColumnOrName) -> Column:
    """NULL stays NULL; ENTERPRISE above 100000, MID_MARKET above 25000, else SMALL."""
    amount = _c(amount)
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(
        band(amount, DEAL_SIZE_BANDS, DEAL_SIZE_DEFAULT)
    )


def inventory_status(stock: ColumnOrName, reorder_level: ColumnOrName) -> Column:
    """OUT_OF_STOCK at zero, LOW_STOCK below the reorder level, else HEALTHY.

    NULL stock or a NULL level falls through to HEALTHY; negative stock under
    the level is LOW_STOCK.
    """
    stock, reorder_level = _c(stock), _c(reorder_level)
    return (
        F.when(stock == 0, F.lit("OUT_OF_STOCK"))
        .when(stock < reorder_level, F.lit("LOW_STOCK"))
        .otherwise(F.lit("HEALTHY"))
    )


def processing_timestamp(run_time: str | None = None) -> Column:
    """The run's timestamp: ``current_timestamp()`` or a fixed instant for tests."""
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")
