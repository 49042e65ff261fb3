"""Shared measures of the order-intelligence analyses.

Percentages are 100 × numerator ÷ denominator, rounded half away from zero,
and null when the denominator is 0 or null (``try_divide`` keeps ANSI mode from
raising). Money is summed as a decimal so the result does not depend on the
order in which executors add rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct(num, den, digits: int = 1) -> Column:
    """round(100 × num ÷ den, digits) as a double; null on a zero or null denominator."""
    return F.round(F.try_divide(_c(num) * F.lit(100), _c(den)), digits).cast("double")


def ratio_pct(num, den, digits: int = 1) -> Column:
    """A4: percentage of two sums (aggregate expression)."""
    return pct(F.sum(_c(num)), F.sum(_c(den)), digits)


def money_sum(col) -> Column:
    """Exact sum of a money column."""
    return F.sum(_c(col).cast(MONEY))


def money_pct(num, den) -> Column:
    """Percentage of two exact money sums with 1 decimal, rounded once, halves away from zero.

    Decimal division would round to 6 decimals first; whole-number division of
    twice the thousandfold does not. Null on a zero or null denominator.
    """
    top, bottom = F.abs(_c(num)), F.abs(_c(den))
    sign = F.signum(_c(num)) * F.signum(_c(den))
    tenths = F.call_function("div", top * F.lit(2000) + bottom, F.nullif(bottom * F.lit(2), F.lit(0)))
    return (sign * tenths / F.lit(10)).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false and no rows gives 0."""
    return F.count(F.when(cond, F.lit(1)))


def standard_lines() -> Column:
    """STD: uncancelled standard orders, compared exactly."""
    return (F.col("CANCELLED_FL") == "NO") & (F.col("ORDR_TYPE_DESC") == "Standard")


def on_time_pct(digits: int = 1) -> Column:
    """ONTIME: shipped on or before the requested date, over lines with a ship date.

    A null requested date is not on time but the line still counts as shipped.
    """
    on_time = count_if(F.col("FST_ACTL_SHIP_DT") <= F.col("CUST_REQ_DELV_DT"))
    shipped = F.count("FST_ACTL_SHIP_DT")
    return pct(on_time, shipped, digits)


def asc(*cols) -> list[Column]:
    return [_c(c).asc_nulls_last() for c in cols]


def desc(*cols) -> list[Column]:
    return [_c(c).desc_nulls_last() for c in cols]
