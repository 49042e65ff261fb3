"""Reporting periods relative to an as-of date.

Periods are resolved to literal dates on the driver once per call, so every
filter is a plain range predicate on a date column: Catalyst pushes it into
the Parquet scan and prunes month partitions when the table is partitioned.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.sources.tables import to_date


def month_start(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar-month shift; a day past the end of the target month clamps to its last day."""
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(d.day, last))


def last_month(as_of) -> tuple[dt.date, dt.date]:
    """[first day of the previous month, first day of as_of's month)."""
    start_this = month_start(to_date(as_of))
    return add_months(start_this, -1), start_this


def this_month(as_of) -> tuple[dt.date, dt.date]:
    """[first day of as_of's month, first day of the next month)."""
    start = month_start(to_date(as_of))
    return start, add_months(start, 1)


def this_year(as_of) -> tuple[dt.date, dt.date]:
    d = to_date(as_of)
    return dt.date(d.year, 1, 1), dt.date(d.year + 1, 1, 1)


def trailing_months_start(as_of, months: int = 3) -> dt.date:
    """as_of minus ``months`` calendar months (the open-ended "trailing quarter")."""
    return add_months(to_date(as_of), -months)


def in_range(col: str | Column, start: dt.date | None, end: dt.date | None = None) -> Column:
    """``start <= col < end``; a missing bound is open."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    return cond


def week_start(col: str | Column) -> Column:
    """Monday on or before the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def month_of(col: str | Column) -> Column:
    """First day of the date's month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def monday_on_or_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def period(kind: str, as_of, n: int = 3) -> tuple[dt.date | None, dt.date | None]:
    """Reporting period relative to ``as_of`` as [start, end) literal dates (None is open).

    kinds: ``last_month``, ``this_month``, ``this_year``, ``since_last_month`` (open-ended from
    the first day of the previous month), ``trailing_months`` (n months back, open-ended) and
    ``trailing_days`` (n days back, open-ended).
    """
    d = to_date(as_of)
    if kind == "last_month":
        return last_month(d)
    if kind == "this_month":
        return this_month(d)
    if kind == "this_year":
        return this_year(d)
    if kind == "since_last_month":
        return last_month(d)[0], None
    if kind == "trailing_months":
        return trailing_months_start(d, n), None
    if kind == "trailing_days":
        return d - dt.timedelta(days=n), None
    raise ValueError(f"unknown period {kind!r}")


def in_period(col: str | Column, kind: str, as_of, n: int = 3) -> Column:
    """Row filter for ``period(kind, as_of, n)`` on a date column."""
    start, end = period(kind, as_of, n)
    return in_range(col, start, end)
