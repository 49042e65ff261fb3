"""Calendar and reporting labels as column expressions.

ISO weeks start on Monday; the ISO year of a date is the calendar year of the
Thursday of its week. Labels:

- ``yr_wk_label``: ISO year, ``_wk`` and the 2-digit ISO week (``2022_wk52``)
- ``calweek``: ISO year and 2-digit week (``202252``)
- ``yr_mo_label``: calendar year, ``_`` and 2-digit month (``2023_01``)
- ``fiscper``: calendar year and 3-digit month (``2023001``)
- ``mo_yr_label``: unpadded month, ``/`` and year (``1/2023``)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_year(col) -> Column:
    return F.year(F.date_add(F.trunc(_c(col), "week"), 3)).cast("int")


def iso_week(col) -> Column:
    return F.weekofyear(_c(col)).cast("int")


def yr_wk_label(col) -> Column:
    return F.format_string("%d_wk%02d", iso_year(col), iso_week(col))


def calweek(col) -> Column:
    return F.format_string("%d%02d", iso_year(col), iso_week(col))


def yr_mo_label(col) -> Column:
    return F.format_string("%d_%02d", F.year(_c(col)), F.month(_c(col)))


def fiscper(col) -> Column:
    return F.format_string("%d%03d", F.year(_c(col)), F.month(_c(col)))


def mo_yr_label(col) -> Column:
    return F.format_string("%d/%d", F.month(_c(col)), F.year(_c(col)))


def day_name(col) -> Column:
    return F.date_format(_c(col), "EEEE")


def with_fiscal_labels(df, date_col: str, prefix: str = ""):
    """Add the five reporting labels of ``date_col`` as ``{prefix}{label}`` columns."""
    return df.withColumns({
        f"{prefix}yr_wk_label": yr_wk_label(date_col),
        f"{prefix}calweek": calweek(date_col),
        f"{prefix}yr_mo_label": yr_mo_label(date_col),
        f"{prefix}fiscper": fiscper(date_col),
        f"{prefix}mo_yr_label": mo_yr_label(date_col),
    })
