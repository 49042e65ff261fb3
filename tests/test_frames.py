"""Small building blocks: periods, updates, group counts, running sums, grids and line measures."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions import periods
from orderlens.operators import frames


def test_periods():
    as_of = dt.date(2026, 3, 31)
    assert periods.period("last_month", as_of) == (dt.date(2026, 2, 1), dt.date(2026, 3, 1))
    assert periods.period("trailing_months", as_of) == (dt.date(2025, 12, 31), None)
    assert periods.period("trailing_months", dt.date(2026, 5, 31)) == (dt.date(2026, 2, 28), None)
    assert periods.period("this_year", as_of) == (dt.date(2026, 1, 1), dt.date(2027, 1, 1))
    assert periods.period("trailing_days", as_of, 7) == (dt.date(2026, 3, 24), None)


def test_at_latest_and_update_where(spark):
    df = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2)), (3, dt.date(2026, 1, 2))],
                               "x int, d date")
    assert sorted(r.x for r in frames.at_latest(df, "d").collect()) == [2, 3]
    out = frames.update_where(df, F.col("x") >= 2, {"x": F.col("x") * 10, "d": F.lit(None).cast("date")})
    assert sorted((r.x, r.d) for r in out.collect()) == [(1, dt.date(2026, 1, 1)), (20, None), (30, None)]


def test_distinct_per_group_counts_null(spark):
    df = spark.createDataFrame([("a", None), ("a", "On"), ("b", None), ("b", None), (None, "x")], "k string, s string")
    got = sorted((r.k or "", r.distinct_values) for r in frames.distinct_per_group(df, ["k"], "s").collect())
    assert got == [("", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 1)]
