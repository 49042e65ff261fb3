"""Demand forecasts against a plain version, and against the mean of the last year."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from compare_util import duck
from orderlens.plans import demand, jobs

MONDAY = dt.date(2026, 3, 16)
WEEK = dt.timedelta(7)


def weekly_demand(folder):
    rows = duck(folder, """SELECT MATERIAL, PLNT_CD, date_trunc('week', FST_PLAN_GI_DT)::DATE, sum(ORDR_QTY) FROM historical
                           WHERE CANCELLED_FL = 'NO' AND ORDR_TYPE_DESC = 'Standard' GROUP BY ALL""")[1]
    weekly = defaultdict(dict)
    for material, dc, week, cases in rows:
        weekly[material, dc][week] = cases
    return weekly


def plain_forecast(weekly, start):
    mean = lambda weeks, end, n: sum(q for w, q in weeks.items() if end - n * WEEK <= w < end) / n
    tried = start - 13 * WEEK
    error = lambda n: sum((weeks.get(tried + i * WEEK, 0) - mean(weeks, tried, n)) ** 2 for weeks in weekly.values() if min(weeks) < tried for i in range(13))
    best = min(demand.MEMORIES, key=error)
    return {pair: mean(weeks, start, best) for pair, weeks in weekly.items() if min(weeks) < start}


def test_matches_a_plain_version(spark, sf001):
    weekly, expected = weekly_demand(sf001), {}
    for name, start, first in (("test", MONDAY - 13 * WEEK, MONDAY - 13 * WEEK), ("future", MONDAY, MONDAY + WEEK)):
        for pair, cases in plain_forecast(weekly, start).items():
            for week in (first + i * WEEK for i in range(13)):
                expected[name, *pair, week] = (weekly[pair].get(week, 0.0) if name == "test" else None, pytest.approx(cases))
    rows = jobs.forecast_demand(spark, sf001).collect()
    assert len(rows) == len(expected) and {tuple(r[:4]): tuple(r[4:]) for r in rows} == expected


def test_no_worse_than_the_mean_of_a_year(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    weekly, start = weekly_demand(folder), MONDAY - 13 * WEEK
    year = {pair: sum(q for w, q in weeks.items() if start - 52 * WEEK <= w < start) / 52 for pair, weeks in weekly.items()}
    rows = jobs.forecast_demand(spark, folder).where("line_set = 'test'").collect()
    learned = sum((r.actual_cases - r.forecast_cases) ** 2 for r in rows)
    usual = sum((r.actual_cases - year[r.MATERIAL, r.PLNT_CD]) ** 2 for r in rows)
    assert len(rows) > 1000 and (learned / usual) ** 0.5 <= 1.05


def test_nothing_to_learn_from(spark, sf001):
    assert jobs.forecast_demand(spark, sf001, as_of="1999-01-01").count() == 0
