"""Weekly demand per material and DC, forecast from past order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.metrics import standard_lines
from orderlens.functions.periods import in_range, monday_on_or_before, week_start
from orderlens.session import stored
from orderlens.sources.tables import to_date

#: Weeks that are forecast at once.
HORIZON = 13
#: A forecast is the mean of the last so many weeks; of equally good ones the first is taken.
MEMORIES = (52, 39, 26, 13)
PAIR = ["MATERIAL", "PLNT_CD"]


def recent_means(weekly: DataFrame, start: dt.date) -> DataFrame:
    """Per material and DC ordered before ``start``: mean weekly demand over each of ``MEMORIES``, idle weeks counting as 0."""
    means = [(F.sum(F.when(F.col("week") >= F.lit(start - dt.timedelta(7 * n)), F.col("cases")).otherwise(0.0)) / n).alias(f"mean_{n}") for n in MEMORIES]
    return weekly.where(F.col("week") < F.lit(start)).groupBy(*PAIR).agg(*means)


def forecast_from(weekly: DataFrame, start: dt.date) -> DataFrame:
    """(MATERIAL, PLNT_CD, forecast_cases): expected weekly demand from ``start`` on, learned from the weeks before it.

    How far back to look is learned as well: the memory that would have forecast the last ``HORIZON`` weeks before
    ``start`` with the smallest squared error. With m as forecast, that error is the sum of actual² − 2·m·actual
    + m² over the weeks, so each pair needs only two sums of its actual demand.
    """
    tried = start - dt.timedelta(7 * HORIZON)
    actual = (weekly.where(in_range("week", tried, start)).groupBy(*PAIR)
              .agg(F.sum("cases").alias("total"), F.sum(F.col("cases") * F.col("cases")).alias("squares")))
    pairs = recent_means(weekly, tried).join(actual, PAIR, "left").fillna(0.0, ["total", "squares"])
    errors = [F.struct(F.coalesce(F.sum(F.col("squares") - 2 * F.col(m) * F.col("total") + HORIZON * F.col(m) * F.col(m)), F.lit(0.0)).alias("error"),
                       F.lit(place).alias("place")) for place, m in enumerate(f"mean_{n}" for n in MEMORIES)]
    best = pairs.agg(F.least(*errors)["place"]).scalar()
    forecast = F.element_at(F.array(*[f"mean_{n}" for n in MEMORIES]), best + 1)
    return recent_means(weekly, start).select(*PAIR, F.greatest(forecast, F.lit(0.0)).alias("forecast_cases"))


def forecast_demand(historical: DataFrame, as_of) -> DataFrame:
    """Cases that standard orders will ask for, per material, DC and week: 13 weeks ahead, and 13 past ones as a test.

    line_set 'future' holds the weeks after that of ``as_of``; 'test' those before it, with their actual demand,
    forecast from earlier weeks only. Each covers every pair ordered in the weeks it learns from.
    """
    this_week = monday_on_or_before(to_date(as_of))
    # Stored, as several passes follow that would each read the whole history.
    weekly = stored(historical.where(standard_lines() & in_range("FST_PLAN_GI_DT", None, this_week))
                    .groupBy(*PAIR, week_start("FST_PLAN_GI_DT").alias("week")).agg(F.sum("ORDR_QTY").alias("cases")))
    test_start = this_week - dt.timedelta(7 * HORIZON)

    def rows(line_set: str, learned_until: dt.date, first: dt.date) -> DataFrame:
        weeks = F.array(*[F.lit(first + dt.timedelta(7 * n)) for n in range(HORIZON)])
        return forecast_from(weekly, learned_until).select(F.lit(line_set).alias("line_set"), *PAIR, F.explode(weeks).alias("week"), "forecast_cases")

    actual = weekly.where(F.col("week") >= F.lit(test_start)).withColumnRenamed("cases", "actual_cases")
    test = rows("test", test_start, test_start).join(actual, [*PAIR, "week"], "left").fillna(0.0, ["actual_cases"])
    future = rows("future", this_week, this_week + dt.timedelta(7)).withColumn("actual_cases", F.lit(None).cast("double"))
    return test.unionByName(future).select("line_set", *PAIR, "week", "actual_cases", "forecast_cases")
