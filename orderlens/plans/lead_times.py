"""How long order lines take from creation to shipping, learned from past lines and estimated for open ones.

A lane (customer segment and DC) has its usual lead time, and lines of materials with supply trouble take longer.
How much longer is one slope for all lanes, fitted to the differences of lines from the means of their lane. Only
the risk reports of the order's week and the weeks before it are used, so an estimate could have been made on the
order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.periods import week_start
from orderlens.sources.tables import to_date

#: Weeks of risk reports averaged for an order, its own week included.
RISK_WEEKS = 5
#: Test lines were created in the first half of the last so many days; lines to learn from had shipped before them.
HELD_BACK_DAYS = 56


def recent_risk(vulnerability: DataFrame) -> DataFrame:
    """(material, week, risk): mean backorder risk over the last ``RISK_WEEKS`` observed weeks, each week missing or not."""
    later = F.expr(f"sequence(WEEK_START_DATE, date_add(WEEK_START_DATE, {7 * (RISK_WEEKS - 1)}), interval 7 days)")
    return (vulnerability.where(F.col("HORIZON_OFFSET") == 0)
            .select(F.col("MATERIAL").alias("material"), "BACKORDER_RISK_SCORE", F.explode(later).alias("week"))
            .groupBy("material", "week").agg(F.avg("BACKORDER_RISK_SCORE").alias("risk")))


def lane_effects(shipped: DataFrame, risk: DataFrame) -> DataFrame:
    """One row per lane and one with ``every_lane`` for all: mean lead time, mean risk, and the slope shared by all.

    ``shipped`` holds segment, dc, material, week and lead_days. Lines are added up per lane, material and week
    before they meet their risk, so a material on most lines is a few rows by then.
    """
    groups = (shipped.groupBy("segment", "dc", "material", "week").agg(F.count("*").alias("n"), F.sum("lead_days").alias("days"))
              .join(risk, ["material", "week"], "left"))
    known = F.col("risk").isNotNull()
    sums = groups.groupBy("segment", "dc").agg(
        F.sum("n").alias("n"), F.sum("days").alias("days"),
        *[F.coalesce(F.sum(F.when(known, value)), F.lit(0.0)).alias(name) for name, value in {
            "m": F.col("n"), "y": F.col("days"), "x": F.col("n") * F.col("risk"),
            "xx": F.col("n") * F.col("risk") * F.col("risk"), "xy": F.col("days") * F.col("risk")}.items()])
    within = sums.agg(F.try_divide(F.sum("xy") - F.sum(F.coalesce(F.try_divide(F.col("x") * F.col("y"), "m"), F.lit(0.0))),
                                   F.sum("xx") - F.sum(F.coalesce(F.try_divide(F.col("x") * F.col("x"), "m"), F.lit(0.0)))).alias("slope"))
    lanes = sums.select("segment", "dc", F.lit(False).alias("every_lane"), "n", "days", "m", "x")
    overall = sums.agg(*[F.sum(c).alias(c) for c in ("n", "days", "m", "x")]).select(
        F.lit(None).cast("string").alias("segment"), F.lit(None).cast("string").alias("dc"), F.lit(True).alias("every_lane"), "n", "days", "m", "x")
    return lanes.unionByName(overall).select(
        "segment", "dc", "every_lane", F.try_divide("days", "n").alias("lead"), F.try_divide("x", "m").alias("lane_risk"),
        F.coalesce(within.scalar(), F.lit(0.0)).alias("slope"))


def estimate_lead_times(historical: DataFrame, shipments: DataFrame, dim_customer: DataFrame, vulnerability: DataFrame,
                        as_of) -> DataFrame:
    """Estimated days from creation to shipping of every open line, and of recent shipped lines as a test.

    One row per line: line_set ('open' or 'test'), material, dc, customer, order_date, actual_days (null for open
    lines) and estimated_days. A new lane gets the estimate of all lines, a material without a risk report that
    of its lane. Estimates are never negative, and 0 if there is nothing to learn from.
    """
    as_of = to_date(as_of)
    start, end = as_of - dt.timedelta(HELD_BACK_DAYS), as_of - dt.timedelta(HELD_BACK_DAYS // 2)
    past = historical.where(F.col("FST_ACTL_SHIP_DT").isNotNull()).select(
        F.lit("test").alias("line_set"), F.col("MATERIAL").alias("material"), F.col("PLNT_CD").alias("dc"), F.col("KEY_CUST_NUM").alias("customer"),
        F.col("ORDR_MATL_ALLOC_DT").alias("order_date"), F.datediff("FST_ACTL_SHIP_DT", "ORDR_MATL_ALLOC_DT").alias("actual_days"),
        F.col("CUST_SEG_CD").alias("segment"), "FST_ACTL_SHIP_DT")
    segments = dim_customer.groupBy(F.col("key_cust_num").alias("customer")).agg(F.min("cust_seg_cd").alias("segment"))
    current = shipments.select(
        F.lit("open").alias("line_set"), F.col("Material").alias("material"), F.col("ShPt").alias("dc"), F.col("KEY_CUST_NUM").alias("customer"),
        F.col("Created_on").alias("order_date"), F.lit(None).cast("int").alias("actual_days")).join(segments, "customer", "left")
    week = week_start("order_date")
    risk = recent_risk(vulnerability)
    learned = past.where(F.col("FST_ACTL_SHIP_DT") < F.lit(start)).withColumn("week", week).withColumnRenamed("actual_days", "lead_days")
    effects = lane_effects(learned, risk)
    lanes = effects.where(~F.col("every_lane")).drop("every_lane")
    overall = effects.where("every_lane").select(F.struct("lead", "lane_risk", "slope")).scalar()
    test = past.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))).drop("FST_ACTL_SHIP_DT")
    lines = (test.unionByName(current).withColumn("week", week).join(risk, ["material", "week"], "left")
             .join(lanes, ["segment", "dc"], "left").withColumn("all_lanes", overall))
    lead, usual, slope = (F.when(F.col("lead").isNotNull(), F.col(c)).otherwise(F.col(f"all_lanes.{c}")) for c in ("lead", "lane_risk", "slope"))
    days = lead + slope * F.coalesce(F.col("risk") - usual, F.lit(0.0))
    return lines.select("line_set", "material", "dc", "customer", "order_date", "actual_days",
                        F.greatest(F.coalesce(days, F.lit(0.0)), F.lit(0.0)).alias("estimated_days"))
