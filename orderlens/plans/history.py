"""Analyses over the order history (``historical``): fill, cuts, rejections,
cancellations and on-time performance.

Each analysis is a function of DataFrames returning a lazy DataFrame. Date
windows are literals resolved from ``as_of``, so they reach the Parquet scan
as pushed filters; every grouping is a partial (map-side) then final hash
aggregate on small keys, so the only shuffle carries one row per group per
task. Results are small and ordered as the question asks.

Each ``*_SQL`` constant states the same answer in DuckDB SQL over views named
after the tables; the as-of date there is the snapshot date stored in
``atp_snapshot``. Percentages in the SQL use exact integer arithmetic so that
they round the way Spark rounds the decimal value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import periods
from orderlens.operators.enrich import allocation_weeks
from orderlens.functions.metrics import (asc, count_if, desc, money_pct, money_sum, on_time_pct, pct, ratio_pct,
                                         standard_lines)


def _as_of(as_of) -> dt.date:
    return periods.to_date(as_of) if as_of is not None else dt.date.today()


_AS_OF_CTE = "p AS (SELECT max(as_of_date) AS as_of FROM atp_snapshot)"
_LM = ("FST_PLAN_GI_DT >= CAST(date_trunc('month', p.as_of) - INTERVAL 1 MONTH AS DATE) "
       "AND FST_PLAN_GI_DT < CAST(date_trunc('month', p.as_of) AS DATE)")
_T3M = "FST_PLAN_GI_DT >= CAST(p.as_of - INTERVAL 3 MONTH AS DATE)"
_STD = "CANCELLED_FL = 'NO' AND ORDR_TYPE_DESC = 'Standard'"


def _sql_pct(num: str, den: str, scale: int = 10) -> str:
    """Exact round-half-up of 100 × num ÷ den for non-negative whole numbers."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL "
            f"ELSE ((2 * {100 * scale} * {n} + {d}) // (2 * {d})) / {float(scale)} END")


# ---------------------------------------------------------------- fill rates

def historical_fill_rate_by_month(historical: DataFrame) -> DataFrame:
    """Unit fill rate of standard, uncancelled lines per planned goods-issue month."""
    return (historical.where(standard_lines())
            .groupBy(periods.month_of("FST_PLAN_GI_DT").alias("month"))
            .agg(ratio_pct("DELV_QTY", "ORDR_QTY").alias("unit_fill_rate_pct"))
            .orderBy(*asc("month")))


HISTORICAL_FILL_RATE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', FST_PLAN_GI_DT) AS DATE) AS month,
       {_sql_pct('sum(DELV_QTY)', 'sum(ORDR_QTY)')} AS unit_fill_rate_pct
FROM historical
WHERE {_STD}
GROUP BY 1
ORDER BY 1 NULLS LAST
"""


def historical_fill_rate_by_dc_last_month(historical: DataFrame, as_of=None) -> DataFrame:
    """Unit fill rate per DC over last month's standard, uncancelled lines."""
    start, end = periods.last_month(_as_of(as_of))
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start, end) & standard_lines())
            .groupBy("PLNT_CD", "PLNT_NM")
            .agg(ratio_pct("DELV_QTY", "ORDR_QTY").alias("unit_fill_rate_pct"))
            .orderBy(*asc("unit_fill_rate_pct", "PLNT_CD", "PLNT_NM")))


HISTORICAL_FILL_RATE_BY_DC_LAST_MONTH_SQL = f"""
WITH {_AS_OF_CTE}
SELECT PLNT_CD, PLNT_NM, {_sql_pct('sum(DELV_QTY)', 'sum(ORDR_QTY)')} AS unit_fill_rate_pct
FROM historical, p
WHERE {_LM} AND {_STD}
GROUP BY PLNT_CD, PLNT_NM
ORDER BY unit_fill_rate_pct NULLS LAST, PLNT_CD NULLS LAST, PLNT_NM NULLS LAST
"""


def historical_dollar_fill_rate_by_banner_last_quarter(historical: DataFrame, as_of=None,
                                                       months: int = 3) -> DataFrame:
    """Dollar fill rate per banner over the trailing quarter (open-ended) of STD lines."""
    start = periods.trailing_months_start(_as_of(as_of), months)
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start) & standard_lines())
            .groupBy("KEY_CUST_NM")
            .agg(money_pct(money_sum("DELV_VAL"), money_sum("ORDR_VAL")).alias("dollar_fill_rate_pct"))
            .orderBy(*asc("dollar_fill_rate_pct", "KEY_CUST_NM")))


HISTORICAL_DOLLAR_FILL_RATE_BY_BANNER_LAST_QUARTER_SQL = f"""
WITH {_AS_OF_CTE}
SELECT KEY_CUST_NM,
       {_sql_pct('sum(round(DELV_VAL * 100))', 'sum(round(ORDR_VAL * 100))')} AS dollar_fill_rate_pct
FROM historical, p
WHERE {_T3M} AND {_STD}
GROUP BY KEY_CUST_NM
ORDER BY dollar_fill_rate_pct NULLS LAST, KEY_CUST_NM NULLS LAST
"""


def lowest_fill_rate_skus_last_month(historical: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k materials with the lowest unit fill rate last month (STD lines, ordered > 0)."""
    start, end = periods.last_month(_as_of(as_of))
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start, end) & standard_lines())
            .groupBy("MATERIAL", "MATL_DESC")
            .agg(F.sum("ORDR_QTY").alias("_ordered"),
                 ratio_pct("DELV_QTY", "ORDR_QTY").alias("unit_fill_rate_pct"))
            .where(F.col("_ordered") > 0)
            .orderBy(*asc("unit_fill_rate_pct", "MATERIAL", "MATL_DESC"))
            .limit(k)
            .drop("_ordered"))


LOWEST_FILL_RATE_SKUS_LAST_MONTH_SQL = f"""
WITH {_AS_OF_CTE}
SELECT MATERIAL, MATL_DESC, {_sql_pct('sum(DELV_QTY)', 'sum(ORDR_QTY)')} AS unit_fill_rate_pct
FROM historical, p
WHERE {_LM} AND {_STD}
GROUP BY MATERIAL, MATL_DESC
HAVING sum(ORDR_QTY) > 0
ORDER BY unit_fill_rate_pct NULLS LAST, MATERIAL NULLS LAST, MATL_DESC NULLS LAST
LIMIT 10
"""


def dc2_fill_rate_drop_investigation(historical: DataFrame, min_lines: int = 5, k: int = 20) -> DataFrame:
    """DC, GI month and primary cut reason combinations with the lowest fill rate (STD, all time)."""
    return (historical.where(standard_lines())
            .groupBy("PLNT_CD", "PLNT_NM", periods.month_of("FST_PLAN_GI_DT").alias("month"),
                     "CUT_RSN_PRIM_DESC")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("CUT_QTY").alias("total_cut_qty"),
                 ratio_pct("DELV_QTY", "ORDR_QTY").alias("unit_fill_rate_pct"))
            .where(F.col("lines") >= min_lines)
            .orderBy(*asc("unit_fill_rate_pct", "PLNT_CD", "month", "CUT_RSN_PRIM_DESC", "PLNT_NM"))
            .limit(k))


DC2_FILL_RATE_DROP_INVESTIGATION_SQL = f"""
SELECT PLNT_CD, PLNT_NM, CAST(date_trunc('month', FST_PLAN_GI_DT) AS DATE) AS month, CUT_RSN_PRIM_DESC,
       count(*) AS lines, sum(CUT_QTY) AS total_cut_qty,
       {_sql_pct('sum(DELV_QTY)', 'sum(ORDR_QTY)')} AS unit_fill_rate_pct
FROM historical
WHERE {_STD}
GROUP BY PLNT_CD, PLNT_NM, 3, CUT_RSN_PRIM_DESC
HAVING count(*) >= 5
ORDER BY unit_fill_rate_pct NULLS LAST, PLNT_CD NULLS LAST, month NULLS LAST,
         CUT_RSN_PRIM_DESC NULLS LAST, PLNT_NM NULLS LAST
LIMIT 20
"""


# ---------------------------------------------------------------------- cuts

def cuts_by_reason_last_month(historical: DataFrame, as_of=None) -> DataFrame:
    """Cut cases and lines last month per primary cut reason (null kept as a reason)."""
    start, end = periods.last_month(_as_of(as_of))
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start, end) & (F.col("CUT_QTY") > 0))
            .groupBy("CUT_RSN_PRIM_DESC")
            .agg(F.sum("CUT_QTY").alias("total_cut_cases"), F.count(F.lit(1)).alias("lines"))
            .orderBy(*desc("total_cut_cases"), *asc("CUT_RSN_PRIM_DESC")))


CUTS_BY_REASON_LAST_MONTH_SQL = f"""
WITH {_AS_OF_CTE}
SELECT CUT_RSN_PRIM_DESC, sum(CUT_QTY) AS total_cut_cases, count(*) AS lines
FROM historical, p
WHERE {_LM} AND CUT_QTY > 0
GROUP BY CUT_RSN_PRIM_DESC
ORDER BY total_cut_cases DESC NULLS LAST, CUT_RSN_PRIM_DESC NULLS LAST
"""


def cut_share_from_allocation_last_quarter(historical: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """Share of trailing-quarter cut quantity whose primary reason is Allocation (one row)."""
    start = periods.trailing_months_start(_as_of(as_of), months)
    cut = F.col("CUT_QTY")
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start) & (cut > 0))
            .agg(pct(F.sum(F.when(F.col("CUT_RSN_PRIM_DESC") == "Allocation", cut).otherwise(F.lit(0.0))),
                     F.sum(cut)).alias("pct_cuts_from_allocation")))


CUT_SHARE_FROM_ALLOCATION_LAST_QUARTER_SQL = f"""
WITH {_AS_OF_CTE}
SELECT {_sql_pct("sum(CASE WHEN CUT_RSN_PRIM_DESC = 'Allocation' THEN CUT_QTY ELSE 0 END)", 'sum(CUT_QTY)')}
       AS pct_cuts_from_allocation
FROM historical, p
WHERE {_T3M} AND CUT_QTY > 0
"""


def cut_trace_recent(historical: DataFrame, dim_product: DataFrame, allocation: DataFrame, as_of=None,
                     days: int = 7, k: int = 20, material: str | None = None) -> DataFrame:
    """Recent cut lines with their parent's allocation rows on the goods-issue day.

    Each matching allocation row (periods × customer groups) yields an output
    row; a line with no match yields one row with null status.
    """
    start = _as_of(as_of) - dt.timedelta(days=days)
    lines = historical.where((F.col("CUT_QTY") > 0) & periods.in_range("FST_PLAN_GI_DT", start))
    if material is not None:
        lines = lines.where(F.col("MATERIAL") == material)
    lines = lines.select("MATERIAL", "MATL_DESC", "PLNT_CD", "FST_PLAN_GI_DT", "ORDR_QTY", "CUT_QTY",
                         "CUT_RSN_PRIM_DESC")
    products = dim_product.select(F.col("material").alias("_material"),
                                  F.col("material_parent_cd").alias("_parent"))
    alloc = allocation.select(F.col("PARENT_CODE"), F.col("CALENDAR_DT").alias("_day"), "ALLOC_STATUS")
    joined = (lines.join(products, lines["MATERIAL"] == products["_material"], "left")
              .join(alloc, (F.col("_parent") == alloc["PARENT_CODE"])
                    & (F.col("FST_PLAN_GI_DT") == alloc["_day"]), "left"))
    cols = ["MATERIAL", "MATL_DESC", "PLNT_CD", "FST_PLAN_GI_DT", "ORDR_QTY", "CUT_QTY",
            "CUT_RSN_PRIM_DESC", "ALLOC_STATUS", "PARENT_CODE"]
    return (joined.select(*cols)
            .orderBy(*desc("FST_PLAN_GI_DT"), *asc(*[c for c in cols if c != "FST_PLAN_GI_DT"]))
            .limit(k))


CUT_TRACE_RECENT_SQL = f"""
WITH {_AS_OF_CTE}
SELECT h.MATERIAL, h.MATL_DESC, h.PLNT_CD, h.FST_PLAN_GI_DT, h.ORDR_QTY, h.CUT_QTY, h.CUT_RSN_PRIM_DESC,
       a.ALLOC_STATUS, a.PARENT_CODE
FROM historical h CROSS JOIN p
LEFT JOIN dim_product d ON d.material = h.MATERIAL
LEFT JOIN allocation a ON a.PARENT_CODE = d.material_parent_cd AND a.CALENDAR_DT = h.FST_PLAN_GI_DT
WHERE h.CUT_QTY > 0 AND h.FST_PLAN_GI_DT >= CAST(p.as_of - INTERVAL 7 DAY AS DATE)
ORDER BY h.FST_PLAN_GI_DT DESC NULLS LAST, h.MATERIAL NULLS LAST, h.MATL_DESC NULLS LAST,
         h.PLNT_CD NULLS LAST, h.ORDR_QTY NULLS LAST, h.CUT_QTY NULLS LAST, h.CUT_RSN_PRIM_DESC NULLS LAST,
         a.ALLOC_STATUS NULLS LAST, a.PARENT_CODE NULLS LAST
LIMIT 20
"""


# ------------------------------------------------------ rejections, cancels

def rejection_rate_by_customer_last_quarter(historical: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """Rejection rate per banner over the trailing quarter with its most common secondary reason."""
    start = periods.trailing_months_start(_as_of(as_of), months)
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start))
            .groupBy("KEY_CUST_NM")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count("RJCTN_RSN_PRIM_CD").alias("rejected_lines"),
                 F.mode("RJCTN_RSN_SECO_DESC", deterministic=True).alias("most_common_secondary_reason"))
            .select("KEY_CUST_NM", "total_lines", "rejected_lines",
                    pct("rejected_lines", "total_lines").alias("rejection_rate_pct"),
                    "most_common_secondary_reason")
            .orderBy(*desc("rejection_rate_pct"), *asc("KEY_CUST_NM")))


REJECTION_RATE_BY_CUSTOMER_LAST_QUARTER_SQL = f"""
WITH {_AS_OF_CTE},
kept AS (SELECT * FROM historical, p WHERE {_T3M}),
agg AS (
  SELECT KEY_CUST_NM, count(*) AS total_lines, count(RJCTN_RSN_PRIM_CD) AS rejected_lines
  FROM kept GROUP BY KEY_CUST_NM),
reasons AS (
  SELECT KEY_CUST_NM, RJCTN_RSN_SECO_DESC AS reason, count(*) AS n FROM kept
  WHERE RJCTN_RSN_SECO_DESC IS NOT NULL GROUP BY KEY_CUST_NM, RJCTN_RSN_SECO_DESC),
top AS (
  SELECT KEY_CUST_NM, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY KEY_CUST_NM ORDER BY n DESC, reason) AS rn FROM reasons)
  WHERE rn = 1)
SELECT a.KEY_CUST_NM, a.total_lines, a.rejected_lines,
       {_sql_pct('a.rejected_lines', 'a.total_lines')} AS rejection_rate_pct,
       t.reason AS most_common_secondary_reason
FROM agg a LEFT JOIN top t ON a.KEY_CUST_NM IS NOT DISTINCT FROM t.KEY_CUST_NM
ORDER BY rejection_rate_pct DESC NULLS LAST, a.KEY_CUST_NM NULLS LAST
"""


def cancellation_rate_by_reason_this_year(historical: DataFrame, as_of=None) -> DataFrame:
    """Cancelled lines per reason in as_of's calendar year, as a share of all the year's lines.

    One scan: lines are counted per (cancelled?, reason); the year's total is a
    sum over that tiny aggregate, not a second pass over the history.
    """
    start, end = periods.this_year(_as_of(as_of))
    counted = (historical.where(periods.in_range("FST_PLAN_GI_DT", start, end))
               .groupBy((F.col("CANCELLED_FL") == "YES").alias("_cancelled"), "CANCELLED_RSN_DESC")
               .agg(F.count(F.lit(1)).alias("cancelled_lines")))
    total = F.sum("cancelled_lines").over(Window.partitionBy())
    return (counted.withColumn("_year_lines", total)
            .where(F.col("_cancelled"))
            .select("CANCELLED_RSN_DESC", "cancelled_lines",
                    pct("cancelled_lines", "_year_lines", 2).alias("pct_of_all_lines"))
            .orderBy(*desc("cancelled_lines"), *asc("CANCELLED_RSN_DESC")))


CANCELLATION_RATE_BY_REASON_THIS_YEAR_SQL = f"""
WITH {_AS_OF_CTE},
yr AS (SELECT h.* FROM historical h, p WHERE year(FST_PLAN_GI_DT) = year(p.as_of)),
tot AS (SELECT count(*) AS n FROM yr)
SELECT CANCELLED_RSN_DESC, count(*) AS cancelled_lines,
       {_sql_pct('count(*)', 'max(tot.n)', 100)} AS pct_of_all_lines
FROM yr, tot
WHERE CANCELLED_FL = 'YES'
GROUP BY CANCELLED_RSN_DESC
ORDER BY cancelled_lines DESC NULLS LAST, CANCELLED_RSN_DESC NULLS LAST
"""


# ------------------------------------------------------------------- on time

def on_time_rate_last_month(historical: DataFrame, as_of=None) -> DataFrame:
    """On-time rate of last month's shipped lines, any type or status (one row)."""
    start, end = periods.last_month(_as_of(as_of))
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start, end))
            .agg(on_time_pct().alias("on_time_rate_pct")))


_ON_TIME = _sql_pct("count(*) FILTER (WHERE FST_ACTL_SHIP_DT <= CUST_REQ_DELV_DT)", "count(FST_ACTL_SHIP_DT)")

ON_TIME_RATE_LAST_MONTH_SQL = f"""
WITH {_AS_OF_CTE}
SELECT {_ON_TIME} AS on_time_rate_pct
FROM historical, p
WHERE {_LM}
"""


def on_time_month_over_month(historical: DataFrame, as_of=None) -> DataFrame:
    """On-time rate per GI month from the previous month on (future months included)."""
    start, _ = periods.last_month(_as_of(as_of))
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start))
            .groupBy(periods.month_of("FST_PLAN_GI_DT").alias("month"))
            .agg(on_time_pct().alias("on_time_rate_pct"))
            .orderBy(*asc("month")))


ON_TIME_MONTH_OVER_MONTH_SQL = f"""
WITH {_AS_OF_CTE}
SELECT CAST(date_trunc('month', FST_PLAN_GI_DT) AS DATE) AS month, {_ON_TIME} AS on_time_rate_pct
FROM historical, p
WHERE FST_PLAN_GI_DT >= CAST(date_trunc('month', p.as_of) - INTERVAL 1 MONTH AS DATE)
GROUP BY 1
ORDER BY 1 NULLS LAST
"""


def worst_dc_on_time_this_quarter(historical: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """On-time rate for every DC over the trailing quarter, worst first."""
    start = periods.trailing_months_start(_as_of(as_of), months)
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start))
            .groupBy("PLNT_CD", "PLNT_NM")
            .agg(on_time_pct().alias("on_time_rate_pct"))
            .orderBy(*asc("on_time_rate_pct", "PLNT_CD", "PLNT_NM")))


WORST_DC_ON_TIME_THIS_QUARTER_SQL = f"""
WITH {_AS_OF_CTE}
SELECT PLNT_CD, PLNT_NM, {_ON_TIME} AS on_time_rate_pct
FROM historical, p
WHERE {_T3M}
GROUP BY PLNT_CD, PLNT_NM
ORDER BY on_time_rate_pct NULLS LAST, PLNT_CD NULLS LAST, PLNT_NM NULLS LAST
"""


def late_gi_investigation(historical: DataFrame, as_of=None, days: int = 60, min_lines: int = 5,
                          k: int = 20) -> DataFrame:
    """DC and GI-week combinations with the worst on-time rate over the last ``days`` days."""
    start = _as_of(as_of) - dt.timedelta(days=days)
    return (historical.where(periods.in_range("FST_PLAN_GI_DT", start))
            .groupBy("PLNT_CD", "PLNT_NM", periods.week_start("FST_PLAN_GI_DT").alias("week"))
            .agg(F.count(F.lit(1)).alias("lines"), on_time_pct().alias("on_time_rate_pct"))
            .where(F.col("lines") >= min_lines)
            .orderBy(*asc("on_time_rate_pct", "PLNT_CD", "week", "PLNT_NM"))
            .limit(k))


LATE_GI_INVESTIGATION_SQL = f"""
WITH {_AS_OF_CTE}
SELECT PLNT_CD, PLNT_NM, CAST(date_trunc('week', FST_PLAN_GI_DT) AS DATE) AS week, count(*) AS lines,
       {_ON_TIME} AS on_time_rate_pct
FROM historical, p
WHERE FST_PLAN_GI_DT >= CAST(p.as_of - INTERVAL 60 DAY AS DATE)
GROUP BY PLNT_CD, PLNT_NM, 3
HAVING count(*) >= 5
ORDER BY on_time_rate_pct NULLS LAST, PLNT_CD NULLS LAST, week NULLS LAST, PLNT_NM NULLS LAST
LIMIT 20
"""


def etd_by_lane(historical: DataFrame) -> DataFrame:
    """Actual-versus-planned ship delay and late share per lane over shipped history."""
    delay = F.datediff(F.col("FST_ACTL_SHIP_DT"), F.col("FST_PLAN_GI_DT"))
    return (historical.where(F.col("FST_ACTL_SHIP_DT").isNotNull())
            .groupBy("CUST_SEG_CD", "PLNT_CD")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.round(F.avg(delay), 1).alias("avg_days_actual_vs_planned"),
                 count_if(F.col("LATE_FL_MAD_IND") == "YES").alias("_late"))
            .select("CUST_SEG_CD", "PLNT_CD", "order_lines", "avg_days_actual_vs_planned",
                    pct("_late", "order_lines").alias("pct_late"))
            .orderBy(*desc("pct_late"), *asc("CUST_SEG_CD", "PLNT_CD")))


ETD_BY_LANE_SQL = """
WITH g AS (
  SELECT CUST_SEG_CD, PLNT_CD, count(*) AS order_lines,
         CAST(sum(FST_ACTL_SHIP_DT - FST_PLAN_GI_DT) AS HUGEINT) AS s,
         count(*) FILTER (WHERE LATE_FL_MAD_IND = 'YES') AS late
  FROM historical WHERE FST_ACTL_SHIP_DT IS NOT NULL
  GROUP BY CUST_SEG_CD, PLNT_CD)
SELECT CUST_SEG_CD, PLNT_CD, order_lines,
       sign(s) * ((2 * 10 * abs(s) + order_lines) // (2 * order_lines)) / 10.0 AS avg_days_actual_vs_planned,
       ((2000 * late + order_lines) // (2 * order_lines)) / 10.0 AS pct_late
FROM g
ORDER BY pct_late DESC NULLS LAST, CUST_SEG_CD NULLS LAST, PLNT_CD NULLS LAST
"""


def cut_share_in_allocation_weeks(historical: DataFrame, dim_product: DataFrame, allocation: DataFrame,
                                  as_of=None, months: int = 3) -> DataFrame:
    """Per DC and GI month of the trailing quarter: cut cases, and the share of them on lines whose
    parent was on allocation at any time in the line's goods-issue week.

    This attributes cuts to allocation by week rather than by the exact day,
    the grain at which allocation status drives cut reasons. The allocation
    flags are aggregated to one row per (parent, week) before the join.
    """
    start = periods.trailing_months_start(_as_of(as_of), months)
    lines = (historical.where(periods.in_range("FST_PLAN_GI_DT", start) & (F.col("CUT_QTY") > 0))
             .select("PLNT_CD", "MATERIAL", "FST_PLAN_GI_DT", "CUT_QTY"))
    parents = dim_product.groupBy(F.col("material").alias("_m")).agg(F.min("material_parent_cd").alias("_parent"))
    flags = allocation_weeks(allocation).select(F.col("PARENT_CODE").alias("_p"), F.col("week").alias("_w"),
                                                F.col("on_allocation").alias("_on"))
    joined = (lines.join(parents, lines["MATERIAL"] == parents["_m"], "left")
              .withColumn("_week", periods.week_start("FST_PLAN_GI_DT")))
    joined = joined.join(flags, (joined["_parent"] == flags["_p"]) & (joined["_week"] == flags["_w"]), "left")
    on_alloc = F.coalesce(F.col("_on"), F.lit(False))
    return (joined.groupBy("PLNT_CD", periods.month_of("FST_PLAN_GI_DT").alias("month"))
            .agg(F.sum("CUT_QTY").alias("cut_cases"),
                 F.sum(F.when(on_alloc, F.col("CUT_QTY")).otherwise(F.lit(0.0))).alias("cut_cases_on_allocation"))
            .withColumn("pct_on_allocation", pct("cut_cases_on_allocation", "cut_cases"))
            .orderBy(*asc("PLNT_CD", "month")))


CUT_SHARE_IN_ALLOCATION_WEEKS_SQL = f"""
WITH {_AS_OF_CTE},
f AS (SELECT PARENT_CODE, CAST(date_trunc('week', CALENDAR_DT) AS DATE) AS week,
             bool_or(coalesce(ALLOC_STATUS = 'On Allocation', false)) AS on_allocation
      FROM allocation GROUP BY 1, 2),
d AS (SELECT material, min(material_parent_cd) AS parent FROM dim_product GROUP BY material),
l AS (SELECT h.PLNT_CD, CAST(date_trunc('month', h.FST_PLAN_GI_DT) AS DATE) AS month, h.CUT_QTY,
             coalesce(f.on_allocation, false) AS on_alloc
      FROM historical h CROSS JOIN p
      LEFT JOIN d ON d.material = h.MATERIAL
      LEFT JOIN f ON f.PARENT_CODE = d.parent AND f.week = CAST(date_trunc('week', h.FST_PLAN_GI_DT) AS DATE)
      WHERE h.CUT_QTY > 0 AND {_T3M.replace('FST_PLAN_GI_DT', 'h.FST_PLAN_GI_DT')})
SELECT PLNT_CD, month, sum(CUT_QTY) AS cut_cases,
       sum(CASE WHEN on_alloc THEN CUT_QTY ELSE 0 END) AS cut_cases_on_allocation,
       {_sql_pct("sum(CASE WHEN on_alloc THEN CUT_QTY ELSE 0 END)", "sum(CUT_QTY)")} AS pct_on_allocation
FROM l GROUP BY PLNT_CD, month
ORDER BY PLNT_CD NULLS LAST, month NULLS LAST
"""


def late_shipment_rate_by_lane_week(historical: DataFrame, as_of=None, weeks: int = 8, min_lines: int = 1) -> DataFrame:
    """Share of shipped lines flagged late (stored flag 'YES') per lane and GI week, over the
    ``weeks`` whole weeks before as_of's week.

    Lanes are (CUST_SEG_CD, PLNT_CD); groups with fewer than ``min_lines`` shipped
    lines are dropped; worst first.
    """
    end = periods.monday_on_or_before(_as_of(as_of))
    start = end - dt.timedelta(days=7 * weeks)
    shipped = historical.where(periods.in_range("FST_PLAN_GI_DT", start, end) & F.col("FST_ACTL_SHIP_DT").isNotNull())
    return (shipped.groupBy("CUST_SEG_CD", "PLNT_CD", periods.week_start("FST_PLAN_GI_DT").alias("week"))
            .agg(F.count(F.lit(1)).alias("shipped_lines"),
                 count_if(F.col("LATE_FL_MAD_IND") == "YES").alias("late_lines"))
            .where(F.col("shipped_lines") >= min_lines)
            .withColumn("late_pct", pct("late_lines", "shipped_lines"))
            .orderBy(*desc("late_pct"), *asc("CUST_SEG_CD", "PLNT_CD", "week")))


LATE_SHIPMENT_RATE_BY_LANE_WEEK_SQL = f"""
WITH {_AS_OF_CTE}
SELECT CUST_SEG_CD, PLNT_CD, CAST(date_trunc('week', FST_PLAN_GI_DT) AS DATE) AS week, count(*) AS shipped_lines,
       count(*) FILTER (WHERE LATE_FL_MAD_IND = 'YES') AS late_lines,
       {_sql_pct("count(*) FILTER (WHERE LATE_FL_MAD_IND = 'YES')", "count(*)")} AS late_pct
FROM historical, p
WHERE FST_ACTL_SHIP_DT IS NOT NULL
  AND FST_PLAN_GI_DT >= CAST(date_trunc('week', p.as_of) - INTERVAL 56 DAY AS DATE)
  AND FST_PLAN_GI_DT < CAST(date_trunc('week', p.as_of) AS DATE)
GROUP BY 1, 2, 3
ORDER BY late_pct DESC NULLS LAST, CUST_SEG_CD NULLS LAST, PLNT_CD NULLS LAST, week NULLS LAST
"""


def delivery_measures_check(historical: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per measure, history lines checked and those whose stored value disagrees with the line's outcome.

    Cancelled and rejected lines deliver nothing, cut lines something up to the ordered
    quantity, others all of it; values are quantity times list price, for known materials.
    """
    prices = dim_product.groupBy("material").agg(F.min("list_price").alias("_price"))
    lines = historical.join(prices, historical.MATERIAL == prices.material, "left")
    ordered, delivered = F.col("ORDR_QTY"), F.col("DELV_QTY")
    off = lambda a, b, by: F.coalesce(F.abs(a - b) >= by, F.lit(True))
    lost = (F.col("CANCELLED_FL").eqNullSafe("YES")) | F.col("RJCTN_RSN_PRIM_CD").isNotNull()
    cut = F.coalesce((delivered < -1e-6) | (delivered > ordered + 1e-6), F.lit(True))
    late = F.when(F.col("FST_ACTL_SHIP_DT") > F.col("FST_PLAN_GI_DT"), "YES").otherwise("NO")
    priced = F.col("_price").isNotNull()
    wrong = {
        "DELV_QTY": F.when(lost, off(delivered, F.lit(0.0), 1e-6)).when(F.col("CUT_RSN_PRIM_CD").isNotNull(), cut)
        .otherwise(off(delivered, ordered, 1e-6)),
        "CUT_QTY": off(F.col("CUT_QTY"), ordered - delivered, 1e-6),
        "ORDR_VAL": priced & off(F.col("ORDR_VAL"), ordered * F.col("_price"), 0.01),
        "DELV_VAL": priced & off(F.col("DELV_VAL"), delivered * F.col("_price"), 0.01),
        "LATE_FL_MAD_IND": ~F.col("LATE_FL_MAD_IND").eqNullSafe(late),
    }
    rows = lines.agg(*[F.struct(F.lit(name).alias("measure"), count_if(priced if "VAL" in name else F.lit(True)).alias("checked_lines"),
                                count_if(bad).alias("mismatched_lines")).alias(name) for name, bad in wrong.items()])
    return rows.select(F.inline(F.array(*wrong)))


def explain_fill_rate_change(historical: DataFrame, as_of) -> DataFrame:
    """What every combination of DC, customer and brand added to last month's change in unit fill rate, in points.

    A null stands for all values of its column, so there are eight groupings, down to one row for everything; the
    contributions of each grouping add up to the whole change. A group contributes by how much more or less it
    got delivered than the earlier month's overall rate gives, so a shift of orders to a badly served group
    shows as well. Lines are added up per full combination once, and the groupings are made of those sums.
    """
    start, end = periods.last_month(as_of)
    later, keys = F.col("FST_PLAN_GI_DT") >= F.lit(start), ["PLNT_CD", "KEY_CUST_NUM", "REGN_BRND_DESC"]
    sums = {"ordered_e": (~later, "ORDR_QTY"), "delivered_e": (~later, "DELV_QTY"), "ordered_l": (later, "ORDR_QTY"), "delivered_l": (later, "DELV_QTY")}
    groups = (historical.where(standard_lines() & periods.in_range("FST_PLAN_GI_DT", periods.add_months(start, -1), end))
              .groupBy(*keys).agg(*[F.sum(F.when(month, F.col(c)).otherwise(0.0)).alias(name) for name, (month, c) in sums.items()]))
    whole = groups.agg(F.struct(*[F.sum(name).alias(name) for name in sums])).scalar()
    rows = groups.cube(*keys).agg(*[F.sum(name).alias(name) for name in sums]).withColumn("whole", whole)
    rate = F.try_divide("whole.delivered_e", "whole.ordered_e")
    deviation = lambda m: F.try_divide(100 * (F.col(f"delivered_{m}") - rate * F.col(f"ordered_{m}")), f"whole.ordered_{m}")
    return rows.select(*keys, *sums, F.round(deviation("l") - deviation("e"), 4).alias("contribution_pts"))


EXPLAIN_FILL_RATE_CHANGE_SQL = """
WITH months AS (
  SELECT date_trunc('month', max(as_of_date)) AS this, this - INTERVAL 1 MONTH AS l, this - INTERVAL 2 MONTH AS e FROM atp_snapshot),
lines AS (
  SELECT h.*, FST_PLAN_GI_DT >= l AS late FROM historical h, months
  WHERE CANCELLED_FL = 'NO' AND ORDR_TYPE_DESC = 'Standard' AND FST_PLAN_GI_DT >= e AND FST_PLAN_GI_DT < this),
whole AS (
  SELECT sum(ORDR_QTY) FILTER (NOT late) AS oe, sum(DELV_QTY) FILTER (NOT late) AS de, sum(ORDR_QTY) FILTER (late) AS ol FROM lines),
sums AS (
  SELECT PLNT_CD, KEY_CUST_NUM, REGN_BRND_DESC,
         coalesce(sum(ORDR_QTY) FILTER (NOT late), 0) AS ordered_e, coalesce(sum(DELV_QTY) FILTER (NOT late), 0) AS delivered_e,
         coalesce(sum(ORDR_QTY) FILTER (late), 0) AS ordered_l, coalesce(sum(DELV_QTY) FILTER (late), 0) AS delivered_l
  FROM lines GROUP BY CUBE (PLNT_CD, KEY_CUST_NUM, REGN_BRND_DESC))
SELECT sums.*, round(100 * (delivered_l - de / nullif(oe, 0) * ordered_l) / nullif(ol, 0)
                     - 100 * (delivered_e - de / nullif(oe, 0) * ordered_e) / nullif(oe, 0), 4) AS contribution_pts
FROM sums, whole
"""
