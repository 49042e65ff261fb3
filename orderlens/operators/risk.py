"""Supply-risk series: mean reversion, parent roll-up, risk bands and the forward horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import bands, labels


def mean_revert(df: DataFrame, key: str, time: str, shock: str, baseline: str, keep: float = 0.85,
                lo: float = 0.0, hi: float = 1.0, out: str = "risk_index") -> DataFrame:
    """Per key in time order: level(t) = clamp(keep × level(t−1) + (1 − keep) × baseline + shock(t)).

    The level before the first step is the baseline; a null shock gives a null
    level and the next step restarts from the baseline. The clamp applies at
    every step, so this is a fold, not a window sum: each key's steps are
    gathered into one array (one element per time step, so its length is
    bounded by the calendar, not by the data volume), folded with
    ``aggregate`` and exploded back to rows.
    """
    rest = 1.0 - keep
    steps = (df.groupBy(key)
             .agg(F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(shock).alias("s"))))
                  .alias("_steps"),
                  F.first(baseline, ignorenulls=True).alias("_base")))

    def step(acc, x):
        raw = F.lit(keep) * acc["prev"] + F.lit(rest) * F.col("_base") + x["s"]
        level = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)))
        return F.struct(F.coalesce(level, F.col("_base")).alias("prev"),
                        F.concat(acc["levels"], F.array(level)).alias("levels"))

    init = F.struct(F.col("_base").cast("double").alias("prev"),
                    F.array().cast("array<double>").alias("levels"))
    folded = steps.withColumn("_levels", F.aggregate("_steps", init, step)["levels"])
    return (folded.select(key, F.inline(F.arrays_zip(F.col("_steps.t").alias("t"), F.col("_levels").alias("v"))))
            .select(key, F.col("t").alias(time), F.col("v").alias(out)))


def rollup_to_parent(series: DataFrame, dim_product: DataFrame, key: str = "MATERIAL",
                     time: str = "WEEK_START_DATE", value: str = "risk") -> DataFrame:
    """Unweighted mean of ``value`` per (parent, time); unknown materials are dropped.

    The product side is reduced to one parent per material before the join,
    and the mean is a partial-then-final aggregate.
    """
    parents = dim_product.select(F.col("material").alias("_m"), "material_parent_cd").dropDuplicates(["_m"])
    joined = series.join(parents, series[key] == parents["_m"], "inner")
    return (joined.groupBy("material_parent_cd", time)
            .agg(F.avg(value).alias("parent_risk"), F.count(value).alias("materials")))


def with_risk_bands(df: DataFrame, risk: str = "risk") -> DataFrame:
    """Add ``risk_tier`` and ``vreport_status`` from a risk index column."""
    return df.withColumns({"risk_tier": bands.risk_tier(risk), "vreport_status": bands.vreport_status(risk)})


def project_horizon(vulnerability: DataFrame, weeks: int = 13) -> DataFrame:
    """Observed history plus ``weeks`` projected weeks carried forward from the latest observed week.

    Stored projected rows are ignored. Every row of the table's latest
    observed week W is copied to W + 7h for h = 1..weeks with the offset,
    report week and calendar columns of the new week; materials absent in W
    get no projection.
    """
    observed = vulnerability.where(F.col("HORIZON_OFFSET") == 0)
    if weeks <= 0:
        return observed
    latest = observed.select(F.max("WEEK_START_DATE")).scalar()
    base = observed.where(F.col("WEEK_START_DATE") == latest)
    projected = (base.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
                 .withColumn("_w", F.date_add(F.col("WEEK_START_DATE"), F.col("_h") * 7)))
    new_cols = {
        "WEEK_START_DATE": F.col("_w"),
        "HORIZON_OFFSET": F.col("_h").cast("bigint"),
        "REPORT_WEEK": F.col("WEEK_START_DATE"),
        "CALYEAR": F.year("_w").cast("int"),
        "WEEK_NUM": labels.iso_week("_w"),
        "CALWEEK": (labels.iso_year("_w") * 100 + labels.iso_week("_w")).cast("string"),
        "FISCPER": labels.fiscper("_w"),
    }
    projected = projected.select(*[new_cols.get(c, F.col(c)).alias(c) for c in vulnerability.columns])
    return observed.unionByName(projected)


PROJECT_HORIZON_SQL = """
WITH obs AS (SELECT * FROM vulnerability WHERE HORIZON_OFFSET = 0),
w AS (SELECT max(WEEK_START_DATE) AS w FROM obs),
h AS (SELECT CAST(unnest(range(1, 14)) AS INTEGER) AS h),
proj AS (
  SELECT o.MATERIAL, CAST(o.WEEK_START_DATE + 7 * h.h AS DATE) AS WEEK_START_DATE, CAST(h.h AS BIGINT) AS HORIZON_OFFSET,
         o.WEEK_START_DATE AS REPORT_WEEK, o.STATUS, o.BACKORDER_RISK_SCORE
  FROM obs o, w, h WHERE o.WEEK_START_DATE = w.w)
SELECT MATERIAL, WEEK_START_DATE, HORIZON_OFFSET, REPORT_WEEK, CALYEAR, WEEK_NUM, CALWEEK, FISCPER, STATUS,
       BACKORDER_RISK_SCORE FROM obs
UNION ALL
SELECT MATERIAL, WEEK_START_DATE, HORIZON_OFFSET, REPORT_WEEK, CAST(year(WEEK_START_DATE) AS INTEGER),
       CAST(week(WEEK_START_DATE) AS INTEGER), CAST(isoyear(WEEK_START_DATE) * 100 + week(WEEK_START_DATE) AS VARCHAR),
       printf('%d%03d', year(WEEK_START_DATE), month(WEEK_START_DATE)), STATUS, BACKORDER_RISK_SCORE
FROM proj
"""

PROJECT_HORIZON_COLUMNS = ["MATERIAL", "WEEK_START_DATE", "HORIZON_OFFSET", "REPORT_WEEK", "CALYEAR", "WEEK_NUM",
                           "CALWEEK", "FISCPER", "STATUS", "BACKORDER_RISK_SCORE"]
