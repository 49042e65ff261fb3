"""Risk series operators: the clamped fold, bands at their edges, scores and roll-up."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from orderlens.operators import risk, sampling


def test_mean_revert_hand_example(spark):
    weeks = [dt.date(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(5)]
    rows = [("M1", weeks[0], 0.9, 0.2), ("M1", weeks[1], -0.1, 0.2), ("M1", weeks[2], -2.0, 0.2),
            ("M2", weeks[0], 0.1, 0.5), ("M2", weeks[1], None, 0.5), ("M2", weeks[2], 0.0, 0.5)]
    df = spark.createDataFrame(rows, "m string, w date, shock double, base double")
    got = {(r.m, r.w): r.risk_index for r in risk.mean_revert(df, "m", "w", "shock", "base").collect()}
    assert got[("M1", weeks[0])] == pytest.approx(1.0)
    assert got[("M1", weeks[1])] == pytest.approx(0.78)
    assert got[("M1", weeks[2])] == pytest.approx(0.0)
    assert got[("M2", weeks[0])] == pytest.approx(0.6)
    assert got[("M2", weeks[1])] is None
    assert got[("M2", weeks[2])] == pytest.approx(0.5)


def test_risk_scores_moments(spark):
    n = 20_000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"),
                               (F.lit(0.2) + F.lit(0.6) * ((F.col("id") % 1000) / 999.0)).alias("r"))
    out = sampling.with_risk_scores(df, "r", ["k"], 3)
    m = out.agg(F.avg(F.col("backorder_score") - 100 * F.col("r")),
                F.avg(F.col("safety_stock_days") - (21 - 12 * F.col("r"))),
                F.avg(F.col("single_source").cast("int")), F.avg(0.15 + 0.3 * F.col("r")),
                F.min("safety_stock_days"), F.max("safety_stock_days"), F.min("po_coverage_days")).first()
    assert abs(m[0]) <= 0.5 and abs(m[1]) <= 0.3 and abs(m[2] - m[3]) <= 0.02
    assert m[4] >= 2 and m[5] <= 45 and m[6] >= 0


def test_rollup_to_parent_drops_unknown_materials(spark):
    series = spark.createDataFrame([("A", dt.date(2026, 1, 5), 0.2), ("B", dt.date(2026, 1, 5), 0.4),
                                    ("Z", dt.date(2026, 1, 5), 0.9), ("A", dt.date(2026, 1, 12), None)],
                                   "MATERIAL string, WEEK_START_DATE date, risk double")
    products = spark.createDataFrame([("A", "P"), ("B", "P")], "material string, material_parent_cd string")
    got = {r.WEEK_START_DATE: (r.parent_risk, r.materials) for r in risk.rollup_to_parent(series, products).collect()}
    assert got[dt.date(2026, 1, 5)][0] == pytest.approx(0.3) and got[dt.date(2026, 1, 5)][1] == 2
    assert got[dt.date(2026, 1, 12)] == (None, 0)
