"""Lead-time estimates beat the lane means on later lines, and follow a plain least-squares fit on small rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs
from orderlens.plans.lead_times import estimate_lead_times

MONDAY = dt.date(2026, 3, 16)
HISTORY = "MATERIAL string, PLNT_CD string, KEY_CUST_NUM string, CUST_SEG_CD string, ORDR_MATL_ALLOC_DT date, FST_ACTL_SHIP_DT date"
OPEN = "Material string, ShPt string, KEY_CUST_NUM string, Created_on date"
RISK = "MATERIAL string, WEEK_START_DATE date, HORIZON_OFFSET bigint, BACKORDER_RISK_SCORE double"


def back(days):
    return MONDAY - dt.timedelta(days)


def test_better_than_lane_means(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    got = jobs.estimate_lead_times(spark, folder)
    history, customers = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("historical", "dim_customer"))
    as_of = spark.read.parquet(f"{folder}/atp_snapshot.parquet").agg(F.max("as_of_date")).first()[0]
    lead = F.datediff("FST_ACTL_SHIP_DT", "ORDR_MATL_ALLOC_DT")
    lanes = (history.where(F.col("FST_ACTL_SHIP_DT") < F.lit(as_of - dt.timedelta(56)))
             .groupBy(F.col("CUST_SEG_CD").alias("segment"), F.col("PLNT_CD").alias("dc")).agg(F.avg(lead).alias("lane_mean")))
    segments = customers.groupBy(F.col("key_cust_num").alias("customer")).agg(F.min("cust_seg_cd").alias("segment"))
    scored = got.where("line_set = 'test'").join(segments, "customer").join(lanes, ["segment", "dc"])
    n, own, mean = scored.agg(F.count("*"), F.avg(F.abs(F.col("estimated_days") - F.col("actual_days"))), F.avg(F.abs(F.col("lane_mean") - F.col("actual_days")))).first()
    assert n >= 500 and own < 0.95 * mean
    sizes = {r.line_set: (r["count"], r.low) for r in got.groupBy("line_set").agg(F.count("*").alias("count"), F.min("estimated_days").alias("low")).collect()}
    assert sizes["open"][0] == spark.read.parquet(f"{folder}/shipments.parquet").count() and min(low for _, low in sizes.values()) >= 0
    assert got.where("estimated_days is null or (line_set = 'open') = (actual_days is not null)").isEmpty()


def test_a_plain_fit(spark):
    draw = np.random.default_rng(3)
    risk = {(m, back(7 * w)): float(draw.integers(0, 100)) for m in "abc" for w in range(20) if (m, w) != ("a", 11)}
    recent = lambda m, day: [risk[m, w] for k in range(5) if (w := day - dt.timedelta(day.weekday() + 7 * k)) in {x for y, x in risk if y == m}]
    lines = []
    for n in range(400):
        material, segment, day = draw.choice(list("abcx")), draw.choice(["s", "t"]), back(int(draw.integers(0, 130)))
        lines.append((str(material), "A", "k" + str(segment), str(segment), day, day + dt.timedelta(int(draw.integers(0, 12)))))
    frames = [spark.createDataFrame(lines + [("a", "A", "ks", "s", back(100), None)], HISTORY),
              spark.createDataFrame([("a", "A", "ks", back(3)), ("b", "B", "ks", back(3)), ("x", "A", "new", back(3))], OPEN),
              spark.createDataFrame([("ks", "s"), ("kt", "t")], "key_cust_num string, cust_seg_cd string"),
              spark.createDataFrame([(m, w, 0, r) for (m, w), r in risk.items()] + [("a", back(0), 2, 1e9)], RISK)]
    learned = [(seg, (ship - day).days, np.mean(recent(m, day)) if recent(m, day) else None) for m, _, _, seg, day, ship in lines if ship < back(56)]
    xy = [(x - np.mean([o for s, _, o in learned if s == seg and o is not None]), y - np.mean([o for s, o, r in learned if s == seg and r is not None])) for seg, y, x in learned if x is not None]
    slope = sum(x * y for x, y in xy) / sum(x * x for x, _ in xy)

    def expected(material, day, segment=None):
        own = [(y, x) for seg, y, x in learned if segment in (None, seg)]
        mean_risk = np.mean([x for _, x in own if x is not None])
        return max(np.mean([y for y, _ in own]) + (slope * (np.mean(recent(material, day)) - mean_risk) if recent(material, day) else 0), 0)

    got = estimate_lead_times(*frames, MONDAY).collect()
    assert [r.estimated_days for r in sorted((r for r in got if r.line_set == "open"), key=lambda r: r.material)] == pytest.approx([expected("a", back(3), "s"), expected("b", back(3)), expected("x", back(3))])
    tests = sorted((r.material, r.order_date, r.actual_days, r.estimated_days) for r in got if r.line_set == "test")
    plain = sorted((m, day, (ship - day).days, expected(m, day, seg)) for m, _, _, seg, day, ship in lines if back(56) <= day < back(28))
    assert [t[:3] for t in tests] == [t[:3] for t in plain] and sum(t[3] for t in tests) == pytest.approx(sum(t[3] for t in plain))
    nothing = estimate_lead_times(frames[0].limit(0), *frames[1:], MONDAY).collect()
    assert [r.estimated_days for r in nothing] == [0.0] * 3
