"""Keyed draws and samples: moments within tolerance, exact sizes, partition independence."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens.functions import draws
from orderlens.operators import sampling
from orderlens.plans import jobs

N = 200_000


def _frame(spark, n=N, parts=8):
    return spark.range(n, numPartitions=parts).select(F.col("id").cast("string").alias("key"),
                                                      (F.col("id") % 1000).cast("double").alias("ALLOCATED_QTY"))


def _within(mean, expected, sd, n, z=4.0):
    return abs(mean - expected) <= z * sd / math.sqrt(n)


def test_keyed_draws_moments(spark):
    out = sampling.with_keyed_draws(_frame(spark), ["key"], 7)
    r = out.agg(F.avg("u"), F.min("u"), F.max("u"), F.avg("k"), F.avg(F.col("b").cast("int")),
                F.avg(F.col("s").isNotNull().cast("int")), F.countDistinct("k"), F.min("k"), F.max("k"),
                F.min(F.length("id9")), F.max(F.length("id9"))).first()
    assert _within(r[0], 0.5, math.sqrt(1 / 12), N) and 0 < r[1] and r[2] < 1
    assert _within(r[3], 12.5, math.sqrt((24 ** 2 - 1) / 12), N)
    assert _within(r[4], 0.3, math.sqrt(0.21), N)
    assert _within(r[5], 0.2, math.sqrt(0.16), N)
    assert (r[6], r[7], r[8]) == (24, 1, 24)
    assert (r[9], r[10]) == (9, 9)


def test_keyed_draws_ignore_partitioning(spark, sf001):
    a = jobs.keyed_draws(spark, sf001)
    b = spark.createDataFrame(a.rdd.repartition(3), a.schema)
    one = sampling.with_keyed_draws(
        spark.read.parquet(f"{sf001}/allocation.parquet").select(*jobs.ALLOCATION_KEY).repartition(1),
        jobs.ALLOCATION_KEY, jobs.DEFAULT_SEED)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, one.collect())) == sorted(map(tuple, b.collect()))


def test_distribution_moments(spark):
    out = sampling.with_distributions(_frame(spark), ["key"], 11)
    r = out.agg(*[f(c) for c in ("normal", "lognormal", "gamma2", "beta") for f in (F.avg, F.stddev)],
                F.avg("gamma04"), F.avg((F.col("gamma04") == 0).cast("int")), F.min("gamma2"),
                F.min("beta"), F.max("beta"), F.min("lognormal")).first()
    expected = [(3, 2), (14.36, 9.455), (300, 212.1), (0.2, 0.1206)]
    for i, (mean, sd) in enumerate(expected):
        assert _within(r[2 * i], mean, sd, N), (i, r[2 * i])
        assert abs(r[2 * i + 1] - sd) <= 0.03 * sd, (i, r[2 * i + 1])
    assert _within(r[8], 6.4, 30.0, N)
    assert abs(r[9] - 0.8) <= 0.01
    assert r[10] > 0 and 0 < r[11] and r[12] < 1 and r[13] > 0


def test_gamma_small_shape_mean(spark):
    df = _frame(spark).withColumn("g", draws.gamma(3, "g", F.col("key"), 0.4, 80.0))
    mean = df.agg(F.avg("g")).first()[0]
    assert _within(mean, 32.0, math.sqrt(0.4) * 80.0, N)


def test_sample_exact_sizes(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/historical.parquet")
    n = hist.count()
    got = jobs.sample_exact(spark, sf001, k=500)
    assert got.count() == 500
    assert jobs.sample_exact(spark, sf001, k=n + 10).count() == n
    per = jobs.sample_exact(spark, sf001, k=20, by=["PLNT_CD"])
    sizes = {r[0]: r[1] for r in per.groupBy("PLNT_CD").count().collect()}
    groups = {r[0]: r[1] for r in hist.groupBy("PLNT_CD").count().collect()}
    assert sizes == {g: min(20, c) for g, c in groups.items()}
    frac = jobs.sample_exact(spark, sf001, fraction=0.1, by=["PLNT_CD"])
    fsizes = {r[0]: r[1] for r in frac.groupBy("PLNT_CD").count().collect()}
    assert fsizes == {g: round(c * 0.1) for g, c in groups.items() if round(c * 0.1) > 0}


def test_sample_exact_is_a_submultiset_and_repeatable(spark):
    # made-up rows for the test: three copies of one row and distinct others
    rows = [("a", 1.0)] * 3 + [(f"r{i}", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "m string, q double")
    a = sampling.sample_exact(df.repartition(4), 5, k=30)
    b = sampling.sample_exact(df.repartition(1), 5, k=30)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb and len(ra) == 30
    assert sum(1 for r in ra if r == ("a", 1.0)) <= 3
    whole = sampling.sample_exact(df, 5, k=100)
    assert sorted(map(tuple, whole.collect())) == sorted(rows)


def test_sample_foreign_keys(spark, sf001):
    out = jobs.sample_foreign_keys(spark, sf001)
    ships = spark.read.parquet(f"{sf001}/shipments.parquet")
    products = {r[0] for r in spark.read.parquet(f"{sf001}/dim_product.parquet").select("material").collect()}
    rows = out.collect()
    assert len(rows) == ships.count()
    assert all(r.sampled_material in products for r in rows)
    again = sorted(map(tuple, jobs.sample_foreign_keys(spark, sf001).collect()))
    assert again == sorted(map(tuple, rows))


def test_expand_hierarchy_fixed_and_drawn(spark, sf001):
    parents = spark.read.parquet(f"{sf001}/dim_customer.parquet").select(
        "key_cust_num", "key_cust_nm", "cust_seg_cd").distinct().count()
    fixed = jobs.expand_hierarchy(spark, sf001, n=3).collect()
    assert len(fixed) == 3 * parents
    ordered = sorted(fixed, key=lambda r: (r.key_cust_num, r.child_index))
    keys = [r.child_key for r in ordered]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert all(r.child_name == f"{r.key_cust_nm} #{r.child_index}" for r in fixed)
    drawn = jobs.expand_hierarchy(spark, sf001).collect()
    assert all(1 <= r.child_index <= 9 for r in drawn)
    assert jobs.expand_hierarchy(spark, sf001, n=0).count() == 0


def test_group_effect_is_per_group(spark):
    df = spark.range(30_000).select((F.col("id") % 1500).cast("string").alias("CUST_SEG_CD"),
                                    F.lit("QA14").alias("PLNT_CD"))
    out = sampling.group_effect(df, ["CUST_SEG_CD", "PLNT_CD"], 5)
    r = out.agg(F.avg("lane_days"), F.min("lane_days"), F.max("lane_days"), F.count(F.lit(1)), F.sum("lines")).first()
    assert _within(r[0], 6.0, 8 / math.sqrt(12), 1500) and r[1] >= 2 and r[2] < 10
    assert (r[3], r[4]) == (1500, 30_000)
    lines = sampling.with_group_effect(df, ["CUST_SEG_CD", "PLNT_CD"], 5, "lane_days", 2, 10)
    joined = lines.join(out.select("CUST_SEG_CD", F.col("lane_days").alias("g")), "CUST_SEG_CD")
    assert joined.where(F.col("g") != F.col("lane_days")).count() == 0


def test_weighted_category_shares(spark, sf001):
    out = jobs.weighted_category(spark, sf001)
    n = out.count()
    shares = {r[0]: r[1] / n for r in out.groupBy("order_type").count().collect()}
    for code, p in zip(["ZOR", "ZRE", "ZFD", "ZSA", "ZIC"], [0.86, 0.05, 0.04, 0.03, 0.02]):
        assert _within(shares.get(code, 0.0), p, math.sqrt(p * (1 - p)), n), code
    assert out.where(F.col("block_cd").isNull() != F.col("block_desc").isNull()).count() == 0
    blocked = out.where(F.col("block_cd").isNotNull()).count()
    assert _within(blocked / n, 0.05, math.sqrt(0.05 * 0.95), n)
    biased = out.where((F.col("CANCELLED_FL") == "NO") & (F.col("PLNT_CD") == "QB27"))
    m = biased.count()
    if m > 500:
        aloc = biased.where(F.col("cut_reason") == "ALOC").count() / m
        assert _within(aloc, 0.75, math.sqrt(0.75 * 0.25), m)


def test_generic_draw_specs(spark):
    df = _frame(spark, 50_000)
    out = sampling.with_draws(df, ["key"], 2, {"a": ("uniform",), "n": ("normal", 10.0, 2.0),
                                               "c": ("categorical", ["x", "y"], [0.25, 0.75]),
                                               "g": ("gamma", 3.0, 2.0)})
    r = out.agg(F.avg("a"), F.avg("n"), F.avg((F.col("c") == "y").cast("int")), F.avg("g")).first()
    assert _within(r[0], 0.5, math.sqrt(1 / 12), 50_000)
    assert _within(r[1], 10.0, 2.0, 50_000)
    assert _within(r[2], 0.75, math.sqrt(0.1875), 50_000)
    assert _within(r[3], 6.0, math.sqrt(12.0), 50_000)


def test_row_keys_tell_repeated_rows_apart(spark, sf001):
    from orderlens.sources.tables import Dataset
    hist = Dataset(spark, sf001)["historical"]
    r = sampling.with_row_key(hist, chunk=2).agg(F.count(F.lit(1)), F.countDistinct("_row_key")).first()
    assert tuple(r) == (hist.count(), hist.count())


def test_dense_index_is_a_permutation_without_exchange_reuse(spark):
    keys = spark.range(600_000).select((F.col("id") * 7919 % 599_999).alias("k")).dropDuplicates()
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        r = sampling.dense_index(keys, ["k"], "i").agg(F.count(F.lit(1)), F.countDistinct("i"), F.min("i"), F.max("i")).first()
        assert tuple(r) == (599_999, 599_999, 0, 599_998)
    spark.conf.set("spark.sql.exchange.reuse", "true")


def test_sample_keeps_the_null_group(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") % 2 == 0, "a").alias("g"))
    assert {r.g: r["count"] for r in sampling.sample_exact(df, 1, k=5, by=["g"]).groupBy("g").count().collect()} == {"a": 5, None: 5}
    assert sampling.flag_exact(df, 1, k=5, by=["g"]).where("_picked").count() == 10


def test_copies_are_sampled_by_their_share(spark):
    # made-up rows for the test: one row repeated a million times beside half as many distinct ones
    df = spark.range(500_000).selectExpr("cast(id as string) as m").unionAll(spark.range(1_000_000).selectExpr("'hot' as m"))
    got = sampling.sample_exact(df, 3, k=3000).groupBy((F.col("m") == "hot").alias("hot")).count().collect()
    sizes = {r.hot: r["count"] for r in got}
    assert sum(sizes.values()) == 3000 and 1850 < sizes[True] < 2150


def test_row_keys_leave_single_rows_in_place(spark):
    rows = spark.range(0, 1000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"), F.spark_partition_id().alias("part"))
    keyed = sampling.with_row_key(rows).withColumn("now", F.spark_partition_id()).collect()
    assert len({r._row_key for r in keyed}) == 1000 and all(r.part == r.now for r in keyed)
    twice = rows.unionByName(rows.where("id < 10")).unionByName(rows.where("id < 5"))
    copies = rows.withColumn("n", F.explode(F.sequence(F.lit(0), F.when(F.col("id") < 5, 2).when(F.col("id") < 10, 1).otherwise(0))))
    expected = copies.select(F.xxhash64("id", "v", F.lit(0), F.col("n").cast("bigint"))).collect()
    got = sampling.with_row_key(twice.withColumn("part", F.lit(0))).collect()
    assert sorted(r._row_key for r in got) == sorted(r[0] for r in expected)
