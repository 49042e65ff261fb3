"""Keyed sampling and fan-out operators for building test tables at scale.

Nothing here depends on partitioning: draws are keyed hashes
(``functions.draws``), indexes come from a range partitioning plus
per-partition offsets, and exact-size samples rank only one boundary bucket
per group, so no step gathers a whole table or a whole group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import bands, codes, draws
from orderlens.operators.frames import row_code
from orderlens.operators.running import repeat_rows
from orderlens.session import stored

SAMPLE_BUCKETS = 1 << 20
#: Most hashes (8 bytes each) that are sent to every executor.
BROADCAST_HASHES = 1 << 21


def dense_index(df: DataFrame, order_cols, name: str = "_idx", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0..n−1 in ``order_cols`` order, like a distributed zipWithIndex.

    The rows are range-partitioned and sorted on the order columns; each
    partition's row count gives its starting offset (one small row per
    partition, broadcast), and the index inside a partition is a row number
    over that partition only. Ties in the order columns are broken by every
    other column, so equal keys get consecutive indexes. The partitioned rows are
    stored once: range bounds are sampled anew on each run, so counts and rows
    may only come from the same one.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    rest = [F.col(c) for c in df.columns if c not in [o for o in order_cols if isinstance(o, str)]]
    full = [c.asc_nulls_first() for c in order] + [c.asc_nulls_first() for c in rest]
    parts = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*full)) - 1
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_off"))


def with_row_key(df: DataFrame, name: str = "_row_key", chunk: int = 1 << 20) -> DataFrame:
    """Key each row by its values and its number among equal rows, so repeated rows get distinct keys.

    Rows whose hash no other row has get their key where they are read, so no task holds a table of whole rows.
    The others are counted by all columns and expanded again in chunks of at most ``chunk``, so a group of
    copies never meets in one task.
    """
    cols = list(df.columns)
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    shared = stored(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_HASHES else shared.hint("shuffle_hash")
    single = hashed.join(shared, "_hash", "left_anti").select(*cols, F.xxhash64(*cols, F.lit(0).cast("bigint")).alias(name))
    counted = hashed.join(shared, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    pieces = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(chunk).cast("bigint"))))
    copies = pieces.withColumn("_copy", F.explode(F.sequence("_from", F.least("_n", F.col("_from") + chunk) - 1)))
    return single.unionByName(copies.select(*cols, F.xxhash64(*cols, "_copy").alias(name)))


def sample_foreign_keys(df: DataFrame, dim: DataFrame, dim_key: str, seed: int, out: str,
                        key_cols=None) -> DataFrame:
    """Give each row of ``df`` one row of ``dim`` drawn uniformly with replacement.

    The draw depends only on the seed and the row's own values (identical rows
    get the same pick). The dimension is indexed once; each fact row draws an
    index in [0, n) and joins on it, so the join is an equi-join that Spark
    can broadcast or shuffle by size.
    """
    keys = [k for k in (key_cols or df.columns)]
    indexed = dense_index(dim.select(F.col(dim_key).alias(out)).where(F.col(out).isNotNull()), [out], "_fk_idx")
    n = dim.where(F.col(dim_key).isNotNull()).select(F.count(F.lit(1))).scalar()
    pick = F.floor(draws.uniform(seed, out, draws.row_key(*keys)) * n).cast("bigint")
    return df.withColumn("_fk_idx", pick).join(indexed, "_fk_idx", "left").drop("_fk_idx")


def _boundaries(df: DataFrame, seed: int, k, fraction, by, scope, buckets: int, draw: str):
    """Rank rows by a keyed uniform and find, per group, the boundary bucket of an exact-size sample.

    Returns (ranked rows with ``_in``, ``_u``, ``_b``; one row per group with
    ``_edge`` = boundary bucket and ``_rest`` = rows to take from it).
    """
    if (k is None) == (fraction is None):
        raise ValueError("give exactly one of k and fraction")
    cols = list(df.columns)
    inside = F.coalesce(scope, F.lit(False)) if scope is not None else F.lit(True)
    u = F.when(inside, draws.uniform(seed, draw, draws.row_key(*cols)))
    ranked = (df.withColumn("_in", inside).withColumn("_u", u)
              .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int")))
    gkeys = [F.col(c) for c in by]
    counts = ranked.where(F.col("_in")).groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    group_w = Window.partitionBy(*gkeys) if by else Window.partitionBy()
    cum_w = group_w.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_bn").over(cum_w)).withColumn("_n", F.sum("_bn").over(group_w))
    if k is not None:
        target = F.least(F.lit(int(k)), F.col("_n"))
    else:
        target = F.bround(F.col("_n") * F.lit(float(fraction)), 0).cast("bigint")
    edges = (counts.withColumn("_target", target)
             .withColumn("_before", F.col("_cum") - F.col("_bn"))
             .where((F.col("_before") < F.col("_target")) & (F.col("_cum") >= F.col("_target")))
             .select(*by, F.col("_b").alias("_edge"), (F.col("_target") - F.col("_before")).alias("_rest")))
    return ranked, edges


def _attach_edges(ranked: DataFrame, edges: DataFrame, by) -> DataFrame:
    if by:
        # Null is a group like any other, so the keys are compared null-safely.
        renamed = edges.withColumnsRenamed({c: f"_by_{i}" for i, c in enumerate(by)})
        same = [ranked[c].eqNullSafe(renamed[f"_by_{i}"]) for i, c in enumerate(by)]
        return ranked.join(renamed, same, "left").drop(*[f"_by_{i}" for i in range(len(by))])
    edge = edges.select(F.max(F.struct("_edge", "_rest")).alias("_e")).scalar()
    return (ranked.withColumn("_e", edge).withColumn("_edge", F.col("_e._edge"))
            .withColumn("_rest", F.col("_e._rest")).drop("_e"))


def _edge_rank(cols, by) -> Column:
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in cols]
    return F.row_number().over(Window.partitionBy(*[F.col(c) for c in by], F.col("_b")).orderBy(*order))


def flag_exact(df: DataFrame, seed: int, k: int | None = None, fraction: float | None = None, by=None,
               scope: Column | None = None, name: str = "_picked", buckets: int = SAMPLE_BUCKETS,
               draw: str = "sample") -> DataFrame:
    """Mark exactly min(k, n) rows without replacement, overall or per group of ``by``.

    With ``fraction`` the size is round(f × n) per group, halves to even.
    Only rows where ``scope`` holds are candidates; the others keep false.
    Rows are ranked by a keyed uniform of their values. The uniform's bucket
    counts are accumulated per group to find the boundary bucket; rows below it
    are taken as they are and only the boundary bucket is ranked row by row,
    so even a group holding most of the table is never sorted in one task.
    Repeated rows are ranked by occurrence, so a row is drawn at most as often
    as it occurs.
    """
    by = list(by or [])
    cols = list(df.columns)
    ranked, edges = _boundaries(df, seed, k, fraction, by, scope, buckets, draw)
    joined = _attach_edges(ranked, edges, by)
    at_edge = F.coalesce(F.col("_in") & (F.col("_b") == F.col("_edge")), F.lit(False))
    below = F.coalesce(F.col("_in") & (F.col("_b") < F.col("_edge")), F.lit(False))
    edge_rows = joined.where(at_edge).withColumn(name, _edge_rank(cols, by) <= F.col("_rest"))
    other_rows = joined.where(~at_edge).withColumn(name, below)
    return edge_rows.unionByName(other_rows).select(*cols, name)


def sample_exact(df: DataFrame, seed: int, k: int | None = None, fraction: float | None = None,
                 by=None, buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """Exactly min(k, n) rows without replacement, overall or per group of ``by``.

    Equal rows are counted under a short code first, and each copy gets a draw of its own, so a row on a third of
    the table makes up about a third of the sample. Codes are ranked by buckets like the rows of ``flag_exact``;
    only the rows of drawn codes are then read in full, each once, and repeated as often as drawn.
    """
    by = list(by or [])
    coded = df.withColumn("_code", row_code(df))
    copies = repeat_rows(coded.groupBy("_code", *by).agg(F.count("*").alias("_copies")), "_copies", "_copy")
    ranked, edges = _boundaries(copies, seed, k, fraction, by, None, buckets, "sample")
    kept = _attach_edges(ranked, edges, by).where(F.col("_b") <= F.col("_edge"))
    drawn = (kept.withColumn("_pos", _edge_rank(copies.columns, by))
             .where((F.col("_b") < F.col("_edge")) | (F.col("_pos") <= F.col("_rest")))
             .groupBy("_code").agg(F.count("*").alias("_times")))
    rows = (coded.join(drawn, "_code").groupBy("_code")
            .agg(F.any_value(F.struct(*df.columns)).alias("_row"), F.any_value("_times").alias("_times")))
    return repeat_rows(rows, "_times").select("_row.*")


def expand_hierarchy(parents: DataFrame, key: str, name: str, n=3, seed: int = 0, max_draw: int = 9,
                     keep=()) -> DataFrame:
    """Fan each parent out to child rows 1..n that inherit its columns.

    ``n`` is a fixed whole number or ``"draw"`` (1..max_draw per parent from
    the seed and the parent key); n = 0 gives no children. Children get
    ``child_index``, ``child_name`` = name + ' #' + index and ``child_key``, a
    whole number unique over the output that increases with (key, index).
    """
    cols = [key, name, *keep]
    base = parents.select(*cols).distinct()
    if n == "draw":
        count = draws.integer(seed, "fan_out", draws.row_key(key), 1, max_draw + 1)
        width = max_draw
    else:
        count = F.lit(int(n))
        width = max(int(n), 1)
    indexed = dense_index(base.withColumn("_n", count), [key], "_pidx")
    children = indexed.where(F.col("_n") > 0).withColumn("child_index", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return children.select(
        *cols, F.col("child_index").cast("int").alias("child_index"),
        F.concat(F.col(name), F.lit(" #"), F.col("child_index").cast("string")).alias("child_name"),
        (F.col("_pidx") * F.lit(width) + F.col("child_index")).cast("bigint").alias("child_key"))


def group_effect(df: DataFrame, group_cols, seed: int, name: str = "lane_days", lo: float = 2.0,
                 hi: float = 10.0) -> DataFrame:
    """One uniform value on [lo, hi) per group, keyed by the group's values only, plus line counts."""
    key = draws.row_key(*group_cols)
    return (df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("lines"))
            .withColumn(name, F.lit(lo) + F.lit(hi - lo) * draws.uniform(seed, name, key))
            .select(*group_cols, name, "lines"))


def with_group_effect(df: DataFrame, group_cols, seed: int, name: str, lo: float, hi: float) -> DataFrame:
    """Attach the per-group value to every row; computed from the group's values, so no join."""
    return df.withColumn(name, F.lit(lo) + F.lit(hi - lo) * draws.uniform(seed, name, draws.row_key(*group_cols)))


def draw_column(seed: int, name: str, key: Column, kind: str, *params) -> Column:
    """One keyed draw by kind: uniform, integer(lo, hi), bernoulli(p), sparse(p), digits(n),
    normal(mean, sd), lognormal(mu, sigma), gamma(shape, scale), beta(a, b),
    categorical(values[, weights])."""
    if kind == "uniform":
        return draws.uniform(seed, name, key)
    if kind == "integer":
        return draws.integer(seed, name, key, *params)
    if kind == "bernoulli":
        return draws.bernoulli(seed, name, key, *params)
    if kind == "sparse":
        return F.when(draws.bernoulli(seed, f"{name}#gate", key, params[0]), draws.uniform(seed, name, key))
    if kind == "digits":
        return draws.digits(seed, name, key, *params)
    if kind == "normal":
        return draws.normal(seed, name, key, *params)
    if kind == "lognormal":
        return draws.lognormal(seed, name, key, *params)
    if kind == "gamma":
        return draws.gamma(seed, name, key, *params)
    if kind == "beta":
        return draws.beta(seed, name, key, *params)
    if kind == "categorical":
        return draws.categorical(seed, name, key, *params)
    raise ValueError(f"unknown draw kind {kind!r}")


def with_draws(df: DataFrame, key_cols, seed: int, specs: dict) -> DataFrame:
    """Add one keyed draw column per ``specs`` entry (name -> (kind, *params)), keyed by ``key_cols``."""
    key = draws.row_key(*key_cols)
    return df.withColumns({name: draw_column(seed, name, key, spec[0], *spec[1:]) for name, spec in specs.items()})


def with_keyed_draws(df: DataFrame, key_cols, seed: int) -> DataFrame:
    """Uniform, integer, Bernoulli, sparse and 9-digit identifier draws keyed by ``key_cols``."""
    key = draws.row_key(*key_cols)
    return df.withColumns({
        "u": draws.uniform(seed, "u", key),
        "k": draws.integer(seed, "k", key, 1, 25),
        "b": draws.bernoulli(seed, "b", key, 0.3),
        "s": F.when(draws.bernoulli(seed, "s_gate", key, 0.2), draws.uniform(seed, "u2", key)),
        "id9": draws.digits(seed, "id9", key, 9),
    })


def with_distributions(df: DataFrame, key_cols, seed: int, scale_col: str = "ALLOCATED_QTY") -> DataFrame:
    """Normal, lognormal, gamma (two shapes, one zero-inflated), beta and column-scaled gamma draws."""
    key = draws.row_key(*key_cols)
    return df.withColumns({
        "normal": draws.normal(seed, "normal", key, 3.0, 2.0),
        "lognormal": draws.lognormal(seed, "lognormal", key, math.log(12.0), 0.6),
        "gamma2": draws.gamma(seed, "gamma2", key, 2.0, 150.0),
        "gamma04": F.when(draws.bernoulli(seed, "gamma04_zero", key, 0.8), F.lit(0.0))
                    .otherwise(draws.gamma(seed, "gamma04", key, 0.4, 80.0)),
        "beta": draws.beta(seed, "beta", key, 2.0, 8.0),
        "scaled": draws.gamma(seed, "scaled", key, 1.0, 200.0) * F.col(scale_col) / F.lit(100.0),
    })


def with_risk_scores(df: DataFrame, risk: str, key_cols, seed: int) -> DataFrame:
    """Six noisy supply indicators plus tier and status from a risk index in [0, 1].

    Values are clipped to their ranges and rounded to 1 decimal, halves to even.
    """
    key = draws.row_key(*key_cols)
    r = F.col(risk)

    def clipped(name, mean, sd, lo, hi):
        value = draws.normal(seed, name, key, mean, sd)
        return F.bround(F.least(F.greatest(value, F.lit(lo)), F.lit(hi)), 1)

    return df.withColumns({
        "single_source": draws.uniform(seed, "single_source", key) < (F.lit(0.15) + F.lit(0.3) * r),
        "safety_stock_days": clipped("safety_stock_days", F.lit(21.0) - F.lit(12.0) * r, 4.0, 2.0, 45.0),
        "days_of_supply": clipped("days_of_supply", F.lit(30.0) - F.lit(20.0) * r, 6.0, 0.0, 90.0),
        "backorder_score": clipped("backorder_score", F.lit(100.0) * r, 8.0, 0.0, 100.0),
        "forecast_error_pct": clipped("forecast_error_pct", F.lit(15.0) + F.lit(25.0) * r, 5.0, 2.0, 100.0),
        "po_coverage_days": clipped("po_coverage_days", F.lit(25.0) - F.lit(15.0) * r, 5.0, 0.0, 60.0),
        "risk_tier": bands.risk_tier(r),
        "vreport_status": bands.vreport_status(r),
    })


def weighted_categories(df: DataFrame, key: Column, seed: int, biased: Column | None = None,
                        favoured_share: float = 0.75) -> DataFrame:
    """Order type, a gated delivery-block pair (both or neither) and a cut reason that, where
    ``biased`` holds, gives Allocation ``favoured_share`` and the others the rest in proportion."""
    code, desc = draws.gated_pair(seed, "block", key, 0.05, codes.DELIVERY_BLOCK, codes.DELIVERY_BLOCK_WEIGHTS)
    biased = biased if biased is not None else F.lit(False)
    return df.withColumns({
        "order_type": draws.categorical(seed, "order_type", key, [c for c, _ in codes.ORDER_TYPE],
                                        codes.ORDER_TYPE_WEIGHTS),
        "block_cd": code,
        "block_desc": desc,
        "cut_reason": draws.biased_categorical(seed, "cut_reason", key, [c for c, _ in codes.CUT_REASON],
                                               codes.CUT_REASON_WEIGHTS, biased, "ALOC", favoured_share),
    })
