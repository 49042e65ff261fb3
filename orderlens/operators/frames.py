"""Small DataFrame-level building blocks shared by the jobs.

Each is a thin, named composition of built-in operators, kept here so the
analyses read as the question they answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def at_latest(df: DataFrame, col: str) -> DataFrame:
    """Rows at the table's greatest value of ``col`` (a scalar subquery, no collect)."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Overwrite columns on rows where ``cond`` is true (null is false); the condition is
    evaluated once, before any column it reads is overwritten."""
    cols = df.columns
    marked = df.withColumn("_update_hit", F.coalesce(cond, F.lit(False)))
    new = {c: F.when(F.col("_update_hit"), v).otherwise(F.col(c)) for c, v in assignments.items()}
    return marked.withColumns(new).select(*cols)


def distinct_per_group(df: DataFrame, keys, col: str, out: str = "distinct_values") -> DataFrame:
    """Each row with the number of distinct values of ``col`` in its group, null counting as a value.

    Computed as an aggregate joined back on the keys rather than a window, so a
    large group is combined map-side instead of being gathered in one task.
    """
    keys = list(keys)
    renamed = [F.col(k).alias(f"_group_{i}") for i, k in enumerate(keys)]
    counts = df.groupBy(*renamed).agg(F.count_distinct(F.struct(F.col(col).alias("v"))).alias(out))
    cond = None
    for i, k in enumerate(keys):
        part = F.col(k).eqNullSafe(F.col(f"_group_{i}"))
        cond = part if cond is None else cond & part
    return df.join(counts, cond, "left").drop(*[f"_group_{i}" for i in range(len(keys))])


def row_code(df: DataFrame) -> Column:
    """128 bits that equal rows share: two hashes of all columns by name, nulls marked, in opposite order."""
    columns = [part for name in sorted(df.columns) for part in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *reversed(columns)).alias("b"))
