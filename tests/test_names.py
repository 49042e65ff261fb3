"""Unique names against assigning them one row after another."""

import random
from orderlens.plans import jobs

SCHEMA = "ship_to_num string, ship_to_nm string"


def one_by_one(rows):
    """(key, name, unique name) of rows (key, name) in order: the first free of name, name 2, name 3, ..."""
    taken, out = set(), []
    for key, name in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        k, candidate = 1, name
        while name is not None and candidate in taken:
            k += 1
            candidate = f"{name} {k}"
        taken.add(candidate)
        out.append((key, name, candidate))
    return sorted(out, key=repr)


def given(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_given_customers(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/dim_customer.parquet").select("ship_to_num", "ship_to_nm").collect()]
    assert given(jobs.dedupe_names(spark, sf001)) == one_by_one(rows)
