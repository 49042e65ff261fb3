"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def _eq(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = True, tol: float = 1e-9):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(_eq(a, b, tol) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
    return len(got)
