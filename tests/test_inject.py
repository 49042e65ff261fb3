"""Incident injection: changed rows follow their rules, other rows stay, and the reports catch it."""

import datetime as dt
from pathlib import Path
from orderlens.plans import jobs
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.tables import Dataset

SEED = 99


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_planting_stores_no_copies_on_the_way(spark, sf0001, tmp_path):
    kept = lambda: {p.name for p in Path(ensure_checkpoint_dir(spark).removeprefix("file:")).rglob("rdd-*")}
    before = kept()
    assert jobs.inject_and_verify(spark, sf0001, str(tmp_path / "planted")).count() > 0
    assert kept() <= before
