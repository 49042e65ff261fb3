"""Causes of short lines, stock to move, allocation episodes and fill-rate changes."""

import datetime as dt
from collections import defaultdict

import pytest
from orderlens.plans import jobs, promises


def test_contributions_add_up(spark, sf001):
    rows = jobs.explain_fill_rate_change(spark, sf001).collect()
    groupings = defaultdict(list)
    for r in rows:
        groupings[tuple(v is None for v in r[:3])].append(r.contribution_pts)
    (whole,) = groupings.pop((True, True, True))
    assert len(groupings) == 7 and all(abs(sum(g) - whole) <= 5e-5 * (len(g) + 1) for g in groupings.values())


def check_moves(rows):
    """The moves of every material balance, stay within each DC's limits and leave nothing that could still be moved."""
    materials = defaultdict(list)
    for r in rows:
        materials[r.material].append(r)
    assert len({(r.material, r.dc) for r in rows}) == len(rows)
    for sites in materials.values():
        missing = [r.short_eaches - r.stock_eaches for r in sites]
        assert abs(sum(r.moved_eaches for r in sites)) < 1e-6
        assert all(min(0, m) <= r.moved_eaches <= max(0, m) for r, m in zip(sites, missing))
        received = sum(max(0, r.moved_eaches) for r in sites)
        assert received == pytest.approx(min(sum(m for m in missing if m > 0), -sum(m for m in missing if m < 0)))


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_moves_on_given_tables(spark, request, name):
    rows = jobs.rebalance_stock(spark, request.getfixturevalue(name)).collect()
    check_moves(rows)
    assert name == "odd" or any(r.moved_eaches > 0 for r in rows)


def test_moves_with_ties_copies_and_missing_sites(spark):
    day = dt.date(2026, 3, 18)
    stock = [(day, "m", "A", 10.0), (day, "m", "A", 10.0), (day, "m", "B", 10.0), (day - dt.timedelta(1), "m", "C", 99.0), (day, "n", "A", 5.0)]
    lines = [("m", "C", 0.0, 8.0), ("m", "C", 0.0, 8.0), ("m", "D", 1.0, 17.0), ("m", "B", 3.0, 3.0), ("o", "A", 0.0, 4.0)]
    got = promises.rebalance_stock(spark.createDataFrame(lines, "Material string, ShPt string, Confirmed_Qty double, Order_Quantity double"),
                                   spark.createDataFrame(stock, "as_of_date date, material string, dc string, atp_eaches double")).collect()
    check_moves(got)
    assert {(r.material, r.dc): r.moved_eaches for r in got} == {
        ("m", "A"): -10, ("m", "B"): -10, ("m", "C"): 16, ("m", "D"): 4, ("n", "A"): 0, ("o", "A"): 0}
