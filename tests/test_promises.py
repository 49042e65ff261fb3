"""Promise dates against a plain loop over the lines, and running totals of a group that fills most ranges."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from compare_util import assert_same
from orderlens.plans import jobs, promises

DAY = dt.date(2026, 3, 18)


def plain_promises(lines, stock, receipts, packs):
    """lines: (doc, item, material, dc, gi, confirmed, ordered); serves them one group of equal lines at a time."""
    short = defaultdict(list)
    for doc, item, material, dc, gi, confirmed, ordered in lines:
        if confirmed < ordered:
            short[material, dc, gi, doc, item].append(ordered - confirmed)
    out, demand = [], defaultdict(float)
    for (material, dc, gi, doc, item), missing in sorted(short.items()):
        demand[material, dc] += sum(missing)
        date, have = None, stock.get((material, dc), 0.0)
        weeks = sorted((max(week, DAY), cases * packs.get(m, 0)) for m, d, week, cases in receipts if (m, d) == (material, dc))
        for day in sorted({DAY, *(w for w, _ in weeks)}):
            if date is None and have + sum(q for w, q in weeks if w <= day) >= demand[material, dc]:
                date = day
        out += [(doc, item, material, dc, gi, qty, date) for qty in missing]
    return sorted(out, key=repr)


def tables(spark, lines, stock, receipts, packs):
    return (spark.createDataFrame(lines, "Sales_Doc string, Item string, Material string, ShPt string, GI_Date date, Confirmed_Qty double, Order_Quantity double"),
            spark.createDataFrame([(DAY, *key, qty) for key, qty in stock.items() for _ in range(2)] + [(DAY - dt.timedelta(7), "hot", "A", 1e9)], "as_of_date date, material string, dc string, atp_eaches double"),
            spark.createDataFrame(receipts, "material string, dc string, inbound_week date, inbound_qty_cases double"),
            spark.createDataFrame(list(packs.items()), "material string, case_pack_size bigint"))


def test_ties_reversals_and_a_hot_material(spark):
    draw = random.Random(5)
    lines = []
    for n in range(3000):
        material = "hot" if n % 10 else draw.choice(["m1", "m2", "unknown", "unstocked"])
        ordered = draw.randint(1, 9)
        lines.append((f"{draw.randint(1, 300):04}", f"{draw.randint(1, 2)}", material, draw.choice("AAB"), DAY + dt.timedelta(draw.randint(-2, 9)), float(draw.randint(0, ordered)), float(ordered)))
    lines += lines[:50]
    stock = {("hot", "A"): 900.0, ("hot", "B"): 0.0, ("m1", "A"): 20.0, ("m2", "B"): -5.0}
    receipts = [(m, d, DAY + dt.timedelta(7 * week - 7), float(draw.choice([0, 40, -30, 90]))) for m in ("hot", "m1", "m2", "unknown") for d in "AB" for week in range(8)]
    packs = {"hot": 6, "m1": 2, "m2": 3}
    frames = tables(spark, lines, stock, receipts, packs)
    got = sorted((tuple(r) for r in promises.promise_open_orders(*frames).collect()), key=repr)
    expected = plain_promises(lines, stock, receipts, packs)
    assert got == expected and len({r[6] for r in expected}) > 5
    assert promises.promise_open_orders(frames[0].limit(0), *frames[1:]).count() == 0
    assert {r.promise_date for r in promises.promise_open_orders(frames[0], frames[1].limit(0), *frames[2:]).collect()} == {None}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_given_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    assert assert_same(jobs.promise_open_orders(spark, folder), folder, promises.PROMISE_OPEN_ORDERS_SQL, ordered=False) > 0
