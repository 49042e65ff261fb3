"""Quality rules against their DuckDB statements, and one seeded fault per rule."""

import datetime as dt

import pytest

from compare_util import assert_same
from orderlens.operators import quality
from orderlens.plans import jobs

CASES = [
    (jobs.check_non_empty, quality.CHECK_NON_EMPTY_SQL),
    (jobs.check_references, quality.CHECK_REFERENCES_SQL),
    (jobs.check_ordered, quality.CHECK_ORDERED_SQL),
    (jobs.check_identities, quality.CHECK_IDENTITIES_SQL),
    (jobs.check_conditional_rules, quality.CHECK_CONDITIONAL_RULES_SQL),
    (jobs.check_domains, quality.CHECK_DOMAINS_SQL),
    (jobs.check_ranges, quality.CHECK_RANGES_SQL),
    (jobs.check_uniform_status, quality.CHECK_UNIFORM_STATUS_SQL),
    (jobs.quality_report, quality.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, ordered=True)


def test_report_has_34_rules(spark, sf001):
    assert jobs.quality_report(spark, sf001).count() == 34


def test_null_operand_and_mixed_status_are_violations(spark):
    hist = spark.createDataFrame(
        [(10.0, None, 5.0, dt.date(2026, 1, 1), dt.date(2026, 1, 2))],
        "ORDR_QTY double, DELV_QTY double, CUT_QTY double, ORDR_MATL_ALLOC_DT date, FST_PLAN_GI_DT date")
    alloc = spark.createDataFrame(
        [("P1", dt.date(2026, 1, 1), "AM", "G1", None), ("P1", dt.date(2026, 1, 1), "AM", "G2", "On Allocation"),
         ("P2", dt.date(2026, 1, 1), "AM", "G1", None), ("P2", dt.date(2026, 1, 1), "AM", "G2", None)],
        "PARENT_CODE string, CALENDAR_DT date, PERIOD string, CUSTOMER_GROUP string, ALLOC_STATUS string")
    wanted = ("historical_delivered_le_ordered", "historical_cut_identity", "historical_gi_after_order",
              "allocation_status_uniform")
    report = {r.check_name: r.violations for r in quality.run_checks(
        {"historical": hist, "allocation": alloc}, [r for r in quality.RULES if r.name in wanted]).collect()}
    assert report == {"historical_delivered_le_ordered": 1, "historical_cut_identity": 1,
                      "historical_gi_after_order": 0, "allocation_status_uniform": 1}


def test_absent_stock_tables_are_skipped(spark, sf0001):
    from orderlens.sources.tables import Dataset
    ds = Dataset(spark, sf0001)
    tables = {n: ds[n] for n in ds.present() if n not in ("atp_snapshot", "inbound_schedule")}
    names = [r.check_name for r in quality.quality_report(tables).collect()]
    assert len(names) == 34 - 6
    assert "atp_cases_identity" not in names and "inbound_qty" not in names
