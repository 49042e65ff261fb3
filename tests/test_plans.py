"""Plan checks: analyses stay in the JVM and push their date windows into the scans."""

import pytest

from orderlens.plans import jobs

ANALYSES = [
    "open_orders_for_customer", "fill_rate_by_customer", "why_orders_short", "otif_style_filter", "cut_rate_by_brand",
    "npi_lines_open", "discontinued_with_open_orders", "block_rate_by_code", "customers_most_blocked",
    "historical_fill_rate_by_month", "historical_fill_rate_by_dc_last_month",
    "historical_dollar_fill_rate_by_banner_last_quarter", "lowest_fill_rate_skus_last_month",
    "dc2_fill_rate_drop_investigation", "cuts_by_reason_last_month", "cut_share_from_allocation_last_quarter",
    "cut_trace_recent", "rejection_rate_by_customer_last_quarter", "cancellation_rate_by_reason_this_year",
    "on_time_rate_last_month", "on_time_month_over_month", "worst_dc_on_time_this_quarter", "late_gi_investigation",
    "etd_by_lane", "skus_on_allocation_today", "allocation_consumption_by_group_this_month",
    "customers_over_90pct_allocation", "atp_by_dc_for_sku", "inbound_qty_next_4_weeks", "highest_vulnerability_skus",
    "red_skus_next_two_weeks", "vreport_status_distribution_this_week", "yellow_to_red_movers", "quality_report",
    "decode_check", "fiscal_label_check", "attach_weekly_risk", "allocation_week_flags", "pivot_inventory",
]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
DATED = ["historical_fill_rate_by_dc_last_month", "historical_dollar_fill_rate_by_banner_last_quarter",
         "lowest_fill_rate_skus_last_month", "cuts_by_reason_last_month", "cut_share_from_allocation_last_quarter",
         "cut_trace_recent", "rejection_rate_by_customer_last_quarter", "cancellation_rate_by_reason_this_year",
         "on_time_rate_last_month", "on_time_month_over_month", "worst_dc_on_time_this_quarter",
         "late_gi_investigation"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


@pytest.mark.parametrize("name", DATED)
def test_date_window_reaches_the_scan(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "FST_PLAN_GI_DT" in line]
    assert any("GreaterThanOrEqual(FST_PLAN_GI_DT" in line for line in scans), name
