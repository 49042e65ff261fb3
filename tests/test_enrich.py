"""Calendars, labels and enrichment against DuckDB statements and hand-computed cases."""

import datetime as dt

import pytest
from orderlens.functions import labels
from orderlens.operators import enrich
from orderlens.plans import jobs


def test_labels_of_new_year_day(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    row = df.select(labels.yr_wk_label("d"), labels.calweek("d"), labels.yr_mo_label("d"), labels.fiscper("d"),
                    labels.mo_yr_label("d")).first()
    assert tuple(row) == ("2022_wk52", "202252", "2023_01", "2023001", "1/2023")


def test_forward_weeks_zero_gives_no_rows(spark, sf0001):
    assert jobs.forward_week_grid(spark, sf0001, weeks=0).count() == 0


def test_unused_codes_are_listed(spark):
    schemas = {"historical": "CUT_RSN_PRIM_CD CUT_RSN_SECO_CD CANCELLED_RSN_CD RJCTN_RSN_PRIM_CD RJCTN_RSN_SECO_CD ORDR_TYPE_CD DELV_HDR_BLK_CD",
               "shipments": "Rj DELIVERY_BLOCK_CD BILLING_BLOCK_CD CREDIT_BLOCK_CD", "allocation": "KC"}
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns.split())) for name, columns in schemas.items()}
    tables["shipments"] = spark.createDataFrame([("ZA", "01", None, "C9"), ("ZA", "za", None, None)], tables["shipments"].schema)
    got = {(r.domain, r.code): r.uses for r in enrich.code_usage(tables).collect()}
    assert len(got) == 26 and {k: n for k, n in got.items() if n} == {("rejection", "ZA"): 2, ("delivery_block", "01"): 1}
