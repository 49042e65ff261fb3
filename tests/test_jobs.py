"""Small hand-computed cases of single jobs, and what jobs write and refuse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.metrics import money_pct, money_sum
from orderlens.plans import history, jobs
from orderlens.sources import tables as tables_io


def test_money_percentages_round_once(spark):
    rows = [(312499996.0, 1000000000.0), (-312500000.0, 1000000000.0), (1.0, 0.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double").withColumn("k", F.monotonically_increasing_id())
    got = df.groupBy("k").agg(money_pct(money_sum("a"), money_sum("b")).alias("p")).orderBy("k").collect()
    assert [r.p for r in got] == [31.2, -31.3, None, None]


def test_delivery_measures_check(spark):
    day = dt.date(2026, 3, 2)
    schema = ("MATERIAL string, CANCELLED_FL string, RJCTN_RSN_PRIM_CD string, CUT_RSN_PRIM_CD string, ORDR_QTY double, DELV_QTY double, "
              "CUT_QTY double, ORDR_VAL double, DELV_VAL double, FST_ACTL_SHIP_DT date, FST_PLAN_GI_DT date, LATE_FL_MAD_IND string")
    rows = [("m", "NO", None, None, 5.0, 5.0, 0.0, 10.0, 10.0, day, day, "NO"), ("m", "YES", None, None, 5.0, 1.0, 4.0, 10.0, 3.0, None, day, "YES"),
            ("x", "NO", None, "ALOC", 5.0, 2.0, 3.0, 1.0, 1.0, day + dt.timedelta(1), day, "YES")]
    products = spark.createDataFrame([("m", 2.0)], "material string, list_price double")
    got = {r.measure: (r.checked_lines, r.mismatched_lines) for r in history.delivery_measures_check(spark.createDataFrame(rows, schema), products).collect()}
    assert got == {"DELV_QTY": (3, 1), "CUT_QTY": (3, 0), "ORDR_VAL": (2, 0), "DELV_VAL": (2, 1), "LATE_FL_MAD_IND": (3, 1)}


def test_file_paths_and_incomplete_folders(spark, sf0001, tmp_path):
    assert len(tables_io.read_tables(spark, f"file:{sf0001}")) == 9
    tables_io.Dataset(spark, sf0001)["dim_location"].write.parquet(f"{tmp_path}/dim_location.parquet")
    for job in (jobs.load_tables, jobs.export_csv, jobs.data_dictionary):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path))


def test_empty_incident_windows_are_skipped(spark, sf0001):
    checks = {r[0] for r in jobs.inject_and_verify(spark, sf0001, as_of="2030-01-15").collect()}
    assert "late_week" not in checks and checks
