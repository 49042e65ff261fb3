"""Rows that break rules are set aside, and published tables are compared with their source."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.plans import jobs
from orderlens.sources import catalog
from orderlens.sources import tables as tables_io
from orderlens.sources.quarantine import FACT_TABLES


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_given_tables(spark, request, tmp_path, name):
    folder, target = request.getfixturevalue(name), str(tmp_path)
    summary = jobs.quarantine_bad_rows(spark, folder, target).collect()
    tables, clean = tables_io.read_tables(spark, folder), tables_io.read_tables(spark, f"{target}/clean")
    assert any(r.broken_checks for r in summary) and len({(r.table_name, r.broken_checks) for r in summary}) == len(summary)
    for table, df in tables.items():
        sets = {r.broken_checks: r.row_count for r in summary if r.table_name == table}
        assert clean[table].schema == df.schema
        if table not in FACT_TABLES:
            assert not sets and multiset(clean[table]) == multiset(df)
            continue
        bad = spark.read.parquet(f"{target}/bad/{table}.parquet")
        assert Counter(r.broken_checks for r in bad.collect()) + Counter({"": clean[table].count()}) == Counter(sets)
        assert multiset(clean[table]) + multiset(bad.drop("broken_checks")) == multiset(df)
    # Each rule names as many rows as the report counts; a uniform rule counts groups instead.
    for rule in quality.quality_report(tables).collect():
        rows = sum(r.row_count for r in summary if rule.check_name in r.broken_checks.split(","))
        if rule.check_name == "allocation_status_uniform":
            assert (rows > 0) == (rule.violations > 0)
        elif not rule.check_name.endswith("_has_rows"):
            assert rows == rule.violations, rule.check_name
    failed = [r.check_name for r in spark.read.parquet(f"{target}/quality_report").collect() if not r.passed]
    assert failed == [f"{t}_has_rows" for t in FACT_TABLES if clean[t].isEmpty()]
    again = jobs.quarantine_bad_rows(spark, f"{target}/clean", f"{target}/again").collect()
    assert {r.broken_checks for r in again} == {""}


def test_every_row_of_a_mixed_group_is_bad(spark):
    rows = [("p", None, "AM", None, "g"), ("p", None, "AM", "On Allocation", "g"), ("p", None, "PM", None, "x"), ("q", None, "AM", None, "g"), (None, None, None, "a", "g"), (None, None, None, None, "g")]
    allocation = spark.createDataFrame(rows, "PARENT_CODE string, CALENDAR_DT date, PERIOD string, ALLOC_STATUS string, CUSTOMER_GROUP string").withColumns({"REMAINING_QTY": F.lit(1.0), "PCT_CONSUMED": F.lit(5.0)})
    tables = {"allocation": allocation, "dim_product": spark.createDataFrame([("p",)], "material_parent_cd string"), "dim_customer": spark.createDataFrame([("g",)], "cust_seg_cd string")}
    got = [r.broken_checks for r in quality.with_broken_checks(tables, "allocation").orderBy(F.col("PARENT_CODE").desc_nulls_last(), "PERIOD", "ALLOC_STATUS").collect()]
    uniform = "allocation_status_uniform"
    assert got == ["allocation_parent", uniform, uniform, "allocation_customer_group", *2 * [f"allocation_parent,allocation_period,{uniform}"]]


def test_copies_and_nulls_are_compared(spark):
    rows = [("a", None, 1.0)] * 3 + [(None, "a", 1.0), ("b", "b", None), ("c ", "", 0.5)]
    source = spark.createDataFrame(rows, "x string, y string, z double")
    published = spark.createDataFrame([("a", None, 1.0), ("b", "b", None), ("b", "b", None), ("c", "", 0.5)], source.schema).select("z", "x", "y")
    assert tuple(catalog.compare_tables(source, published).first()) == (6, 4, 4, 2)
    assert tuple(catalog.compare_tables(source, source.repartition(5)).first()) == (6, 6, 0, 0)
    assert tuple(catalog.compare_tables(source, source.drop("z")).first()) == (6, 6, 6, 6)
    assert tuple(catalog.compare_tables(source.limit(0), source.limit(0)).first()) == (0, 0, 0, 0)


def test_publish_what_is_clean_and_verify_it(spark, sf0001, tmp_path):
    published = {r.table_name: r.row_count for r in jobs.publish_clean_tables(spark, sf0001, "clean_ns", f"{tmp_path}/q").collect()}
    spark.sql("CREATE TABLE clean_ns.notes (x INT) USING parquet")
    tables = tables_io.read_tables(spark, sf0001)
    got = {r.table_name: r for r in jobs.verify_published_tables(spark, sf0001, "clean_ns", f"{tmp_path}/look").collect()}
    assert set(got) == {*tables, "notes"} and got["notes"][1:] == (None, 0, None, None)
    for table, df in tables.items():
        bad = spark.read.parquet(f"{tmp_path}/q/bad/{table}.parquet").count() if table in FACT_TABLES else 0
        assert got[table][1:] == (df.count(), published[table], bad, 0)
        assert spark.read.json(f"{tmp_path}/look/{table}").count() == min(10, published[table])
    assert "historical" not in [r.table_name for r in catalog.verify_published(spark, {}, "default").collect()]


def test_a_changed_table_is_replaced(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    for df, parts in ((first, []), (first.where("x = 1"), []), (first.select("y", "x"), ["x"]), (first.withColumn("z", F.lit(1)), [])):
        sizes = catalog.publish(spark, {"changing": df}, "change_ns", partition_by={"changing": parts}).collect()
        assert tuple(sizes[0]) == ("changing", df.count(), len(df.columns))
        assert tuple(catalog.compare_tables(df, spark.table("change_ns.changing")).first())[2:] == (0, 0)
        assert spark.catalog.getTable("change_ns.changing").tableType == "MANAGED"
