"""Loading, CSV round trip, profiling against a brute-force version, gated publishing and batch answers."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import profile
from orderlens.plans import answers, jobs
from orderlens.sources import catalog
from orderlens.sources import tables as tables_io


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_tables_registers_views(spark, sf0001):
    sizes = {r.table_name: (r.row_count, r.column_count) for r in jobs.load_tables(spark, sf0001).collect()}
    assert sizes["shipments"][1] == 93 and sizes["historical"][1] == 57
    assert spark.table("historical").count() == sizes["historical"][0]
    assert dict(spark.table("dim_product").dtypes)["material"] == "string"


def test_csv_round_trip_is_exact(spark, odd):
    out = _scratch()
    sizes = {r.table_name: r.row_count for r in jobs.export_csv(spark, odd, out).collect()}
    for name, df in tables_io.read_tables(spark, odd).items():
        back = tables_io.read_table(spark, f"{out}/{name}.csv", name, "csv")
        assert back.schema == df.schema, name
        assert sizes[name] == df.count()
        assert _multiset(back) == _multiset(df), name


def test_data_dictionary_matches_brute_force(spark, sf0001):
    got = jobs.data_dictionary(spark, sf0001).collect()
    tables = tables_io.read_tables(spark, sf0001)
    expected = []
    for name, df in tables.items():
        pdf = df.toPandas()
        for field in df.schema.fields:
            values = [v for v in pdf[field.name].tolist() if v is not None and v == v]
            example = None
            if values:
                row = df.agg(F.min(f"`{field.name}`").cast("string")).first()[0]
                example = row
            expected.append((name, field.name, field.dataType.simpleString(), example,
                             profile.describe(name, field.name)))
    assert [tuple(r) for r in got] == expected
    by_col = {(r.table_name, r.column_name): r for r in got}
    assert by_col[("shipments", "QA14_ATP_CS")].description == \
        "Available-to-promise stock at distribution center QA14, in cases."
    assert by_col[("shipments", "DIBI")].description == profile.UNDOCUMENTED


def test_publish_refuses_dirty_data(spark, sf0001):
    with pytest.raises(catalog.QualityGateError):
        jobs.publish_tables(spark, sf0001, namespace="refused_ns")
    assert "refused_ns" not in [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]


def test_answer_questions_writes_every_answer(spark, sf001):
    out = _scratch()
    rows = {r.question: r.row_count for r in jobs.answer_questions(spark, sf001, output=out).collect()}
    assert set(rows) == set(answers.QUESTIONS) and len(rows) == 33
    assert rows["historical_fill_rate_by_dc_last_month"] == spark.read.parquet(
        f"{out}/historical_fill_rate_by_dc_last_month").count()


def test_answer_questions_reports_failures_after_running_all(spark, sf001):
    ds = tables_io.Dataset(spark, sf001)
    broken = {n: ds[n] for n in ds.present()}
    broken["vulnerability"] = broken["vulnerability"].drop("STATUS")
    out = _scratch()
    with pytest.raises(answers.QuestionsFailed):
        answers.answer_questions(spark, broken, dt.date(2026, 3, 18), output=out)
    assert os.path.isdir(f"{out}/etd_by_lane")


def test_publish_converges_after_a_lost_catalog_entry(spark, sf0001):
    # a table whose files exist under the namespace but whose catalog entry is gone
    small = {"dim_location": tables_io.Dataset(spark, sf0001)["dim_location"]}
    catalog.publish(spark, small, "rerun_ns")
    location = catalog._namespace_location(spark, "rerun_ns")
    spark.sql("DROP TABLE rerun_ns.dim_location")
    small["dim_location"].write.mode("overwrite").parquet(f"{location}/dim_location")
    out = catalog.publish(spark, small, "rerun_ns").collect()
    assert out[0].row_count == small["dim_location"].count()


def test_apply_comments_on_existing_table(spark, sf0001):
    loc = tables_io.Dataset(spark, sf0001)["dim_location"]
    spark.sql("CREATE NAMESPACE IF NOT EXISTS comment_ns")
    loc.write.mode("overwrite").saveAsTable("comment_ns.dim_location")
    catalog.apply_comments(spark, "comment_ns", "dim_location")
    cols = {c.name: c.description for c in spark.catalog.listColumns("comment_ns.dim_location")}
    assert cols["plnt_cd"] == profile.DOCS[("dim_location", "plnt_cd")]
    assert spark.catalog.getTable("comment_ns.dim_location").description == profile.TABLE_DOCS["dim_location"]


def test_compared_rows_carry_only_their_codes(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "amount long, a_long_column_name string")
    compared = catalog.compare_tables(rows, rows.limit(1))
    assert tuple(compared.first()) == (3, 1, 2, 0)
    assert tuple(catalog.compare_tables(rows, rows.withColumn("amount", F.col("amount").cast("int"))).first()) == (3, 3, 3, 3)
    assert "('a_long_column_name', 'string')" not in compared._jdf.queryExecution().analyzed().toString()
