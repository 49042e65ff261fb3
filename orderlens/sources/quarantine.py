"""Setting aside rows that break quality rules, so that the rest of a dataset can be published.

Under the target folder, ``clean`` is a dataset folder with every table, ``bad`` holds the rows set aside with
the rules they break, and ``quality_report`` is the report over the clean tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.sources.sinks import counted, each_table
from orderlens.sources.tables import read_tables

FACT_TABLES = tuple(dict.fromkeys(rule.table for rule in quality.RULES))


def quarantine(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the clean and the bad rows of every table to ``target``, replacing what was there.

    Returns one row per fact table and set of broken rules: table_name, broken_checks (names joined by
    commas, empty for clean rows) and row_count. Dimension tables pass unchanged and serve all lookups.
    """
    target = target.rstrip("/")

    def split(name: str, df: DataFrame) -> tuple[int, DataFrame | None]:
        clean, part = df, None
        if name in FACT_TABLES:
            judged = quality.with_broken_checks(tables, name)
            bad = f"{target}/bad/{name}.parquet"
            judged.where("broken_checks != ''").write.mode("overwrite").parquet(bad)
            part = (spark.read.schema(judged.schema).parquet(bad).groupBy(F.lit(name).alias("table_name"), "broken_checks")
                    .agg(F.count("*").alias("row_count")))
            clean = judged.where("broken_checks = ''").drop("broken_checks")
        return counted(clean, lambda df: df.write.mode("overwrite").parquet(f"{target}/clean/{name}.parquet")), part

    done = each_table(tables, split)
    clean_rows = [(name, "", rows) for name, (rows, part) in done.items() if part is not None and rows]
    report = quality.quality_report(read_tables(spark, f"{target}/clean", list(tables)))
    report.coalesce(1).write.mode("overwrite").parquet(f"{target}/quality_report")
    out = spark.createDataFrame(clean_rows, "table_name string, broken_checks string, row_count bigint")
    for _, part in done.values():
        out = out.unionByName(part) if part is not None else out
    return out.orderBy("table_name", "broken_checks")
