"""Publishing tables into a catalog namespace with their descriptions.

Publishing is gated on the quality report: when any rule fails nothing is
written. A missing table is registered before its first row is written, and
every run replaces all rows, so a run that was stopped leaves a managed table
that the next run fills. Published tables can be compared with their source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import profile, quality
from orderlens.operators.frames import row_code
from orderlens.sources.sinks import counted, each_table, write_parquet


class QualityGateError(RuntimeError):
    """Raised when the dataset fails a quality rule and publishing is refused."""


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{namespace}`").collect()
    info = {r[0].strip().lower(): r[1] for r in rows}
    return info["location"].rstrip("/")


def _create_table(spark: SparkSession, full: str, df: DataFrame, partition_by) -> None:
    """Register an empty managed table with the columns of ``df``; no file is written."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet{parts}")


def _replace_table(spark: SparkSession, namespace: str, name: str, df: DataFrame, partition_by) -> int:
    """Make ``df`` the whole content of a table; rows written."""
    full = f"`{namespace}`.`{name}`"
    try:
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            _create_table(spark, full, df, partition_by)
    except Exception as exc:
        if "LOCATION_ALREADY_EXISTS" not in str(exc):
            raise
        # Files that no table owns stand where the table belongs, as when a catalog kept in memory was lost with
        # its session. They may be anyone's, so they aren't deleted: the table is registered over them.
        location = f"{_namespace_location(spark, namespace)}/{name}"
        return counted(df, lambda df: df.write.mode("overwrite").partitionBy(*partition_by).option("path", location)
                       .saveAsTable(f"{namespace}.{name}"))
    there = spark.table(full)
    as_before = [c.name for c in spark.catalog.listColumns(f"{namespace}.{name}") if c.isPartition] == list(partition_by)
    if as_before and sorted(there.dtypes) == sorted(df.dtypes):
        return counted(df.select(*there.columns), lambda df: df.write.insertInto(full, overwrite=True))
    return counted(df, lambda df: df.write.mode("overwrite").partitionBy(*partition_by).saveAsTable(f"{namespace}.{name}"))


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str, docs: Mapping = profile.DOCS,
            table_docs: Mapping = profile.TABLE_DOCS, partition_by: Mapping[str, list] | None = None) -> DataFrame:
    """Create ``namespace`` if missing and replace each table with its rows and comments.

    Returns one row per published table: table_name, row_count, column_count.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")

    def replace(name: str, df: DataFrame) -> int:
        size = _replace_table(spark, namespace, name, df, (partition_by or {}).get(name) or [])
        apply_comments(spark, namespace, name, docs, table_docs)
        return size

    rows = [(name, size, len(tables[name].columns)) for name, size in each_table(tables, replace).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def publish_checked(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str,
                    docs: Mapping = profile.DOCS, partition_by: Mapping[str, list] | None = None,
                    parquet_copy: str | None = None) -> DataFrame:
    """Run every quality rule first; publish only when all pass, else raise and write nothing."""
    report = quality.quality_report(tables)
    failed = [(r.check_name, r.violations) for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise QualityGateError(f"publishing refused, failing rules: {failed}")
    if parquet_copy is not None:
        write_parquet(tables, parquet_copy, partition_by)
    return publish(spark, tables, namespace, docs, partition_by=partition_by)


def apply_comments(spark: SparkSession, namespace: str, table: str, docs: Mapping = profile.DOCS,
                   table_docs: Mapping = profile.TABLE_DOCS) -> None:
    """Store the table description and each documented column's description on an existing table."""
    full = f"`{namespace}`.`{table}`"
    if table_docs.get(table):
        spark.sql(f"COMMENT ON TABLE {full} IS '{_sql_text(table_docs[table])}'")
    for column in spark.table(full).columns:
        text = docs.get((table, column))
        if text:
            spark.sql(f"ALTER TABLE {full} ALTER COLUMN `{column}` COMMENT '{_sql_text(text)}'")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The tables published in ``namespace``."""
    return spark.sql(f"SHOW TABLES IN `{namespace}`").where("not isTemporary")


def preview(spark: SparkSession, namespace: str, table: str, n: int = 10) -> DataFrame:
    """A few rows of a published table."""
    return spark.table(f"`{namespace}`.`{table}`").limit(n)


def compare_tables(source: DataFrame, published: DataFrame) -> DataFrame:
    """One row: source_rows, published_rows, missing_rows (the source has them more often) and extra_rows.

    Rows are equal when all columns are, matched by name and null with null; copies count. Columns of another
    name or type on one side make all rows differ. Both tables are reduced to a code and a count per distinct
    row before they meet, so neither is shuffled whole and copies of a row never gather in one task.
    """
    other = sorted(source.dtypes) != sorted(published.dtypes)
    code = lambda df, kind: df.select(F.lit(kind).alias("kind"), row_code(df).alias("row"))
    mark = lambda df, side: df.select("kind", "row.*", *(F.lit(int(side == s)).cast("bigint").alias(s) for s in ("source", "published")))
    sides = mark(code(source, False), "source").unionByName(mark(code(published, other), "published"))
    both = sides.groupBy("kind", "a", "b").agg(F.sum("source").alias("source"), F.sum("published").alias("published"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return both.agg(total(F.col("source")).alias("source_rows"), total(F.col("published")).alias("published_rows"),
                    total(F.greatest(F.col("source") - F.col("published"), F.lit(0))).alias("missing_rows"),
                    total(F.greatest(F.col("published") - F.col("source"), F.lit(0))).alias("extra_rows"))


def verify_published(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """One row per table of the namespace, of ``tables`` or both, comparing what was published with its source.

    Columns: table_name, source_rows, published_rows, missing_rows and extra_rows. Where a side lacks the
    table, its rows and both differences are null.
    """
    published = {r.tableName for r in list_tables(spark, namespace).collect()}
    out = spark.createDataFrame([], "table_name string, source_rows bigint, published_rows bigint, missing_rows bigint, extra_rows bigint")
    for name in sorted(published | set(tables)):
        if name in published and name in tables:
            part = compare_tables(tables[name], spark.table(f"`{namespace}`.`{name}`"))
        else:
            there = tables[name] if name in tables else spark.table(f"`{namespace}`.`{name}`")
            size, none = F.count("*"), F.lit(None).cast("bigint")
            source, copy = (size, none) if name in tables else (none, size)
            part = there.agg(source.alias("source_rows"), copy.alias("published_rows"), none.alias("missing_rows"), none.alias("extra_rows"))
        out = out.unionByName(part.withColumn("table_name", F.lit(name)))
    return out.orderBy("table_name")
