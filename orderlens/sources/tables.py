"""Reading a dataset folder into DataFrames with their declared schemas.

A dataset folder holds one Parquet file or folder (or one headed CSV) per
table, named after the table. Parquet carries its own types; every column is
still cast to the declared type so that identifiers stay text and counts stay
``bigint`` whatever wrote the file. CSV is always read with the declared
schema, never inferred, so ``000030`` keeps its zeros.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources import schemas

CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "multiLine": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Stock tables that a dataset may lack.
OPTIONAL_TABLES = {"atp_snapshot", "inbound_schedule"}

_DC_COLUMN = re.compile(r"^(?P<dc>[A-Za-z0-9]+)_ATP_EA$")


def _hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that Spark reads it from."""
    return _hadoop_path_exists(spark, path)


def locate_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str] | None:
    """Find ``name`` in ``folder``: returns (path, format) or None when absent."""
    base = folder.rstrip("/")
    for suffix, fmt in ((".parquet", "parquet"), ("", "parquet"), (".csv", "csv")):
        path = f"{base}/{name}{suffix}"
        if path_exists(spark, path):
            return path, fmt
    return None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to their declared types.

    Columns already of the declared type are selected as they are (no alias),
    which keeps the plan free of no-op projections.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise ValueError(f"table is missing declared columns: {missing}")
    if [f.name for f in df.schema.fields] == [f.name for f in schema.fields] and all(
            actual[f.name] == f.dataType for f in schema.fields):
        return df
    return df.select([F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def dcs_from_columns(columns) -> list[str]:
    """The DC list encoded in the wide stock columns of an open-order snapshot."""
    return [m.group("dc") for m in (_DC_COLUMN.match(c) for c in columns) if m and m.group("dc") != "TOTAL"]


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet", dcs=None) -> DataFrame:
    """Read one table from ``path`` with its declared schema."""
    if fmt == "csv":
        if table == "shipments" and dcs is None:
            header = spark.read.option("header", True).csv(path).columns
            dcs = dcs_from_columns(header)
        schema = schemas.schema_for(table, dcs)
        return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))
    raw = spark.read.parquet(path)
    if table == "shipments" and dcs is None:
        dcs = dcs_from_columns(raw.columns)
    return conform(raw, schemas.schema_for(table, dcs))


class Dataset(Mapping):
    """The tables of one dataset folder, read lazily on first use.

    ``dataset["historical"]`` returns the declared-schema DataFrame; absent
    tables raise ``KeyError`` and are reported by ``present()``.
    """

    def __init__(self, spark: SparkSession, folder: str, names=schemas.TABLE_NAMES):
        self.spark = spark
        self.folder = folder
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}
        self._located: dict[str, tuple[str, str] | None] = {}

    def _locate(self, name: str):
        if name not in self._located:
            self._located[name] = locate_table(self.spark, self.folder, name)
        return self._located[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            found = self._locate(name)
            if found is None:
                raise KeyError(f"table {name!r} not found in {self.folder}")
            path, fmt = found
            self._frames[name] = read_table(self.spark, path, name, fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(self.present())

    def __len__(self) -> int:
        return len(self.present())

    def present(self) -> list[str]:
        return [n for n in self._names if self._locate(n) is not None]

    def get(self, name, default=None):
        try:
            return self[name]
        except KeyError:
            return default

    def as_of(self, value=None) -> dt.date:
        """The as-of date of the snapshot: ``value`` if given, else the stock snapshot date."""
        if value is not None:
            return to_date(value)
        return snapshot_date(self)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_date(tables: Mapping[str, DataFrame]) -> dt.date:
    """As-of date recorded in the snapshot tables themselves.

    One aggregate over a small table (parquet footers answer it); the value
    becomes a literal so that later date filters push down to the scans.
    """
    stock = tables.get("atp_snapshot")
    value = stock.agg(F.max("as_of_date")).first()[0] if stock is not None else None
    if value is None:
        raise ValueError("no atp_snapshot date to take the as-of date from; give as_of")
    return value


def read_tables(spark: SparkSession, folder: str, names=schemas.TABLE_NAMES) -> dict[str, DataFrame]:
    """Every table of ``folder`` by name, with declared schemas; only the stock tables may be absent."""
    ds = Dataset(spark, folder, names)
    absent = sorted(set(names) - set(ds.present()) - OPTIONAL_TABLES)
    if absent:
        raise FileNotFoundError(f"{folder} lacks the tables {absent}")
    return {name: ds[name] for name in ds.present()}


def register(tables: Mapping[str, DataFrame]) -> list[str]:
    """Make each table queryable by name, replacing an earlier registration."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read and register every table of ``folder``; one row per table with its size.

    The row counts come from one aggregate per table, unioned into a single
    job; the result has one row per table.
    """
    tables = read_tables(spark, folder)
    register(tables)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
