"""Read a snapshot of the question bank: one folder or file per table.

A snapshot root holds each table under a path given by a layout pattern. Two
layouts are common: ``{root}/{table}.parquet`` (one Parquet file or folder per
table) and ``{root}/public.{table}/1/*.parquet`` (a database export with one
folder per table). Reads are lazy: only the columns and rows a job uses are
scanned, because every operator selects what it needs and Catalyst prunes the
rest at the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpack.config import REQUIRED_COLUMNS, TABLES

FLAT_LAYOUT = "{root}/{table}.parquet"
EXPORT_LAYOUT = "{root}/public.{table}/1/*.parquet"
# Tables that have another name in a database export.
EXPORT_NAMES = {"app_user": "user"}


class MissingColumnError(ValueError):
    """A snapshot table lacks a column the export reads."""


def table_path(root: str, table: str, layout: str = FLAT_LAYOUT) -> str:
    name = EXPORT_NAMES.get(table, table) if layout == EXPORT_LAYOUT else table
    return layout.format(root=root.rstrip("/"), table=name)


def snapshot_scan(spark: SparkSession, root: str, table: str,
                  layout: str = FLAT_LAYOUT) -> DataFrame:
    """Read every Parquet part of one table; the schema comes from the files."""
    return spark.read.parquet(table_path(root, table, layout))


def check_columns(table: str, df: DataFrame,
                  required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS) -> None:
    """Fail, naming table and column, when ``df`` lacks a column the export uses."""
    have = set(df.columns)
    for column in required.get(table, ()):
        if column not in have:
            raise MissingColumnError(
                f"table {table!r} has no column {column!r}; it has {sorted(have)}")


class Snapshot(Mapping[str, DataFrame]):
    """The snapshot tables, by short name, each a lazy DataFrame.

    Indexing and attribute access both work: ``t["item"]`` and ``t.item``.
    A table may be given as a DataFrame or as a function that reads it; the
    function runs on first access, so a job touches only the tables it uses.
    """

    def __init__(self, tables: Mapping[str, object]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        value = self._tables[name]
        if callable(value):
            value = value()
            self._tables[name] = value
        return value

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """A copy with some tables swapped, e.g. a filtered or streamed one."""
        merged = dict(self._tables)
        merged.update(tables)
        return Snapshot(merged)


def snapshot_catalog(spark: SparkSession, root: str,
                     tables: Iterable[str] = TABLES,
                     layout: str = FLAT_LAYOUT,
                     register: bool = True,
                     check: bool = True,
                     lazy: bool = False) -> Snapshot:
    """Read each table, check the columns the export needs, and register it.

    Each table becomes a temp view under its short name, replacing any earlier
    view of that name, so SQL over the snapshot sees the latest read. With
    ``lazy``, nothing is read or registered until a table is first used.
    """
    def reader(table):
        def read():
            df = snapshot_scan(spark, root, table, layout)
            if check:
                check_columns(table, df)
            if register:
                df.createOrReplaceTempView(table)
            return df
        return read

    readers = {table: reader(table) for table in tables}
    if lazy:
        return Snapshot(readers)
    return Snapshot({table: read() for table, read in readers.items()})


def snapshot_load(spark: SparkSession, root: str,
                  tables: Iterable[str] = TABLES,
                  layout: str = FLAT_LAYOUT) -> DataFrame:
    """Load and register the snapshot and report each table's size.

    One row per table: its short name, the number of rows over all of its
    files (repeats counted) and its number of columns. The counts run as one
    Spark job: the per-table counts are unioned, and each branch reads only
    Parquet metadata. A global count always yields a row, so an empty
    table reports 0.
    """
    catalog = snapshot_catalog(spark, root, tables, layout)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in catalog.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Checking SQL (DuckDB): the same counts over the tables registered as views.

SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name})::BIGINT AS n_rows, "
    f"(SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{name}')::INT "
    f"AS n_columns"
    for name in TABLES)
