"""Warehouse tables.

A table is addressed by name inside a folder of Parquet tables
(``<tables_dir>/<name>.parquet``), or through the session catalog when no
folder is given.  Reads are lazy, so projections and filters applied later
reach the Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | None, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, or from the catalog."""
    if tables_dir is None:
        return spark.table(name)
    return spark.read.parquet(table_path(tables_dir, name))


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position, as a warehouse table with other names is read."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"names must differ in more than case: {names}")
    return df.toDF(*names)
