"""Named tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows and columns of the named table.

    The scan is lazy: Catalyst prunes it to the columns a query uses and
    pushes filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(tables_dir, name))
