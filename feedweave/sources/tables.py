"""Tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; selecting ``columns`` here lets the
    Parquet scan read only those columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def scan_users(spark: SparkSession, folder: str) -> DataFrame:
    """All member documents, id and interest tags only."""
    return read_table(spark, folder, "accounts", ["user_id", "tags"])


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """The full stored event history, with no time limit."""
    return read_table(spark, folder, "post_events")
