"""Stored tables of the landing zone, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("teams", "watchlist", "games", "stat_lines", "api_pages", "landed_files")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; later selects and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
