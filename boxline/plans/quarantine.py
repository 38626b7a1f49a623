"""Validate stat lines: clean rows to one table, rejected rows with their
reason to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators.stat_lines import classify_stat_lines
from boxline.plans.outputs import RunFolders


def quarantine_stat_lines(spark: SparkSession, stat_lines: DataFrame, games: DataFrame,
                          out_dir: str) -> DataFrame:
    """Write clean rows unchanged to ``clean_lines`` and the others, with their reason,
    to ``rejected_lines``; return the rejected rows."""
    folders = RunFolders(out_dir)
    classified = classify_stat_lines(stat_lines, games)
    classified.filter("reason IS NULL").select(*stat_lines.columns).write.mode("overwrite").parquet(folders.clean_lines)
    rejected = classified.filter("reason IS NOT NULL")
    rejected.write.mode("overwrite").parquet(folders.rejected_lines)
    return (spark.read.schema(rejected.schema).parquet(folders.rejected_lines)
            .select("id", "landed_at", "source_file", "reason"))
