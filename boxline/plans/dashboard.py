"""Recompute the dashboard panels from a stored report.

Writes each panel to its own folder and returns all panels in one long
frame: (panel, subject, metric, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators import dashboard as d
from boxline.plans.outputs import RunFolders

LONG_SCHEMA = "panel string, subject string, metric string, value double"


def _long(df: DataFrame, panel: str, subject: str, metrics: list[str]) -> DataFrame:
    return df.select(F.lit(panel).alias("panel"), F.col(subject).cast("string").alias("subject"),
                     F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                 F.col(m).cast("double").alias("value"))
                                        for m in metrics])))


def refresh_dashboard(spark: SparkSession, report_path: str, out_dir: str) -> DataFrame:
    folders = RunFolders(out_dir)
    report = spark.read.parquet(report_path)
    panels = {
        "team_averages": (d.team_averages(report), "team_name",
                          ["avg_points", "avg_reb", "avg_ast", "avg_blk"]),
        "top_scorers": (d.top_scorers(report), "player", ["games", "rank"]),
        "points_distribution": (d.points_distribution(report), "team_name",
                                ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker"]),
        "player_impact": (d.player_impact(report), "player",
                          ["scoring", "rebounding", "assists", "blocks"]),
    }
    longs = []
    for name, (df, subject, metrics) in panels.items():
        path = getattr(folders, name)
        df.write.mode("overwrite").parquet(path)
        longs.append(_long(spark.read.parquet(path), name, subject, metrics))
    out = longs[0]
    for x in longs[1:]:
        out = out.unionByName(x)
    return out
