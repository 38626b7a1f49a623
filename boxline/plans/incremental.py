"""A stored report that is kept current batch by batch.

Newly landed rows are reduced to contributions: a team's greatest listed score in a
game, and the greatest measures of each player's line. A batch stores its
contributions, then recomputes the report rows of the keys it touched from the
contributions of all batches, and stores those rows too. Landed rows are read once,
in their own batch.

Contributions only grow, and the current report takes each key's row from its latest
batch, so a batch applied again, at whatever point the first attempt ended, leaves
the same report. No row comes too late: contributions of every game are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import MEASURES, best_line, player_name
from boxline.operators.report import REPORT_COLUMNS, REPORT_SCHEMA, join_sides_box_scores
from boxline.operators.stat_lines import box_score_rows
from boxline.operators.tracking import Tracked
from boxline.plans.outputs import RunFolders
from boxline.sinks.batches import latest_batch, read_batches, write_batch

KEYS = ["match_id", "team_id"]
LINE_KEYS = ["kind", *KEYS, "player_name"]
CONTRIBUTION_SCHEMA = ("kind string, match_id bigint, team_id bigint, player_name string, points bigint, "
                       "pts bigint, reb bigint, ast bigint, blk bigint")


def contributions(games: DataFrame, stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Side and line contributions of tracked teams, one per team in a games row and per stat line."""
    sides = games.select(F.col("id").alias("match_id"), F.inline(F.array(
        F.struct(F.col("home_team.id").alias("team_id"), F.col("home_team_score").alias("points")),
        F.struct(F.col("visitor_team.id").alias("team_id"), F.col("visitor_team_score").alias("points")))))
    sides = sides.filter(F.col("match_id").isNotNull() & F.col("team_id").isNotNull())
    sides = sides.select(F.lit("side").alias("kind"), "match_id", "team_id",
                         F.lit(None).cast("string").alias("player_name"), "points",
                         *[F.lit(None).cast("bigint").alias(m) for m in MEASURES])
    lines = stat_lines.filter(F.col("game.id").isNotNull() & F.col("team.id").isNotNull()).select(
        F.lit("line").alias("kind"), F.col("game.id").alias("match_id"),
        F.col("team.id").alias("team_id"), player_name().alias("player_name"),
        F.lit(None).cast("bigint").alias("points"), *MEASURES)
    return tracked.keep(sides.unionByName(lines), "team_id")


def reduced(rows: DataFrame) -> DataFrame:
    """The greatest score of each side and the greatest measures of each player's line."""
    return (rows.groupBy(*LINE_KEYS).agg(F.max("points").alias("points"), best_line(*MEASURES).alias("k"))
            .select(*LINE_KEYS, "points", *[F.col(f"k.{m}").alias(m) for m in MEASURES]))


def apply_batch(spark: SparkSession, batch: DataFrame, tracked: Tracked, root: str, batch_id: int) -> None:
    """Store a batch of contributions and the report rows it changes under ``root``."""
    f = RunFolders(root)
    write_batch(reduced(batch), f.contributions, batch_id)
    every = read_batches(spark, f.contributions, CONTRIBUTION_SCHEMA)
    touched = every.filter(F.col("batch") == batch_id)
    # Batches land in the order of the games, more or less: the range lets the scan skip most files.
    low, high = touched.agg(F.min("match_id"), F.max("match_id")).first()
    if low is None:
        return
    known = reduced(every.filter(F.col("match_id").between(low, high)).join(touched.select(*KEYS).distinct(), KEYS, "left_semi"))
    sides = known.filter("kind = 'side'").select(*KEYS, "points")
    lines = known.filter("kind = 'line'").withColumnRenamed("match_id", "game_id").drop("kind", "points")
    fresh = tracked.with_name(join_sides_box_scores(sides, box_score_rows(lines)), "team_id")
    write_batch(fresh.select(*REPORT_COLUMNS), f.report, batch_id)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The current report."""
    return latest_batch(read_batches(spark, RunFolders(root).report, REPORT_SCHEMA), KEYS).select(*REPORT_COLUMNS)


def start_anew(spark: SparkSession, root: str, new_root: str) -> None:
    """Write the current state under ``root`` as one batch under ``new_root``.

    Reads take longer the more batches there are. Now and then, between two runs of a stream,
    this gathers them; the stream then goes on with the new folder and its old progress.
    """
    old, new = RunFolders(root), RunFolders(new_root)
    write_batch(reduced(read_batches(spark, old.contributions, CONTRIBUTION_SCHEMA)), new.contributions, -1)
    write_batch(read_report(spark, root), new.report, -1)


def incremental_report(spark: SparkSession, games: DataFrame, stat_lines: DataFrame,
                       tracked: Tracked, path: str, cutoff: str = "2022-01-01T00:00:00Z") -> DataFrame:
    """Build the report from rows landed before ``cutoff``, store it, merge
    the rows landed at or after it as one batch, and return the stored report."""
    ts = F.to_timestamp(F.lit(cutoff))
    for batch_id, landed in enumerate((F.col("landed_at") < ts, F.col("landed_at") >= ts)):
        apply_batch(spark, contributions(games.filter(landed), stat_lines.filter(landed), tracked), tracked, path, batch_id)
    return read_report(spark, path)
