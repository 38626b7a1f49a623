"""Load current games and player lines into tables that analyses can use as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import current_rows
from boxline.plans.outputs import RunFolders


def checked_lines(stat_lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Current lines with their game's ``season`` and teams, and whether they can be ``loaded``.

    Lines are checked by their ids alone. Whole lines are shuffled once, to meet what was found about them.
    """
    refs = current_rows(stat_lines, *[F.col(f"{c}.id").alias(f"{c}_id") for c in ("game", "team", "player")])
    team = F.col("team_id")
    fits = F.col("player_id").isNotNull() & ((team == F.col("home_team_id")) | (team == F.col("visitor_team_id")))
    found = F.struct("game_id", "season", "home_team_id", "visitor_team_id", F.coalesce(fits, F.lit(False)).alias("loaded"))
    checked = refs.join(sides, "game_id", "left").select("id", found.alias("found"))
    line = F.struct(*[c for c in stat_lines.columns if c != "id"]).alias("line")
    landed = stat_lines.select("id", F.struct("landed_at", "source_file", line).alias("row"))
    return (landed.unionByName(checked, allowMissingColumns=True).repartition("id")
            .groupBy("id").agg(F.max("row")["line"].alias("line"), F.max("found").alias("found")).select("id", "line.*", "found.*"))


def load_warehouse(spark: SparkSession, games: DataFrame, stat_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``games`` and ``lines``, partitioned by season, and ``rejected_lines``.

    Every current game is loaded. A current line is loaded if it names a player, a
    listed game and one of that game's two teams; its season is the game's. All
    other current lines are rejected, so each is in exactly one of the two tables.
    Each load replaces the tables whole, so loading again changes nothing.

    Returns per loaded game ``game_id``, ``season``, and for either side its number of
    lines and the sum of their points (null without any).
    """
    folders = RunFolders(out_dir)
    current = current_rows(games)
    current.hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(folders.games)
    current = spark.read.schema(current.schema).parquet(folders.games)

    sides = current.select(F.col("id").alias("game_id"), "season", F.col("home_team.id").alias("home_team_id"),
                           F.col("visitor_team.id").alias("visitor_team_id"))
    matched = checked_lines(stat_lines, sides)
    matched.write.mode("overwrite").parquet(folders.matched_lines)
    matched = spark.read.schema(matched.schema).parquet(folders.matched_lines)
    matched.where("loaded").drop("loaded").write.mode("overwrite").partitionBy("season").parquet(folders.lines)
    matched.where("NOT loaded").select(*stat_lines.columns).write.mode("overwrite").parquet(folders.rejected_lines)

    home, visitor = (F.col("team.id") == F.col(c) for c in ("home_team_id", "visitor_team_id"))
    loaded = spark.read.schema(matched.drop("loaded").schema).parquet(folders.lines).groupBy("game_id").agg(
        F.count_if(home).alias("home_lines"), F.count_if(visitor).alias("visitor_lines"),
        F.sum(F.when(home, F.col("pts"))).alias("home_pts"), F.sum(F.when(visitor, F.col("pts"))).alias("visitor_pts"))
    none = F.lit(0).cast("long")
    return sides.join(loaded, "game_id", "left").select(
        "game_id", "season", F.coalesce("home_lines", none).alias("home_lines"),
        F.coalesce("visitor_lines", none).alias("visitor_lines"), "home_pts", "visitor_pts")
