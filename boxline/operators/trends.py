"""Runs and form over time: scoring streaks and rolling team results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import current_rows, latest, nonblank


def player_scoring_streaks(report: DataFrame, games: DataFrame) -> DataFrame:
    """Per (team, season, player): games led in scoring and the longest run
    of consecutive team games led.

    A team's games are its report rows and its other finished games: one without
    stat lines has no leader and ends a run. They are numbered by (date, match_id) within the season;
    a player's leading rows whose number minus their own rank is constant
    form one run (gaps and islands). The windows are partitioned by team
    and season, so each holds one team's schedule.
    """
    listed = current_rows(games, "season", "date", "status", F.array("home_team.id", "visitor_team.id").alias("teams")).withColumnRenamed("id", "match_id")
    finished = listed.filter("status = 'Final'").select(
        "match_id", "season", "date", F.explode("teams").alias("team_id"), F.lit(None).cast("string").alias("player"))
    reported = report.join(listed, "match_id").select("match_id", "season", "date", "team_id", F.col("best_scorer").alias("player"))
    played = finished.unionByName(reported).groupBy("team_id", "season", "date", "match_id").agg(F.max("player").alias("player"))
    team_w = Window.partitionBy("team_id", "season").orderBy("date", "match_id")
    led = played.withColumn("n", F.row_number().over(team_w)).filter(nonblank(F.col("player")))
    player_w = Window.partitionBy("team_id", "season", "player").orderBy("n")
    islands = led.withColumn("island", F.col("n") - F.row_number().over(player_w))
    runs = islands.groupBy("team_id", "season", "player", "island").agg(F.count(F.lit(1)).alias("run"))
    return (runs.groupBy("team_id", "season", "player")
            .agg(F.sum("run").alias("games_led"), F.max("run").alias("longest_streak")))


def team_rolling_form(games: DataFrame, window: int = 10) -> DataFrame:
    """Each team's form within a season over its last ``window`` finished
    games, as of every finished game: games in the window, wins, and mean
    points for and against. Finished means the latest landing is 'Final'
    with both scores; form starts afresh each season.

    The frame is a bounded rows frame over one team's season in date order,
    so a window partition never holds more than one season's schedule.
    """
    keep = latest("landed_at", "source_file", "status", "date", "season",
                  "home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score")
    flat = games.select("id", "landed_at", "source_file", "status", "date", "season",
                        F.col("home_team.id").alias("home_team_id"),
                        F.col("visitor_team.id").alias("visitor_team_id"),
                        "home_team_score", "visitor_team_score")
    cur = flat.groupBy("id").agg(keep.alias("v")).select("id", "v.*")
    fin = cur.filter((F.col("status") == "Final") & F.col("home_team_score").isNotNull()
                     & F.col("visitor_team_score").isNotNull())
    sides = fin.select(F.col("id").alias("game_id"), "season", "date", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_score").alias("own"),
                 F.col("visitor_team_score").alias("opp")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.col("visitor_team_score").alias("own"),
                 F.col("home_team_score").alias("opp"))))).filter(F.col("team_id").isNotNull())
    w = (Window.partitionBy("team_id", "season").orderBy("date", "game_id")
         .rowsBetween(-(window - 1), Window.currentRow))
    return sides.select(
        "team_id", "season", "game_id", "date",
        F.count(F.lit(1)).over(w).alias("games"),
        F.sum((F.col("own") > F.col("opp")).cast("int")).over(w).cast("bigint").alias("wins"),
        F.avg("own").over(w).alias("avg_points_for"),
        F.avg("opp").over(w).alias("avg_points_against"))
