"""Who the players are, and how their teams do with and without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import current_rows
from boxline.operators.results import finished_sides


def player_directory(stat_lines: DataFrame) -> DataFrame:
    """One row per player id: usual name, number of spellings, latest team and active dates.

    The usual name is the spelling on the most current lines, ties to the smallest.
    Spellings are counted first, so however many lines a player has, few rows per
    player are left for the choice.
    """
    name = F.concat("player.first_name", F.lit(" "), "player.last_name")
    lines = current_rows(stat_lines, F.col("player.id").alias("player_id"), name.alias("spelling"),
                         F.col("team.id").alias("team_id"), F.col("game.date").alias("date")).where("player_id IS NOT NULL")
    on_team = F.max(F.when(F.col("date").isNotNull() & F.col("team_id").isNotNull(), F.struct("date", "id", "team_id")))
    spellings = lines.groupBy("player_id", "spelling").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), on_team.alias("on_team"))
    usual = F.min(F.when(F.col("spelling").isNotNull(), F.struct((-F.col("rows")).alias("order"), "spelling")))
    return spellings.groupBy("player_id").agg(
        usual["spelling"].alias("player_name"), F.count("spelling").alias("spellings"), F.max("on_team")["team_id"].alias("team_id"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def team_record_with_player(games: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """Per season, team and player: the team's results in games the player played and in those missed.

    Missed games are what is left of the team's season, so players are never paired with
    games they were not in.
    """
    sides = finished_sides(games).select("season", "team_id", "game_id", (F.col("margin") > 0).cast("long").alias("won"), "margin")
    played = (current_rows(stat_lines, F.col("game.id").alias("game_id"), F.col("team.id").alias("team_id"),
                           F.col("player.id").alias("player_id"), "min")
              .where("min IS NOT NULL AND player_id IS NOT NULL").select("game_id", "team_id", "player_id").distinct())
    figures = [F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"), F.sum("margin").alias("margin")]
    team = sides.groupBy("season", "team_id").agg(*figures)
    player = sides.join(played, ["game_id", "team_id"]).groupBy("season", "team_id", "player_id").agg(*figures)
    w, t = player.alias("w"), team.alias("t")
    both = w.join(t, F.col("w.season").eqNullSafe(F.col("t.season")) & (F.col("w.team_id") == F.col("t.team_id")))
    missed = F.col("t.games") - F.col("w.games")
    return both.select(
        "w.season", "w.team_id", "w.player_id", F.col("w.games").alias("games_with"), F.col("w.wins").alias("wins_with"),
        (F.col("w.margin") / F.col("w.games")).alias("margin_with"), missed.alias("games_without"),
        (F.col("t.wins") - F.col("w.wins")).alias("wins_without"),
        F.when(missed > 0, (F.col("t.margin") - F.col("w.margin")) / missed).alias("margin_without"))
