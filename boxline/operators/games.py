"""Game listing: sides, latest versions, results and request planning.

A game is listed many times: in the league listing, again in each followed
team's file, as in-play copies with partial scores, and as late backfills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import latest
from boxline.operators.tracking import Tracked

DEFAULT_BASE_URL = "https://api.courtfeed.example/v1"
LATEST_FIELDS = ("season", "status", "home_team_id", "visitor_team_id",
                 "home_team_score", "visitor_team_score")


# ---------------------------------------------------------------------------
# Sides: a team in a game.

def _side(games: DataFrame, side: str, tracked: Tracked) -> DataFrame:
    team = f"{side}_team"
    rows = games.select(F.col("id").alias("match_id"),
                        F.col(f"{team}.id").alias("team_id"),
                        F.col(f"{team}.full_name").alias("team_name"),
                        F.col(f"{team}_score").alias("points"))
    return tracked.keep(rows, "team_id")


def home_sides(games: DataFrame, tracked: Tracked) -> DataFrame:
    """One row per games row whose home team is tracked; nothing collapsed."""
    return _side(games, "home", tracked)


def visitor_sides(games: DataFrame, tracked: Tracked) -> DataFrame:
    """As home_sides for the visitor, recognised by id."""
    return _side(games, "visitor", tracked)


def union_sides(games: DataFrame, tracked: Tracked) -> DataFrame:
    """Home sides followed by visitor sides, repeats kept."""
    return home_sides(games, tracked).unionByName(visitor_sides(games, tracked))


def _both_sides(games: DataFrame) -> DataFrame:
    """(match_id, team_id, points) for home and visitor of every row, one scan."""
    return games.select(
        F.col("id").alias("match_id"),
        F.inline(F.array(
            F.struct(F.col("home_team.id").alias("team_id"),
                     F.col("home_team_score").alias("points")),
            F.struct(F.col("visitor_team.id").alias("team_id"),
                     F.col("visitor_team_score").alias("points")))))


def side_points(games: DataFrame, tracked: Tracked | None) -> DataFrame:
    """(match_id, team_id, points): a team's greatest non-null score over
    every row of the game. ``tracked=None`` keeps every team."""
    sides = _both_sides(games).filter(F.col("team_id").isNotNull())
    if tracked is not None:
        sides = tracked.keep(sides, "team_id")
    return sides.groupBy("match_id", "team_id").agg(F.max("points").alias("points"))


def game_sides(games: DataFrame, tracked: Tracked) -> DataFrame:
    """One row per tracked team per listed game with its greatest score.

    The join that keeps tracked teams also brings their names."""
    return (tracked.named(_both_sides(games), "team_id").groupBy("match_id", "team_id")
            .agg(F.max("team_name").alias("team_name"), F.max("points").alias("points")))


# ---------------------------------------------------------------------------
# Latest version of each game.

def game_latest_version(games: DataFrame) -> DataFrame:
    """One row per game id from its latest landing (greatest landed_at, then
    greatest source_file)."""
    flat = games.select(
        "id", "landed_at", "source_file", "season", "status",
        F.col("home_team.id").alias("home_team_id"),
        F.col("visitor_team.id").alias("visitor_team_id"),
        "home_team_score", "visitor_team_score")
    keep = latest("landed_at", "source_file", *LATEST_FIELDS)
    return (flat.groupBy("id").agg(keep.alias("v"))
            .select("id", *[F.col(f"v.{c}").alias(c) for c in LATEST_FIELDS],
                    F.col("v.landed_at").alias("landed_at"),
                    F.col("v.source_file").alias("source_file")))


def game_status_timeline(games: DataFrame) -> DataFrame:
    """Each game's listed copies, numbered from 1 in landing order.

    Rows that share id, landed_at and source_file are one copy. The last copy
    is the one that ``game_latest_version`` keeps.
    """
    copies = (games.withColumns({"home_team_id": F.col("home_team.id"), "visitor_team_id": F.col("visitor_team.id")})
              .groupBy("id", "landed_at", "source_file").agg(F.max(F.struct(*LATEST_FIELDS)).alias("v")))
    order = Window.partitionBy("id").orderBy("landed_at", "source_file")
    return copies.select("id", F.row_number().over(order).alias("seq"), "landed_at", "source_file",
                         "v.status", "v.home_team_score", "v.visitor_team_score")


def finished_games(games: DataFrame) -> DataFrame:
    """Latest versions with status 'Final' and both scores present."""
    return game_latest_version(games).filter(
        (F.col("status") == "Final")
        & F.col("home_team_score").isNotNull()
        & F.col("visitor_team_score").isNotNull())


def team_results(games: DataFrame) -> DataFrame:
    """(team_id, season, own, opp) once per team per finished game."""
    fin = finished_games(games)
    return fin.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 F.col("home_team_score").alias("own"),
                 F.col("visitor_team_score").alias("opp")),
        F.struct(F.col("visitor_team_id").alias("team_id"),
                 F.col("visitor_team_score").alias("own"),
                 F.col("home_team_score").alias("opp"))))).filter(F.col("team_id").isNotNull())


def team_season_summary(games: DataFrame) -> DataFrame:
    return (team_results(games).groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("own") > F.col("opp")).alias("wins"),
                 F.count_if(F.col("own") < F.col("opp")).alias("losses"),
                 F.sum("own").alias("points_for"),
                 F.sum("opp").alias("points_against")))


def head_to_head_records(games: DataFrame) -> DataFrame:
    fin = finished_games(games).filter(
        F.col("home_team_id").isNotNull() & F.col("visitor_team_id").isNotNull())
    home_a = F.col("home_team_id") < F.col("visitor_team_id")
    a_score = F.when(home_a, F.col("home_team_score")).otherwise(F.col("visitor_team_score"))
    b_score = F.when(home_a, F.col("visitor_team_score")).otherwise(F.col("home_team_score"))
    return (fin.select(F.least("home_team_id", "visitor_team_id").alias("team_a"),
                       F.greatest("home_team_id", "visitor_team_id").alias("team_b"),
                       a_score.alias("a"), b_score.alias("b"))
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
                 F.count_if(F.col("b") > F.col("a")).alias("team_b_wins")))


def conference_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins, losses and rank within (season, conference).

    The rank window is partitioned by season and conference, so each
    partition holds one conference's teams of one season.
    """
    record = (team_results(games).groupBy("season", "team_id")
              .agg(F.count_if(F.col("own") > F.col("opp")).alias("wins"),
                   F.count_if(F.col("own") < F.col("opp")).alias("losses")))
    conf = teams.filter(F.col("conference").isNotNull()).select(
        F.col("id").alias("team_id"), "conference")
    ranked = record.join(conf, "team_id")
    w = Window.partitionBy("season", "conference").orderBy(
        F.desc("wins"), F.asc("losses"), F.asc("team_id"))
    return ranked.select("season", "conference", "team_id", "wins", "losses",
                         F.row_number().over(w).alias("rank"))


def duplicate_game_audit(games: DataFrame) -> DataFrame:
    """Games listed more than once and how many score versions they carry."""
    return (games.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("source_file").alias("sources"),
                 F.countDistinct(F.struct("home_team_score", "visitor_team_score")).alias("score_versions"))
            .filter(F.col("copies") >= 2))


# ---------------------------------------------------------------------------
# Requests of a collection run.

def team_season_games(games: DataFrame, requests: DataFrame) -> DataFrame:
    """(team_id, season, game_id, date, home) for every requested team-season.

    ``requests`` is (team_id, season); it is bounded by the watchlist.
    date is the greatest listed date; home tells whether the team is the
    home team in the game's latest-landed row.
    """
    pairs = (games.select(F.col("id").alias("game_id"), "season",
                          F.inline(F.array(F.struct(F.col("home_team.id").alias("team_id")),
                                           F.struct(F.col("visitor_team.id").alias("team_id")))))
             .join(requests.select("team_id", "season"), ["team_id", "season"], "left_semi")
             .distinct())
    per_game = (games.groupBy(F.col("id").alias("game_id"))
                .agg(F.max("date").alias("date"),
                     F.max_by(F.col("home_team.id"), F.col("landed_at")).alias("home_id")))
    return (pairs.join(per_game, "game_id")
            .select("team_id", "season", "game_id", "date",
                    F.coalesce(F.col("home_id") == F.col("team_id"), F.lit(False)).alias("home")))


def team_game_ids(games: DataFrame, requests: DataFrame) -> DataFrame:
    """A request's distinct game ids in one ascending list (one season's
    schedule of one team, a bounded list)."""
    g = team_season_games(games, requests)
    return (g.groupBy("team_id", "season")
            .agg(F.array_sort(F.collect_list("game_id")).alias("game_ids"),
                 F.count(F.lit(1)).alias("n_games")))


def batch_game_ids(games: DataFrame, requests: DataFrame, size: int = 5) -> DataFrame:
    """Cut each request's ascending game ids into batches of ``size``."""
    g = team_season_games(games, requests)
    w = Window.partitionBy("team_id", "season").orderBy("game_id")
    numbered = g.withColumn("batch", ((F.row_number().over(w) - 1) / size).cast("int"))
    return (numbered.groupBy("team_id", "season", "batch")
            .agg(F.array_sort(F.collect_list("game_id")).alias("game_ids")))


def request_urls(requests: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Games-listing URL per request (no cursor)."""
    url = F.concat(F.lit(base + "/games?seasons[]="), F.col("season").cast("string"),
                   F.lit("&team_ids[]="), F.col("team_id").cast("string"))
    return requests.select("team_id", "season", url.alias("url"))


def stats_request_plan(games: DataFrame, requests: DataFrame,
                       base: str = DEFAULT_BASE_URL, size: int = 5) -> DataFrame:
    """One stats URL per batch of up to ``size`` games of a request."""
    b = batch_game_ids(games, requests, size)
    ids = F.array_join(F.transform("game_ids", lambda x: F.concat(F.lit("&game_ids[]="),
                                                                   x.cast("string"))), "")
    url = F.concat(F.lit(base + "/stats?team_ids[]="), F.col("team_id").cast("string"), ids)
    return b.select("team_id", "season", "batch",
                    F.size("game_ids").alias("n_ids"), url.alias("url"))


def stats_for_games(stat_lines: DataFrame, games: DataFrame, requests: DataFrame) -> DataFrame:
    """Stat lines of each requested team in its requested games, repeats kept."""
    wanted = team_season_games(games, requests).select("team_id", "game_id")
    lines = stat_lines.filter(F.col("team.id").isNotNull() & F.col("game").isNotNull()).select(
        "id", F.col("game.id").alias("game_id"), F.col("team.id").alias("team_id"), "landed_at")
    return lines.join(wanted, ["team_id", "game_id"], "left_semi").select(
        "id", "game_id", "team_id", "landed_at")
