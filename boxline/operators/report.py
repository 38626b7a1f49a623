"""The team-game report: one row per tracked team per game.

A side (game, team) gets the team's greatest listed score; its box score
comes from deduplicated stat lines. Only sides that are listed and have
kept stat lines appear (inner join).

Plan shape: the game side and the box score are each an aggregation with a
map-side partial step (copies of a game or of a line collapse before the
shuffle), both hash-partitioned on (match_id, team_id), so the join that
puts them together needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import CATEGORIES, LEADER_COLUMNS, MEASURES, nonblank
from boxline.operators.games import game_sides, side_points
from boxline.operators.stat_lines import box_score_rows, dedup_lines, usable_lines
from boxline.operators.tracking import Tracked

REPORT_COLUMNS = (
    "match_id", "team_id", "team_name", "game_points",
    "total_pts", "total_reb", "total_ast", "total_blk",
    "best_scorer", "best_rebounder", "best_assist", "best_blocker",
)
REPORT_SCHEMA = (
    "match_id bigint, team_id bigint, team_name string, game_points bigint, "
    "total_pts bigint, total_reb bigint, total_ast bigint, total_blk bigint, "
    "best_scorer string, best_rebounder string, best_assist string, best_blocker string"
)


def join_sides_box_scores(sides: DataFrame, box: DataFrame) -> DataFrame:
    """Inner join of (match_id, team_id, points) and box-score rows keyed by
    (game_id, team_id)."""
    box = box.withColumnRenamed("game_id", "match_id")
    return sides.withColumnRenamed("points", "game_points").join(box, ["match_id", "team_id"])


def report_from(games: DataFrame, stat_lines: DataFrame, tracked: Tracked,
                player_key: str = "name") -> DataFrame:
    """The report over any games and stat-line frames of the stored shapes.

    ``player_key`` is "name" (lines of namesakes on one team merge, the
    report's definition) or "id" (players told apart by id).
    """
    box = box_score_rows(dedup_lines(usable_lines(stat_lines, tracked, player_key)))
    return join_sides_box_scores(game_sides(games, tracked), box).select(*REPORT_COLUMNS)


def team_game_report(games: DataFrame, stat_lines: DataFrame, tracked: Tracked,
                     player_key: str = "name") -> DataFrame:
    return report_from(games, stat_lines, tracked, player_key)


def league_box_scores(games: DataFrame, stat_lines: DataFrame, teams: DataFrame) -> DataFrame:
    """The report with every team id counted as tracked; team_name from the
    league list, null for an id it lacks."""
    sides = side_points(games, None)
    box = box_score_rows(dedup_lines(usable_lines(stat_lines)))
    joined = join_sides_box_scores(sides, box)
    # The league list is small; adaptive execution broadcasts it once its
    # measured size is under the threshold, and sort-merges otherwise.
    names = teams.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name"))
    return joined.join(names, "team_id", "left").select(*REPORT_COLUMNS)


def report_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows in key order (a distributed top-n, not a full sort)."""
    return report.orderBy("match_id", "team_id").limit(n)


def score_total_mismatch(report: DataFrame) -> DataFrame:
    """Rows whose listed score differs from the sum of players' points; null
    counts as a value."""
    return (report.filter(~F.col("game_points").eqNullSafe(F.col("total_pts")))
            .select("match_id", "team_id", "game_points", "total_pts",
                    (F.col("game_points") - F.col("total_pts")).alias("diff")))


def games_without_stats(games: DataFrame, stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Tracked sides with no stat line of that team in that game."""
    sides = side_points(games, tracked)
    lines = stat_lines.filter(F.col("game.id").isNotNull() & F.col("team.id").isNotNull())
    have = lines.select(F.col("game.id").alias("match_id"), F.col("team.id").alias("team_id"))
    return sides.join(have, ["match_id", "team_id"], "left_anti").select("match_id", "team_id", "points")


AUDITED = ("game_points", "total_pts", "best_scorer")


def late_correction_audit(games: DataFrame, stat_lines: DataFrame, tracked: Tracked,
                          cutoff: str = "2022-01-01T00:00:00Z") -> DataFrame:
    """Report rows that rows landing at or after ``cutoff`` add or change.

    The report is built twice, from rows landed before the cutoff and from
    all rows, and the two are joined on the key: ``change`` is 'added' for
    a key only the full report has, 'removed' for one only the early report
    has, and 'changed' when any report value differs (nulls compare equal).
    Before and after values of the score, total points and best scorer are
    shown. Both reports come out hash-partitioned on the key, so the full
    outer join adds no exchange of its own.
    """
    ts = F.to_timestamp(F.lit(cutoff))
    before = report_from(games.filter(F.col("landed_at") < ts),
                         stat_lines.filter(F.col("landed_at") < ts), tracked)
    after = report_from(games, stat_lines, tracked)
    values = [c for c in REPORT_COLUMNS if c not in ("match_id", "team_id")]
    b = before.select("match_id", "team_id", F.lit(True).alias("_in_b"),
                      *[F.col(c).alias(f"b_{c}") for c in values])
    a = after.select("match_id", "team_id", F.lit(True).alias("_in_a"),
                     *[F.col(c).alias(f"a_{c}") for c in values])
    j = b.join(a, ["match_id", "team_id"], "full_outer")
    same = None
    for c in values:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_b").isNull(), F.lit("added"))
              .when(F.col("_in_a").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("match_id", "team_id", "change",
                      *[x for c in AUDITED for x in (F.col(f"b_{c}").alias(f"before_{c}"),
                                                    F.col(f"a_{c}").alias(f"after_{c}"))])


def leader_rows(report: DataFrame) -> DataFrame:
    """(category, player) once per report row and category with a leader;
    null and empty names are left out."""
    long = report.select(F.inline(F.array(*[
        F.struct(F.lit(cat).alias("category"), F.col(col).alias("player"))
        for cat, col in CATEGORIES])))
    return long.filter(nonblank(F.col("player")))


__all__ = ["REPORT_COLUMNS", "REPORT_SCHEMA", "team_game_report", "report_from",
           "league_box_scores", "report_preview", "score_total_mismatch",
           "games_without_stats", "leader_rows", "late_correction_audit", "MEASURES",
           "LEADER_COLUMNS"]
