"""Player stat lines: flattening, deduplication, totals and leaders.

Stat lines repeat: a line lands again in later files, and a re-fetch may
carry corrected measures. Within a game and team, lines are keyed by player
name by default (the report's definition; namesakes merge) or by player id,
and the copy with the greatest (pts, reb, ast, blk) survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import LEADER_COLUMNS, MEASURES, best_line, latest, leader, player_name
from boxline.operators.tracking import Tracked


def stat_line_columns(stat_lines: DataFrame) -> DataFrame:
    """Nested ids, team name, player name and the four measures as flat columns."""
    return stat_lines.select(
        "id", "landed_at", "source_file",
        F.col("game.id").alias("game_id"),
        F.col("team.id").alias("team_id"),
        F.col("team.full_name").alias("team_name"),
        player_name().alias("player_name"),
        *MEASURES)


def tracked_team_filter(stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Stat lines of tracked teams, matched by id, repeats kept."""
    flat = stat_lines.select("id", "landed_at", "source_file",
                             F.col("game.id").alias("game_id"),
                             F.col("team.id").alias("team_id"))
    return tracked.keep(flat, "team_id")


def usable_lines(stat_lines: DataFrame, tracked: Tracked | None = None,
                 player_key: str = "name") -> DataFrame:
    """(game_id, team_id, player_name, measures) of lines with a game and team.

    With ``tracked``, only tracked teams. ``player_key="id"`` also carries
    ``player_id`` so lines are told apart by player id instead of name.
    """
    cond = F.col("game.id").isNotNull() & F.col("team.id").isNotNull()
    extra = [F.col("player.id").alias("player_id")] if player_key == "id" else []
    lines = stat_lines.filter(cond).select(
        F.col("game.id").alias("game_id"),
        F.col("team.id").alias("team_id"),
        player_name().alias("player_name"),
        *extra, *MEASURES)
    if tracked is not None:
        lines = tracked.keep(lines, "team_id")
    return lines


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One line per player of a team's game, keeping the greatest
    (pts, reb, ast, blk). Partial aggregation collapses copies map-side.

    Players are keyed by name, or by ``player_id`` when the lines carry it
    (a line without an id then falls back to its name; among copies of one
    id that tie on every measure the greatest name is kept).
    """
    if "player_id" not in lines.columns:
        return (lines.groupBy("game_id", "team_id", "player_name")
                .agg(best_line(*MEASURES).alias("kept"))
                .select("game_id", "team_id", "player_name",
                        *[F.col(f"kept.{m}").alias(m) for m in MEASURES]))
    name_if_no_id = F.when(F.col("player_id").isNull(), F.col("player_name")).alias("_name_key")
    return (lines.groupBy("game_id", "team_id", "player_id", name_if_no_id)
            .agg(best_line(*MEASURES, "player_name").alias("kept"))
            .select("game_id", "team_id", F.col("kept.player_name").alias("player_name"),
                    *[F.col(f"kept.{m}").alias(m) for m in MEASURES]))


def dedup_stat_lines(stat_lines: DataFrame) -> DataFrame:
    return dedup_lines(usable_lines(stat_lines))


def box_aggregates(kept: DataFrame) -> list:
    """Totals and leaders of one (game, team) group of kept lines."""
    return ([F.sum(m).alias(f"total_{m}") for m in MEASURES]
            + [leader(m).alias(LEADER_COLUMNS[m]) for m in MEASURES])


def box_score_rows(kept: DataFrame) -> DataFrame:
    """(game_id, team_id, totals..., leaders...) from kept lines, one pass."""
    return kept.groupBy("game_id", "team_id").agg(*box_aggregates(kept))


def team_game_totals(stat_lines: DataFrame) -> DataFrame:
    kept = dedup_lines(usable_lines(stat_lines))
    return kept.groupBy("game_id", "team_id").agg(*[F.sum(m).alias(f"total_{m}") for m in MEASURES])


def team_game_leaders(stat_lines: DataFrame) -> DataFrame:
    kept = dedup_lines(usable_lines(stat_lines))
    return kept.groupBy("game_id", "team_id").agg(
        *[leader(m).alias(LEADER_COLUMNS[m]) for m in MEASURES])


def box_scores(stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Totals and leaders per tracked team per game, from stat lines alone."""
    rows = box_score_rows(dedup_lines(usable_lines(stat_lines, tracked)))
    rows = rows.select(F.col("game_id").alias("match_id"), "team_id",
                       *[c for c in rows.columns if c not in ("game_id", "team_id")])
    named = tracked.with_name(rows, "team_id")
    return named.select("match_id", "team_id", "team_name",
                        *[f"total_{m}" for m in MEASURES],
                        *[LEADER_COLUMNS[m] for m in MEASURES])


def tied_leaders(stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Every kept line holding its game-and-team maximum in a category.

    One window over (game_id, team_id) computes all four maxima, in the order that
    the lines have from their deduplication. Only then does a line become one row per
    category, so no task sorts four rows a line.
    """
    kept = dedup_lines(usable_lines(stat_lines, tracked))
    w = Window.partitionBy("game_id", "team_id")
    tops = kept.select("game_id", "team_id", "player_name", *[F.when(F.col(m) == F.max(m).over(w), F.col(m)).alias(m) for m in MEASURES])
    long = tops.select("game_id", "team_id", "player_name",
                       F.inline(F.array(*[F.struct(F.lit(m).alias("category"),
                                                   F.col(m).alias("value"))
                                          for m in MEASURES])))
    return long.filter(F.col("value").isNotNull()).select("game_id", "team_id", "category", "player_name", "value")


def team_game_max(stat_lines: DataFrame, tracked: Tracked) -> DataFrame:
    """Every kept line of a tracked team with its game-and-team maximum per
    measure (``max_pts`` ...) and a leader flag per measure (``pts_leader``
    ...): the player's name where the value equals the maximum, else null.

    Unlike the report's single leader per category, the flags show every
    tied player. One window over (game_id, team_id) computes all four maxima.
    """
    kept = dedup_lines(usable_lines(stat_lines, tracked))
    w = Window.partitionBy("game_id", "team_id")
    out = kept
    for m in MEASURES:
        out = out.withColumn(f"max_{m}", F.max(m).over(w))
    for m in MEASURES:
        out = out.withColumn(f"{m}_leader", F.when(F.col(m) == F.col(f"max_{m}"), F.col("player_name")))
    return out


# ---------------------------------------------------------------------------
# Per stat-line id: the latest landed version.

LOG_FIELDS = {"player_id": "player.id", "game_id": "game.id", "season": "game.season",
              "date": "game.date", "team_id": "team.id", "min": "min"}


def latest_stat_lines(stat_lines: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One row per stat line id: its row with the greatest landed_at, ties to
    the greatest source_file (rows equal there are copies).

    ``fields`` maps output names to (nested) input columns to carry along
    with the four measures; only those travel through the shuffle.
    """
    fields = fields or LOG_FIELDS
    flat = stat_lines.select("id", "landed_at", "source_file",
                             *[F.col(src).alias(out) for out, src in fields.items()],
                             F.col("game").isNotNull().alias("has_game"), *MEASURES)
    keep = latest("landed_at", "source_file", *fields, "has_game", *MEASURES)
    return flat.groupBy("id").agg(keep.alias("v")).select("id", "v.*")


def player_game_log(stat_lines: DataFrame) -> DataFrame:
    cur = latest_stat_lines(stat_lines).filter(F.col("game_id").isNotNull())
    return cur.select(F.col("id").alias("stat_id"), "player_id", "game_id", "season", "date",
                      "team_id", "min", *MEASURES)


def player_totals(stat_lines: DataFrame) -> DataFrame:
    cur = latest_stat_lines(stat_lines, {"player_id": "player.id", "game_id": "game.id"})
    return (cur.filter(F.col("game_id").isNotNull()).groupBy("player_id")
            .agg(F.countDistinct("game_id").alias("games"),
                 *[F.sum(m).alias(m) for m in MEASURES]))


def player_season_averages(stat_lines: DataFrame) -> DataFrame:
    cur = latest_stat_lines(stat_lines, {"player_id": "player.id", "game_id": "game.id",
                                         "season": "game.season"})
    return (cur.filter(F.col("has_game")).groupBy("player_id", "season")
            .agg(F.countDistinct("game_id").alias("games"),
                 *[F.avg(m).alias(f"avg_{m}") for m in MEASURES]))


def approx_distinct_players(stat_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player ids per team and season.

    The sketch merges across partitions, so a hot team never gathers its
    rows in one place; repeated lines cannot change a distinct count.
    """
    lines = stat_lines.filter(F.col("team.id").isNotNull() & F.col("game").isNotNull())
    return (lines.groupBy(F.col("team.id").alias("team_id"),
                          F.col("game.season").alias("season"))
            .agg(F.approx_count_distinct("player.id", rsd).cast("double").alias("players")))


# ---------------------------------------------------------------------------
# Audits.

def namesake_audit(stat_lines: DataFrame) -> DataFrame:
    """Names that stand for two or more player ids within one team's game."""
    lines = stat_lines.filter(F.col("game.id").isNotNull() & F.col("team.id").isNotNull())
    return (lines.groupBy(F.col("game.id").alias("game_id"),
                          F.col("team.id").alias("team_id"),
                          player_name().alias("player_name"))
            .agg(F.array_sort(F.collect_set("player.id")).alias("player_ids"))
            .filter(F.size("player_ids") >= 2))


def conflicting_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Groups of one player's lines in a game that disagree on a measure."""
    lines = usable_lines(stat_lines)
    return (lines.groupBy("game_id", "team_id", "player_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(F.struct(*MEASURES)).alias("versions"))
            .filter(F.col("versions") >= 2))


def game_ids(games: DataFrame) -> DataFrame:
    """Distinct listed game ids."""
    return games.select("id").distinct()


def orphan_stat_lines(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Stat lines whose game id is not in the game listing, repeats kept."""
    lines = stat_lines.filter(F.col("game.id").isNotNull()).select(
        "id", F.col("game.id").alias("game_id"), F.col("team.id").alias("team_id"), "landed_at")
    known = games.select(F.col("id").alias("game_id"))
    return lines.join(known, "game_id", "left_anti").select("id", "game_id", "team_id", "landed_at")


QUARANTINE_REASONS = ("no_game", "no_team", "no_player", "unknown_game")


def classify_stat_lines(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Every stat line with a ``reason`` column, null for clean lines.

    Rules in order: no_game, no_team, no_player (both name parts null or
    blank), unknown_game (no games row with that id).
    """
    known = game_ids(games).select(F.col("id").alias("_gid"), F.lit(True).alias("_known"))
    joined = stat_lines.join(known, stat_lines["game.id"] == known["_gid"], "left")
    # Null or nothing but white space (any Unicode space, tabs, line breaks).
    blank = lambda c: F.coalesce(c, F.lit("")).rlike(r"(?U)^\s*$")
    reason = (F.when(F.col("game").isNull() | F.col("game.id").isNull(), "no_game")
              .when(F.col("team.id").isNull(), "no_team")
              .when(blank(F.col("player.first_name")) & blank(F.col("player.last_name")), "no_player")
              .when(F.col("_known").isNull(), "unknown_game"))
    return joined.withColumn("reason", reason).drop("_gid", "_known")


def landing_delay_profile(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Per season: lines, lines later than 1, 7 and 30 days after tip-off,
    and the largest delay in hours.

    Lines land in files, many at one instant, so they are first counted per
    (game, season, landed_at) with a map-side partial step; the join to the
    tip-off times then moves those counts, not the lines.
    """
    tipoff = (games.filter(F.col("datetime").isNotNull())
              .groupBy(F.col("id").alias("game_id"))
              .agg(F.max("datetime").alias("tipoff")))
    landings = (stat_lines.filter(F.col("game.id").isNotNull())
                .groupBy(F.col("game.id").alias("game_id"), F.col("game.season").alias("season"),
                         "landed_at")
                .agg(F.count(F.lit(1)).alias("n")))
    delay = F.unix_micros("landed_at") - F.unix_micros("tipoff")
    day = 86_400_000_000
    late = lambda days: F.sum(F.when(F.col("delay") > days * day, F.col("n")).otherwise(0))
    return (landings.join(tipoff, "game_id")
            .withColumn("delay", delay)
            .groupBy("season")
            .agg(F.sum("n").alias("lines"),
                 late(1).alias("late_1d"), late(7).alias("late_7d"), late(30).alias("late_30d"),
                 (F.max("delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))
