"""Dashboard panels computed from the report.

Each panel is an aggregation with a partial step; team- or player-level
results are small and bounded by the tracked set or the player pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import CATEGORIES, nonblank, round_half_even
from boxline.operators.report import leader_rows

CATEGORY_NAMES = [c for c, _ in CATEGORIES]


def team_averages(report: DataFrame) -> DataFrame:
    """Mean points, rebounds, assists and blocks per team, one decimal,
    halves to even."""
    cols = {"avg_points": "game_points", "avg_reb": "total_reb",
            "avg_ast": "total_ast", "avg_blk": "total_blk"}
    return (report.filter(F.col("team_name").isNotNull())
            .groupBy("team_name")
            .agg(*[round_half_even(F.avg(src), 1).alias(out) for out, src in cols.items()]))


def leader_frequency(report: DataFrame) -> DataFrame:
    """Games led per (category, player)."""
    return leader_rows(report).groupBy("category", "player").agg(F.count(F.lit(1)).alias("games"))


def leader_count_matrix(report: DataFrame) -> DataFrame:
    """Per player, games led in each category side by side (0 when none).

    One scan and one aggregation: conditional counts instead of a join of
    four per-category counts.
    """
    return (leader_rows(report).groupBy("player")
            .agg(*[F.count_if(F.col("category") == c).alias(c) for c in CATEGORY_NAMES]))


def _top_impact(report: DataFrame, k: int) -> DataFrame:
    m = leader_count_matrix(report)
    total = sum((F.col(c) for c in CATEGORY_NAMES[1:]), F.col(CATEGORY_NAMES[0]))
    return m.withColumn("total", total).orderBy(F.desc("total"), F.asc("player")).limit(k)


def player_impact(report: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` players with the most category leads (ties to the smallest
    name) and their count per category."""
    top = _top_impact(report, k)
    return top.select("player", *CATEGORY_NAMES,
                      F.concat(F.lit("Total: "), F.col("total").cast("string")).alias("total_label"))


def impact_stack_offsets(report: DataFrame, k: int = 8) -> DataFrame:
    """Where each category's bar segment starts for each top player: the sum
    of the player's counts in the categories before it."""
    top = _top_impact(report, k)
    long = top.select("player", F.posexplode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("count")) for c in CATEGORY_NAMES])))
    long = long.select("player", F.col("pos"), F.col("col.category").alias("category"),
                       F.col("col.count").alias("count"))
    w = Window.partitionBy("player").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return long.select("player", "category", "count",
                       F.coalesce(F.sum("count").over(w), F.lit(0)).cast("bigint").alias("offset"))


def _scorer_counts(report: DataFrame, *keys: str) -> DataFrame:
    return (report.filter(nonblank(F.col("best_scorer")))
            .groupBy(*keys, F.col("best_scorer").alias("player"))
            .agg(F.count(F.lit(1)).alias("games")))


def top_scorers(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent best scorers with rank 1 = most.

    The top-k is taken first (a distributed take-ordered), so the ranking
    window only ever sees ``k`` rows.
    """
    top = _scorer_counts(report).orderBy(F.desc("games"), F.asc("player")).limit(k)
    w = Window.orderBy(F.desc("games"), F.asc("player"))
    return top.select("player", "games", F.row_number().over(w).cast("int").alias("rank"))


def season_top_scorers(report: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """Per season the ``k`` most frequent best scorers.

    A row's season is the greatest listed season of its game. The filter on
    row_number lets Spark keep only the top ``k`` per season within each
    partition before the shuffle.
    """
    season = games.groupBy(F.col("id").alias("match_id")).agg(F.max("season").alias("season"))
    rows = report.join(season, "match_id")
    counts = _scorer_counts(rows, "season")
    w = Window.partitionBy("season").orderBy(F.desc("games"), F.asc("player"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("season", "player", "games", "rank"))


def _points(report: DataFrame) -> DataFrame:
    return report.filter(F.col("team_name").isNotNull() & F.col("game_points").isNotNull())


def points_fences(report: DataFrame) -> DataFrame:
    """Per team: n, exact interpolated quartiles and the 1.5 IQR fences.

    ``percentile`` keeps one counter per distinct score, a small map for
    game scores, and merges partial results across partitions.
    """
    q = (_points(report).groupBy("team_name")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile("game_points", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")))
    q = q.select("team_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lo", F.col("q1") - 1.5 * iqr).withColumn("hi", F.col("q3") + 1.5 * iqr)


def points_distribution(report: DataFrame) -> DataFrame:
    """Box-plot statistics of each team's game points."""
    fences = points_fences(report)
    pts = _points(report).select("team_name", "game_points")
    # One row per team; adaptive execution broadcasts it after measuring it.
    whiskers = (pts.join(fences.select("team_name", "lo", "hi"), "team_name")
                .groupBy("team_name")
                .agg(F.min(F.when(F.col("game_points") >= F.col("lo"), F.col("game_points"))).alias("lower_whisker"),
                     F.max(F.when(F.col("game_points") <= F.col("hi"), F.col("game_points"))).alias("upper_whisker")))
    return fences.join(whiskers, "team_name").select(
        "team_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def points_outliers(report: DataFrame) -> DataFrame:
    """Report rows beyond their team's whiskers."""
    dist = points_distribution(report).select("team_name", "lower_whisker", "upper_whisker")
    pts = _points(report)
    return (pts.join(dist, "team_name")
            .filter((F.col("game_points") < F.col("lower_whisker"))
                    | (F.col("game_points") > F.col("upper_whisker")))
            .select("match_id", "team_id", "team_name", "game_points"))


def approx_points_quartiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna summary; rank error at most
    1/accuracy of n), returning values that occur in the data."""
    q = (_points(report).groupBy("team_name")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("game_points", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select("team_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"))


def approx_top_scorers(report: DataFrame, k: int = 5, tracked_items: int = 10000) -> DataFrame:
    """Approximate ``k`` most frequent best scorers with estimated counts.

    ``approx_top_k`` keeps a bounded frequent-items sketch per partition and
    merges them, so memory does not grow with the number of names.
    """
    names = report.filter(nonblank(F.col("best_scorer"))).select(F.col("best_scorer").alias("p"))
    top = names.agg(F.expr(f"approx_top_k(p, {int(k)}, {int(tracked_items)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("player"),
                                              F.col("count").cast("bigint").alias("games"))
