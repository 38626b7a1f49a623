"""Results of finished games, and team ratings made from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import current_rows

PRECISION = 1e-9  # points; how far a season's equations may be off


def finished_sides(games: DataFrame) -> DataFrame:
    """(game_id, season, team_id, opponent_id, margin) for both teams of every game whose current row is final and scored."""
    home, visitor = F.col("home_team.id"), F.col("visitor_team.id")
    final = current_rows(games, "season", "status", home.alias("home"), visitor.alias("visitor"), "home_team_score", "visitor_team_score").where(
        "status = 'Final' AND home_team_score IS NOT NULL AND visitor_team_score IS NOT NULL")
    margin = F.col("home_team_score") - F.col("visitor_team_score")
    return final.select(F.col("id").alias("game_id"), "season", F.inline(F.array(
        F.struct(F.col("home").alias("team_id"), F.col("visitor").alias("opponent_id"), margin.alias("margin")),
        F.struct(F.col("visitor").alias("team_id"), F.col("home").alias("opponent_id"), (-margin).alias("margin"))))).where("team_id IS NOT NULL")


def solved_ratings(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Teams, their numbers of games and their ratings, from one row per ordered pair of teams that met.

    Solves rating * (games + 1) = sum of margins + sum of opponents' ratings by conjugate
    gradients. Each step costs one pass over the pairs, and the added game keeps
    the system well conditioned, so a few dozen steps do.
    """
    teams, at = np.unique(team, return_inverse=True)
    other = np.searchsorted(teams, opponent)
    played = np.bincount(at, games)
    wanted = np.bincount(at, margin)
    rating = np.zeros(len(teams))
    rest = wanted.copy()
    step, size = rest.copy(), rest @ rest
    close = max(PRECISION, np.abs(wanted).max() * 1e-13)  # sums of huge margins are rounded themselves
    while np.abs(rest).max() > close:
        pushed = step * (played + 1) - np.bincount(at, games * step[other], len(teams))
        share = size / (step @ pushed)
        rating += share * step
        rest -= share * pushed
        size, before = rest @ rest, size
        step = rest + size / before * step
    return teams, played.astype(np.int64), rating


def team_strength_ratings(games: DataFrame) -> DataFrame:
    """Each team's scoring margin per season, adjusted for the strength of its opponents.

    Every team also counts one drawn game against an average team, which gives one
    solution for any schedule; a season's ratings sum to 0. Games are first summed per
    pair of teams, so a season is solved in one task from at most as many rows as
    it has pairings, however many games were played.
    """
    pairs = (finished_sides(games).where("opponent_id IS NOT NULL AND team_id <> opponent_id")
             .groupBy("season", "team_id", "opponent_id").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin")))

    def solve(season: pa.Table) -> pa.Table:
        columns = (season.column(c).to_numpy() for c in ("team_id", "opponent_id", "games", "margin"))
        teams, played, ratings = solved_ratings(*columns)
        return pa.table({"season": pa.array([season.column("season")[0].as_py()] * len(teams), pa.int32()),
                         "team_id": teams, "games": played, "rating": ratings})

    return pairs.groupBy("season").applyInArrow(solve, "season int, team_id long, games long, rating double")


def solved_strengths(home: np.ndarray, visitor: np.ndarray, home_wins: np.ndarray, visitor_wins: np.ndarray) -> np.ndarray:
    """The home advantage and each team's strength, from decided games per ordered pair of teams (numbered from 1).

    Minimises half the sum of their squares minus the log-probability of the results,
    by Newton's method with steps halved until they improve. There is one minimum.
    """
    n = int(max(home.max(), visitor.max())) + 1
    values, decided = np.zeros(n), home_wins + visitor_wins

    def edge(x: np.ndarray) -> np.ndarray:
        return x[0] + x[home] - x[visitor]

    def loss(x: np.ndarray) -> float:
        return x @ x / 2 + home_wins @ np.logaddexp(0, -edge(x)) + visitor_wins @ np.logaddexp(0, edge(x))

    for _ in range(100):
        chance = 1 / (1 + np.exp(-edge(values)))
        surplus, weight = decided * chance - home_wins, decided * chance * (1 - chance)
        slope = values + np.bincount(home, surplus, n) - np.bincount(visitor, surplus, n)
        slope[0] += surplus.sum()
        curve = np.eye(n)
        for a, a_sign in ((np.zeros_like(home), 1), (home, 1), (visitor, -1)):
            for b, b_sign in ((np.zeros_like(home), 1), (home, 1), (visitor, -1)):
                np.add.at(curve, (a, b), a_sign * b_sign * weight)
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-11:
            break
        share = 1.0
        while share > 1e-6 and loss(values - share * step) > loss(values):
            share /= 2
        values = values - share * step
    return values


def season_win_projection(games: DataFrame) -> DataFrame:
    """Every team's wins at the end of the seasons that still have open games.

    The home team wins with a probability that grows with its strength, the visitor's
    weakness and the season's home advantage, all estimated from the games decided so far.
    ``expected_wins`` adds a team's chances in its open games to its wins. Games are
    summed per pair of teams first, so a season's task holds its pairings, not its games.
    """
    home, visitor = F.col("home_team.id"), F.col("visitor_team.id")
    current = current_rows(games, "season", "status", home.alias("home"), visitor.alias("visitor"), "home_team_score", "visitor_team_score").where("home <> visitor")
    final, margin = F.col("status") == "Final", F.col("home_team_score") - F.col("visitor_team_score")
    pairs = (current.groupBy("season", "home", "visitor")
             .agg(F.count_if(final & (margin > 0)).alias("home_wins"), F.count_if(final & (margin < 0)).alias("visitor_wins"), F.count_if(~final).alias("open"))
             .where("home_wins + visitor_wins + open > 0"))

    def project(season: pa.Table) -> pa.Table:
        ids, home_wins, visitor_wins, still_open = (season.column(c).to_numpy() for c in ("home", "home_wins", "visitor_wins", "open"))
        teams, at = np.unique(np.concatenate([ids, season.column("visitor").to_numpy()]), return_inverse=True)
        one, two = at[:len(ids)] + 1, at[len(ids):] + 1
        values = solved_strengths(one, two, home_wins, visitor_wins) if still_open.any() else np.zeros(len(teams) + 1)
        chance = 1 / (1 + np.exp(-(values[0] + values[one] - values[two])))
        total = lambda a, b: (np.bincount(one, a, len(teams) + 1) + np.bincount(two, b, len(teams) + 1))[1:]
        wins = total(home_wins, visitor_wins)
        rows = pa.table({"season": pa.array([season.column("season")[0].as_py()] * len(teams), pa.int32()), "team_id": teams,
                         "wins": wins.astype(np.int64), "open_games": total(still_open, still_open).astype(np.int64),
                         "expected_wins": wins + total(still_open * chance, still_open * (1 - chance))})
        return rows if still_open.any() else rows.slice(0, 0)

    return pairs.groupBy("season").applyInArrow(project, "season int, team_id long, wins long, open_games long, expected_wins double")
