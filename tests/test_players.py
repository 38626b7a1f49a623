"""Ratings, records with a player, the player directory and the warehouse on small seasons made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from boxline.operators.players import player_directory, team_record_with_player
from boxline.operators.report import team_game_report
from boxline.operators.results import season_win_projection, solved_ratings, team_strength_ratings
from boxline.operators.tracking import tracked
from boxline.operators.trends import player_scoring_streaks
from boxline.plans.warehouse import load_warehouse
from tests import golden

LATE = golden.T0.replace(year=2024)


def test_ratings_solve_the_season(spark):
    games = golden.games(spark, [
        golden.game(1, 1, 2, 100, 90), golden.game(2, 2, 3, 80, 95), golden.game(3, 3, 1, 101, 100),
        golden.game(3, 3, 1, 50, 60, landed=golden.T0.replace(year=2022), status="3rd Qtr"),   # an earlier copy
        golden.game(4, 1, 2, 0, 0, status="7:30 pm ET"), golden.game(5, 1, 2, None, 90), golden.game(6, 1, 1, 9, 5),
        golden.game(7, 1, 2, 10, 4, season=2023)])
    found = {(r.season, r.team_id): (r.games, r.rating) for r in team_strength_ratings(games).collect()}
    system = np.array([[3, -1, -1], [-1, 3, -1], [-1, -1, 3]])
    expected = np.linalg.solve(system, [10 - 1, -10 - 15, 15 + 1])
    assert {k: g for k, (g, _) in found.items()} == {(2022, 1): 2, (2022, 2): 2, (2022, 3): 2, (2023, 1): 1, (2023, 2): 1}
    assert [found[2022, k][1] for k in (1, 2, 3)] == pytest.approx(expected, abs=1e-6)
    assert [found[2023, k][1] for k in (1, 2)] == pytest.approx([2, -2], abs=1e-6)
    assert team_strength_ratings(games.limit(0)).count() == 0


def test_ratings_agree_with_a_direct_solution():
    r = np.random.default_rng(4)
    for teams, games in ((2, 1), (30, 1200), (200, 400)):
        a = r.integers(teams, size=games)
        b = (a + r.integers(1, teams, games)) % teams
        margin = r.integers(-60, 60, games)
        rows = np.concatenate([a, b]), np.concatenate([b, a]), np.ones(2 * len(a)), np.concatenate([margin, -margin])
        found, played, ratings = solved_ratings(*rows)
        system, wanted = np.eye(teams), np.zeros(teams)
        np.add.at(system, (rows[0], rows[0]), 1)
        np.add.at(system, (rows[0], rows[1]), -1)
        np.add.at(wanted, rows[0], rows[3])
        assert ratings == pytest.approx(np.linalg.solve(system, wanted)[found], abs=1e-6)
        assert abs(ratings.sum()) < 1e-6 and played.sum() == 2 * len(a)


def test_projection_minimises_its_loss(spark):
    final = [golden.game(k, *side, 90 + (k * 7) % 12, 95) for k, side in enumerate([(1, 2), (2, 1), (1, 3), (3, 1), (2, 3), (1, 2), (3, 2)])]
    still_open = [golden.game(20, 1, 2, 0, 0, status="7:30 pm ET"), golden.game(21, 3, 1, 40, 30, status="Q2")]
    other = [golden.game(30, 1, 2, 9, 5, season=2020), golden.game(31, 1, 1, 0, 0, status="Q1"), golden.game(32, 2, 3, 9, 9), golden.game(33, 1, 3, None, 9)]
    found = {r.team_id: r for r in season_win_projection(golden.games(spark, final + still_open + other)).collect()}
    assert {r.season for r in found.values()} == {2022}

    # By hand: gradient descent over the home advantage and three strengths.
    decided = [(g[8][0], g[9][0], g[10] > g[11]) for g in final if g[10] != g[11]]
    x = np.zeros(4)
    chance = lambda h, v: 1 / (1 + np.exp(-(x[0] + x[h] - x[v])))
    for _ in range(5000):
        slope = x.copy()
        for h, v, won in decided:
            slope[[0, h]] += chance(h, v) - won
            slope[v] -= chance(h, v) - won
        x = x - 0.1 * slope
    for team in (1, 2, 3):
        wins = sum(won if h == team else not won for h, v, won in decided if team in (h, v))
        extra = {1: chance(1, 2) + 1 - chance(3, 1), 2: 1 - chance(1, 2), 3: chance(3, 1)}[team]
        assert (found[team].wins, found[team].open_games) == (wins, {1: 2, 2: 1, 3: 1}[team])
        assert found[team].expected_wins == pytest.approx(wins + extra, abs=1e-6)
    assert sum(r.expected_wins for r in found.values()) == pytest.approx(len(decided) + 2)


def test_a_game_without_stat_lines_ends_a_streak(spark):
    games = golden.games(spark, [golden.game(k, 1, 3, 9, 8) for k in range(1, 6)])
    stats = golden.stat_lines(spark, [golden.line(k, 1, "Ann", "Ash", 9, 1, 1, 1) for k in (1, 2, 4, 5)] + [golden.line(5, 1, "Bo", "Beck", 10, 1, 1, 1)])
    report = team_game_report(games, stats, tracked(golden.teams(spark), golden.watchlist(spark)))
    found = sorted((r.player, r.games_led, r.longest_streak) for r in player_scoring_streaks(report, games).collect())
    assert found == [("Ann Ash", 3, 2), ("Bo Beck", 1, 1)]


def test_record_with_a_missed_game(spark):
    games = golden.games(spark, [golden.game(1, 1, 2, 100, 90), golden.game(2, 3, 1, 95, 80), golden.game(3, 1, 3, 99, 98),
                                 golden.game(4, 1, 3, 0, 0, status="Q1"), golden.game(5, 1, 2, 70, 60, season=2023)])
    line = lambda game, team, player, **more: golden.line(game, team, "A", "B", 1, 1, 1, 1, pid=player, **more)
    benched = list(line(3, 1, 7))
    benched[1] = None                                     # no minutes: did not play
    stats = golden.stat_lines(spark, [line(1, 1, 7), line(1, 1, 7), line(2, 1, 7), tuple(benched), line(4, 1, 7),
                                      line(3, 1, 8), line(2, 2, 9), line(5, 1, 7)])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in team_record_with_player(games, stats).collect()}
    assert found == {(2022, 1, 7): (2, 1, -2.5, 1, 1, 1.0), (2022, 1, 8): (1, 1, 1.0, 2, 1, -2.5), (2023, 1, 7): (1, 1, 10.0, 0, 0, None)}


def test_directory_settles_ties_and_missing_names(spark):
    def line(player, first, last, team=1, date="2023-01-01", sid=None, landed=golden.T0):
        row = list(golden.line(1, 1, first, last, 1, 1, 1, 1, pid=player, sid=sid, landed=landed))
        row[7] = None if team is None else (team, "X", "Y", "Z")
        row[8] = (1, date, 2022, 1, 2)
        return tuple(row)
    stats = golden.stat_lines(spark, [
        line(1, "Zoe", "Ash", sid=1), line(1, "Ann", "Ash", sid=2, team=2), line(1, "Ann", None, sid=3, date="2023-02-01", team=None),
        line(2, "Bo", "Beck", sid=4), line(2, "bo", "Beck", sid=5), line(2, "bo", "Beck", sid=6, date=None),
        line(2, "Old", "Name", sid=5, landed=golden.T0.replace(year=2020)),              # replaced by a later landing
        line(3, None, None, sid=7, date=None), line(None, "No", "Id", sid=8)])
    assert sorted(tuple(r) for r in player_directory(stats).collect()) == [
        (1, "Ann Ash", 2, 2, "2023-01-01", "2023-02-01"), (2, "bo Beck", 2, 1, "2023-01-01", "2023-01-01"), (3, None, 0, None, None, None)]


def test_warehouse_holds_or_rejects_every_current_line(spark, scratch_dir):
    games = golden.games(spark, [golden.game(1, 1, 2, 10, 9), golden.game(1, 1, 3, 5, 5, landed=golden.T0.replace(year=2020)),
                                 golden.game(2, 2, 3, 7, 8, season=2023)])
    line = lambda game, team, player, points, **more: golden.line(game, team, "A", "B", points, 1, 1, 1, pid=player, **more)
    stats = golden.stat_lines(spark, [line(1, 1, 7, 4), line(1, 1, 8, None), line(1, 2, 9, None), line(1, 3, 9, 5), line(9, 1, 7, 5),
                                      line(2, 3, None, 5), line(2, 3, 4, 6, sid=99_999), line(2, 3, 4, 60, sid=99_999, landed=LATE)])
    for order in (stats, stats.unionByName(stats).orderBy("pts")):
        found = load_warehouse(spark, games, order, scratch_dir)
        assert sorted(tuple(r) for r in found.collect()) == [(1, 2022, 2, 1, 4, None), (2, 2023, 0, 1, None, 60)]
        stored = {name: spark.read.parquet(os.path.join(scratch_dir, name)) for name in ("games", "lines", "rejected_lines")}
        assert {name: t.count() for name, t in stored.items()} == {"games": 2, "lines": 4, "rejected_lines": 3}
        assert {d for n in ("games", "lines") for d in os.listdir(os.path.join(scratch_dir, n)) if d[0] == "s"} == {"season=2022", "season=2023"}
        assert set(stored["rejected_lines"].columns) == set(stats.columns)
