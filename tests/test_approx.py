"""Approximate queries against exact counts computed by brute force."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from boxline import jobs
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_players_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    lines = jobs.Tables(spark, base).stat_lines
    exact = {}
    for r in lines.select("team.id", "game.season", "player.id", "game").collect():
        if r[0] is None or r[3] is None:
            continue
        exact.setdefault((r[0], r[1]), set())
        if r[2] is not None:
            exact[(r[0], r[1])].add(r[2])
    got = {(r.team_id, r.season): r.players for r in jobs.approx_distinct_players(spark, base).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_quartiles_within_rank_error(spark, folder):
    base = os.path.join(data_root(), folder)
    points = {}
    for r in jobs.team_game_report(spark, base).collect():
        if r.team_name is not None and r.game_points is not None:
            points.setdefault(r.team_name, []).append(r.game_points)
    got = jobs.approx_points_quartiles(spark, base).collect()
    assert {r.team_name for r in got} == set(points)
    for r in got:
        vals = points[r.team_name]
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in vals
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert below <= p * n + 0.01 * n and at_most >= p * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_scorers_within_error(spark, folder):
    base = os.path.join(data_root(), folder)
    names = [r.best_scorer for r in jobs.team_game_report(spark, base).collect()
             if r.best_scorer not in (None, "")]
    exact = Counter(names)
    n = len(names)
    counts = sorted(exact.values(), reverse=True)
    c5 = counts[4] if len(counts) >= 5 else 0
    got = jobs.approx_top_scorers(spark, base).collect()
    assert len(got) <= 5 and len({r.player for r in got}) == len(got)
    for r in got:
        assert exact[r.player] >= c5 - 0.001 * n
        assert abs(r.games - exact[r.player]) <= 0.001 * n
    for name, c in exact.items():
        if c > c5 + 0.002 * n:
            assert name in {r.player for r in got}
