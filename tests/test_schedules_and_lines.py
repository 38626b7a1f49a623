"""Schedules, standings, player figures and audits on small seasons whose results are worked out by hand."""

from __future__ import annotations

import pytest

from boxline.operators import games as g, stat_lines as s, tracking as t
from boxline.operators.report import score_total_mismatch, team_game_report
from tests import golden

EARLY, LATE = golden.T0.replace(year=2022), golden.T0.replace(year=2024)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def season(spark):
    """Team 1 beats 2 twice and loses to 3; 2 beats 3; a drawn, a scheduled and a half-played game."""
    return golden.games(spark, [
        golden.game(1, 1, 2, 100, 90), golden.game(1, 1, 2, 40, 50, landed=EARLY, status="Halftime"),
        golden.game(2, 2, 1, 80, 85), golden.game(2, 2, 1, 80, 85, source="f2"), golden.game(3, 1, 3, 70, 75), golden.game(4, 2, 3, 60, 50),
        golden.game(5, 1, 3, 80, 80), golden.game(6, 1, 2, 0, 0, status="7:30 pm ET"), golden.game(7, 3, 2, 99, 98, season=2023)])


def test_standings_records_and_summaries(spark, season):
    assert rows(g.team_season_summary(season), "team_id", "season", "games", "wins", "losses", "points_for", "points_against") == [
        (1, 2022, 4, 2, 1, 335, 325), (2, 2022, 3, 1, 2, 230, 235), (2, 2023, 1, 0, 1, 98, 99), (3, 2022, 3, 1, 1, 205, 210), (3, 2023, 1, 1, 0, 99, 98)]
    assert rows(g.head_to_head_records(season), "team_a", "team_b", "games", "team_a_wins", "team_b_wins") == [(1, 2, 2, 2, 0), (1, 3, 2, 0, 1), (2, 3, 2, 1, 1)]
    # Teams 1 and 2 play in the East, team 3 in the West.
    assert rows(g.conference_standings(season, golden.teams(spark)), "season", "conference", "team_id", "wins", "losses", "rank") == [
        (2022, "East", 1, 2, 1, 1), (2022, "East", 2, 1, 2, 2), (2022, "West", 3, 1, 1, 1), (2023, "East", 2, 0, 1, 1), (2023, "West", 3, 1, 0, 1)]


def test_standings_settle_ties_by_losses_then_id(spark):
    games = golden.games(spark, [golden.game(1, 1, 3, 9, 8), golden.game(2, 2, 3, 9, 8), golden.game(3, 1, 3, 7, 8), golden.game(4, 1, 3, 9, 8, season=2023),
                                 golden.game(5, 2, 3, 9, 8, season=2023)])
    east = g.conference_standings(games, golden.teams(spark)).filter("conference = 'East'")
    assert rows(east, "season", "rank", "team_id") == [(2022, 1, 2), (2022, 2, 1), (2023, 1, 1), (2023, 2, 2)]


def test_copies_and_status_of_a_game(season):
    assert rows(g.duplicate_game_audit(season), "id", "copies", "sources", "score_versions") == [(1, 2, 1, 2), (2, 2, 2, 1)]
    timeline = g.game_status_timeline(season).filter("id < 3")
    assert rows(timeline, "id", "seq", "status", "home_team_score", "source_file") == [
        (1, 1, "Halftime", 40, "f1"), (1, 2, "Final", 100, "f1"), (2, 1, "Final", 80, "f1"), (2, 2, "Final", 80, "f2")]


@pytest.mark.parametrize("n, sizes", [(0, []), (1, [1]), (5, [5]), (6, [5, 1]), (12, [5, 5, 2])])
def test_game_ids_are_cut_into_batches_of_five(spark, n, sizes):
    ids = [100 - k for k in range(n)]
    games = golden.games(spark, [golden.game(i, 1, 2, 9, 8) for i in ids] + [golden.game(500, 2, 3, 9, 8), golden.game(501, 1, 2, 9, 8, season=2020)])
    requests = spark.createDataFrame([(1, 2022)], "team_id bigint, season int")
    found = sorted((r.batch, r.game_ids) for r in g.batch_game_ids(games, requests).collect())
    assert [(k, len(batch)) for k, batch in found] == list(enumerate(sizes))
    assert [i for _, batch in found for i in batch] == sorted(ids)
    assert [(r.game_ids, r.n_games) for r in g.team_game_ids(games, requests).collect()] == ([(sorted(ids), n)] if n else [])


def test_requested_games_and_their_lines(spark, season):
    requests = spark.createDataFrame([(1, 2022), (3, 2023)], "team_id bigint, season int")
    assert rows(g.team_season_games(season, requests), "team_id", "game_id", "home") == [
        (1, 1, True), (1, 2, False), (1, 3, True), (1, 5, True), (1, 6, True), (3, 7, True)]
    lines = golden.stat_lines(spark, [golden.line(game, team, "A", "B", 1, 1, 1, 1, sid=10 * game + team) for game, team in ((1, 1), (1, 2), (3, 3), (7, 3), (7, 2), (9, 1))])
    assert rows(g.stats_for_games(lines.unionByName(lines.filter("id = 11")), season, requests), "id") == [(11,), (11,), (73,)]


def test_player_figures_use_the_last_landing(spark):
    lines = golden.stat_lines(spark, [
        golden.line(1, 1, "Ann", "Ash", 10, 4, None, 1, pid=7, sid=1), golden.line(1, 1, "Ann", "Ash", 12, 4, None, 1, pid=7, sid=1, landed=LATE),
        golden.line(2, 1, "Ann", "Ash", 5, None, None, 0, pid=7, sid=2), golden.line(2, 1, "Bo", "Beck", None, None, None, None, pid=8, sid=3)])
    lines = lines.unionByName(lines.filter("id = 2"))
    assert rows(s.player_totals(lines), "player_id", "games", "pts", "reb", "ast", "blk") == [(7, 2, 17, 4, None, 1), (8, 1, None, None, None, None)]
    assert rows(s.player_season_averages(lines), "player_id", "season", "games", "avg_pts", "avg_reb", "avg_ast", "avg_blk") == [
        (7, 2022, 2, 8.5, 4.0, None, 0.5), (8, 2022, 1, None, None, None, None)]
    assert rows(s.player_game_log(lines), "stat_id", "player_id", "game_id", "pts") == [(1, 7, 1, 12), (2, 7, 2, 5), (3, 8, 2, None)]


def test_every_tied_leader_is_flagged(spark):
    tracked = t.tracked(golden.teams(spark), golden.watchlist(spark))
    found = s.team_game_max(golden.stat_lines(spark).filter("game.id = 101"), tracked)
    assert rows(found, "player_name", "max_pts", "pts_leader", "max_reb", "reb_leader", "ast_leader") == [
        ("Ann Ash", 15, "Ann Ash", 7, None, "Ann Ash"), ("Bo Beck", 15, "Bo Beck", 7, "Bo Beck", None)]


def test_audits_of_stat_lines(spark):
    games, stats = golden.games(spark), golden.stat_lines(spark)
    assert rows(s.orphan_stat_lines(stats, games), "game_id", "team_id") == [(199, 1)]
    assert rows(s.conflicting_stat_lines(stats), "game_id", "team_id", "player_name", "lines", "versions") == [(103, 1, "Ann Ash", 2, 2)]
    twins = golden.stat_lines(spark, [golden.line(1, 1, "Ann", "Ash", 1, 1, 1, 1, pid=p) for p in (9, 7, 7)] + [golden.line(1, 2, "Ann", "Ash", 1, 1, 1, 1, pid=8)])
    assert rows(s.namesake_audit(twins), "game_id", "team_id", "player_name", "player_ids") == [(1, 1, "Ann Ash", [7, 9])]
    report = team_game_report(games, stats, t.tracked(golden.teams(spark), golden.watchlist(spark)))
    assert (103, 1) in rows(score_total_mismatch(report), "match_id", "team_id")
    assert (101, 1) not in rows(score_total_mismatch(report), "match_id", "team_id")
