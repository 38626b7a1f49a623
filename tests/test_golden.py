"""The report and dashboard on a five-game case worked out by hand."""

from __future__ import annotations

import pytest

from boxline.operators import dashboard as d
from boxline.operators import games as g
from boxline.operators import report as r
from boxline.operators import stat_lines as s
from boxline.operators import tracking as t
from tests import golden


@pytest.fixture
def tables(spark):
    return golden.teams(spark), golden.watchlist(spark), golden.games(spark), golden.stat_lines(spark)


@pytest.fixture
def report(tables):
    teams, watch, games, stats = tables
    return r.team_game_report(games, stats, t.tracked(teams, watch))


def rows(df, order=None):
    out = df.orderBy(*(order or df.columns)).collect()
    return [tuple(x) for x in out]


def test_report(report):
    assert rows(report, ["match_id", "team_id"]) == golden.EXPECTED_REPORT


def test_box_scores_need_no_games_row(tables):
    teams, watch, games, stats = tables
    box = s.box_scores(stats, t.tracked(teams, watch))
    keys = {(x.match_id, x.team_id) for x in box.collect()}
    assert (199, 1) in keys and (104, 2) not in keys


def test_game_sides_and_missing_stats(tables):
    teams, watch, games, stats = tables
    tr = t.tracked(teams, watch)
    sides = {(x.match_id, x.team_id): x.points for x in g.game_sides(games, tr).collect()}
    assert sides == {(101, 1): 30, (102, 1): 18, (103, 1): 22, (103, 2): 27, (104, 2): 0, (105, 2): 10}
    missing = rows(r.games_without_stats(games, stats, tr))
    assert missing == [(104, 2, 0)]


def test_team_averages(report):
    got = {x.team_name: tuple(x)[1:] for x in d.team_averages(report).collect()}
    assert got == {"Alder Owls": (23.3, 9.3, 4.0, 1.3), "Birch Foxes": (18.5, 6.0, 5.0, 3.0)}


def test_top_scorers(report):
    assert rows(d.top_scorers(report), ["rank"]) == [("Ann Ash", 3, 1), ("Di Dunn", 1, 2)]


def test_points_distribution(report):
    got = {x.team_name: tuple(x)[1:] for x in d.points_distribution(report).collect()}
    assert got["Alder Owls"] == (3, 20.0, 22.0, 26.0, 18, 30)
    assert got["Birch Foxes"] == (2, 14.25, 18.5, 22.75, 10, 27)
    assert d.points_outliers(report).count() == 0


def test_points_outliers_series(spark):
    pts = [10, 20, 21, 22, 23, 24, 60]
    rep = spark.createDataFrame([(i, 1, "Alder Owls", p) for i, p in enumerate(pts)],
                                "match_id bigint, team_id bigint, team_name string, game_points bigint")
    dist = d.points_distribution(rep).first()
    assert (dist.lower_whisker, dist.upper_whisker) == (20, 24)
    assert sorted(x.game_points for x in d.points_outliers(rep).collect()) == [10, 60]


def test_player_impact_and_offsets(report):
    got = rows(d.player_impact(report), ["player"])
    assert got == [("Ann Ash", 3, 1, 3, 2, "Total: 9"), ("Bo Beck", 0, 1, 0, 0, "Total: 1"),
                   ("Cruz", 0, 1, 0, 1, "Total: 2"), ("Di Dunn", 1, 1, 1, 1, "Total: 4")]
    offs = [x.offset for x in d.impact_stack_offsets(report).filter("player = 'Ann Ash'")
            .orderBy("offset").collect()]
    assert offs == [0, 3, 4, 7]


def test_tied_leaders_expose_ties(tables):
    teams, watch, games, stats = tables
    tied = rows(s.tied_leaders(stats, t.tracked(teams, watch)).filter("game_id = 101"))
    assert (101, 1, "pts", "Ann Ash", 15) in tied and (101, 1, "pts", "Bo Beck", 15) in tied
    assert (101, 1, "blk", "Ann Ash", 0) in tied and (101, 1, "blk", "Bo Beck", 0) in tied


def test_resolve_team_ids_fails_on_unknown_name(spark):
    watch = golden.watchlist(spark, ("Alder Owls", "Nowhere Ghosts"))
    with pytest.raises(Exception, match="Nowhere Ghosts"):
        t.resolve_team_ids(golden.teams(spark), watch).collect()


def test_largest_id_wins_for_shared_name(spark):
    teams = golden.teams(spark).unionByName(
        spark.createDataFrame([(9, "ALD", "Alder", None, None, "Alder Owls", "Owls")], golden.TEAMS_SCHEMA))
    got = t.resolve_team_ids(teams, golden.watchlist(spark)).orderBy("position").collect()
    assert [(x.full_name, x.team_id) for x in got] == [("Alder Owls", 9), ("Birch Foxes", 2)]


def test_quarantine_reasons_in_rule_order(spark):
    g = golden.games(spark)
    rows = [golden.line(101, 1, " ", "\t", 1, 1, 1, 1, sid=1),           # blank name parts
            golden.line(101, 1, None, "\u00a0", 1, 1, 1, 1, sid=2),  # no-break space only
            golden.line(777, 1, "Ann", "Ash", 1, 1, 1, 1, sid=3),        # unknown game
            golden.line(101, 1, "Ann", "Ash", 1, 1, 1, 1, sid=4)]        # clean
    stats = golden.stat_lines(spark, rows)
    stats = stats.unionByName(golden.stat_lines(spark, [golden.line(101, 1, None, None, 1, 1, 1, 1, sid=5)])
                              .withColumn("team", __import__("pyspark.sql.functions", fromlist=["lit"])
                                          .lit(None).cast(stats.schema["team"].dataType)))
    got = {r.id: r.reason for r in s.classify_stat_lines(stats, g).collect()}
    assert got == {1: "no_player", 2: "no_player", 3: "unknown_game", 4: None, 5: "no_team"}


def test_namesakes_merge_by_name_but_not_by_id(spark):
    rows = [golden.line(101, 1, "Ann", "Ash", 10, 1, 1, 1, pid=7),
            golden.line(101, 1, "Ann", "Ash", 6, 9, 1, 1, pid=8),    # another player, same name
            golden.line(101, 1, "Bo", "Beck", 8, 2, 0, 0, pid=9)]
    teams, watch, games = golden.teams(spark), golden.watchlist(spark), golden.games(spark)
    tr = t.tracked(teams, watch)
    stats = golden.stat_lines(spark, rows)
    by_name = r.team_game_report(games, stats, tr).filter("match_id = 101").first()
    by_id = r.team_game_report(games, stats, tr, player_key="id").filter("match_id = 101").first()
    assert (by_name.total_pts, by_name.total_reb) == (18, 3)
    assert (by_id.total_pts, by_id.total_reb, by_id.best_rebounder) == (24, 12, "Ann Ash")


def test_late_correction_audit(spark):
    teams, watch = golden.teams(spark), golden.watchlist(spark)
    late = golden.T0.replace(year=2024)
    games = golden.games(spark).unionByName(golden.games(spark, [golden.game(106, 1, 3, 40, 30, landed=late)]))
    stats = golden.stat_lines(spark).unionByName(golden.stat_lines(spark, [
        golden.line(106, 1, "Ann", "Ash", 40, 1, 1, 1, landed=late),
        golden.line(101, 1, "Bo", "Beck", 16, 7, None, 0, landed=late)]))
    got = rows(r.late_correction_audit(games, stats, t.tracked(teams, watch), "2023-06-01T00:00:00Z"),
               ["match_id"])
    assert got == [(101, 1, "changed", 30, 30, 30, 31, "Ann Ash", "Bo Beck"),
                   (106, 1, "added", None, 40, None, 40, None, "Ann Ash")]
