"""Plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from boxline import jobs
from boxline.functions.columns import current_rows
from boxline.plans.warehouse import checked_lines
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def report_plan(spark):
    return plan_text(jobs.team_game_report(spark, sf_dir("sf0.01")))


def test_tracked_teams_are_joined_not_listed(report_plan):
    assert "LeftSemi" in report_plan and "In(team.id, [" not in report_plan


def test_each_table_scanned_once(report_plan):
    assert report_plan.count("games.parquet") == 1
    assert report_plan.count("stat_lines.parquet") == 1


def test_only_needed_columns_read(report_plan):
    assert "ReadSchema: struct<reb:bigint,ast:bigint,blk:bigint,pts:bigint," in report_plan
    assert "landed_at" not in report_plan and "source_file" not in report_plan


@pytest.mark.parametrize("name", ["team_game_report", "league_box_scores", "box_scores",
                                  "player_impact", "points_outliers", "page_decode",
                                  "cursor_chains", "flatten_pages", "landing_delay_profile"])
def test_no_python_or_cartesian_nodes(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node


def test_copies_collapse_before_the_shuffle(report_plan):
    # The deduplication runs a partial aggregate ahead of its exchange.
    assert "partial_max(struct(pts" in report_plan


def test_top_k_per_season_is_cut_before_the_shuffle(spark):
    text = plan_text(jobs.season_top_scorers(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_landings_are_counted_before_the_delay_join(spark):
    text = plan_text(jobs.landing_delay_profile(spark, sf_dir("sf0.01")))
    # A partial count per (game, season, landed_at) runs ahead of its exchange.
    assert "partial_count(1)" in text
    assert "keys=[_groupingexpression" in text or "keys=[game_id" in text


def test_lines_are_not_dealt_by_team(spark):
    """However large Spark takes the tables to be, no task gets all lines of a team."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1")
    try:
        text = plan_text(jobs.tied_leaders(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning(team_id" not in text and "partial_max(struct(pts" in text
    assert text.index("Generate") < text.index("Window")  # a line becomes four rows after the maxima are known


def test_whole_lines_are_shuffled_once_for_the_warehouse(spark, scratch_dir):
    """Stored lines and the check of their ids are the only inputs of the one shuffle that whole lines pass."""
    tables = jobs.Tables(spark, sf_dir("sf0.01"))
    whole = checked_lines(tables.stat_lines, current_rows(tables.games).selectExpr(
        "id AS game_id", "season", "home_team.id AS home_team_id", "visitor_team.id AS visitor_team_id"))
    text = plan_text(whole)
    above = text[:text.index("Union")]
    assert above.count("Exchange") == 1 and "Join" not in above
