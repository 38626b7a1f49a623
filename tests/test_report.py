"""The report family against its reference SQL, at two scales and on the
table copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from boxline import jobs
from boxline.operators import reference_sql as ref
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same, duck

CASES = {
    "team_game_report": ref.TEAM_GAME_REPORT_SQL,
    "team_game_report_by_player_id": ref.TEAM_GAME_REPORT_BY_PLAYER_ID_SQL,
    "league_box_scores": ref.LEAGUE_BOX_SCORES_SQL,
    "game_sides": ref.GAME_SIDES_SQL,
    "box_scores": ref.BOX_SCORES_SQL,
    "dedup_stat_lines": ref.DEDUP_STAT_LINES_SQL,
    "team_game_totals": ref.TEAM_GAME_TOTALS_SQL,
    "team_game_leaders": ref.TEAM_GAME_LEADERS_SQL,
    "tied_leaders": ref.TIED_LEADERS_SQL,
    "team_game_max": ref.TEAM_GAME_MAX_SQL,
    "player_scoring_streaks": ref.PLAYER_SCORING_STREAKS_SQL,
    "team_rolling_form": ref.TEAM_ROLLING_FORM_SQL,
    "late_correction_audit": ref.LATE_CORRECTION_AUDIT_SQL,
    "report_preview": ref.REPORT_PREVIEW_SQL,
    "score_total_mismatch": ref.SCORE_TOTAL_MISMATCH_SQL,
    "games_without_stats": ref.GAMES_WITHOUT_STATS_SQL,
    "team_averages": ref.TEAM_AVERAGES_SQL,
    "leader_frequency": ref.LEADER_FREQUENCY_SQL,
    "leader_count_matrix": ref.LEADER_COUNT_MATRIX_SQL,
    "player_impact": ref.PLAYER_IMPACT_SQL,
    "impact_stack_offsets": ref.IMPACT_STACK_OFFSETS_SQL,
    "top_scorers": ref.TOP_SCORERS_SQL,
    "season_top_scorers": ref.SEASON_TOP_SCORERS_SQL,
    "points_distribution": ref.POINTS_DISTRIBUTION_SQL,
    "points_outliers": ref.POINTS_OUTLIERS_SQL,
    "stat_line_columns": ref.STAT_LINE_COLUMNS_SQL,
    "tracked_team_filter": ref.TRACKED_TEAM_FILTER_SQL,
    "player_totals": ref.PLAYER_TOTALS_SQL,
    "player_game_log": ref.PLAYER_GAME_LOG_SQL,
    "player_season_averages": ref.PLAYER_SEASON_AVERAGES_SQL,
    "namesake_audit": ref.NAMESAKE_AUDIT_SQL,
    "conflicting_stat_lines": ref.CONFLICTING_STAT_LINES_SQL,
    "orphan_stat_lines": ref.ORPHAN_STAT_LINES_SQL,
    "landing_delay_profile": ref.LANDING_DELAY_PROFILE_SQL,
    "home_sides": ref.HOME_SIDES_SQL,
    "visitor_sides": ref.VISITOR_SIDES_SQL,
    "union_sides": ref.UNION_SIDES_SQL,
    "game_latest_version": ref.GAME_LATEST_VERSION_SQL,
    "game_status_timeline": ref.GAME_STATUS_TIMELINE_SQL,
    "team_season_summary": ref.TEAM_SEASON_SUMMARY_SQL,
    "head_to_head_records": ref.HEAD_TO_HEAD_RECORDS_SQL,
    "conference_standings": ref.CONFERENCE_STANDINGS_SQL,
    "duplicate_game_audit": ref.DUPLICATE_GAME_AUDIT_SQL,
    "resolve_team_ids": ref.RESOLVE_TEAM_IDS_SQL,
    "team_requests": ref.TEAM_REQUESTS_SQL,
    "team_season_games": ref.TEAM_SEASON_GAMES_SQL,
    "team_game_ids": ref.TEAM_GAME_IDS_SQL,
    "batch_game_ids": ref.BATCH_GAME_IDS_SQL,
    "request_urls": ref.REQUEST_URLS_SQL,
    "stats_request_plan": ref.STATS_REQUEST_PLAN_SQL,
    "stats_for_games": ref.STATS_FOR_GAMES_SQL,
    "team_record_with_player": ref.TEAM_RECORD_WITH_PLAYER_SQL,
    "player_directory": ref.PLAYER_DIRECTORY_SQL,
    "warehouse_load": ref.WAREHOUSE_LOAD_SQL,
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])


def test_report_key_unique(spark):
    df = jobs.team_game_report(spark, sf_dir("sf0.01"))
    assert df.count() == df.select("match_id", "team_id").distinct().count()
