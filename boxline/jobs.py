"""Jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
(sinks, pipelines, streams) put their output in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import integral
from boxline.operators import dashboard, games as g, players, report as r, results, stat_lines as s, tracking as t
from boxline.operators import trends
from boxline.plans import etl, export, incremental, quarantine, repair, resume, transform, warehouse
from boxline.session import apply_conf, work_dir
from boxline.sinks.files import read_json_lines, write_json_lines
from boxline.sinks.jdbc import JdbcTarget
from boxline.sources import fields
from boxline.sources import landing as land, pages as pg
from boxline.sources.stored import stored_pages
from boxline.sources.tables import read_table


class Tables:
    """Lazy access to the tables of one folder, with the session settings that jobs rely on."""

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_conf(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def tracked(self) -> t.Tracked:
        return t.tracked(self.teams, self.watchlist)

    def requests(self) -> DataFrame:
        return t.team_requests(self.teams, self.watchlist).select("team_id", "season")

    def report(self) -> DataFrame:
        return r.team_game_report(self.games, self.stat_lines, self.tracked())


# --- report -----------------------------------------------------------------

def team_game_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tracked team per game: score, four stat totals and four category leaders."""
    return Tables(spark, base_dir).report()


def team_game_report_by_player_id(spark, base_dir):
    """The team-game report with players told apart by id, so namesakes on
    one team count as different players."""
    tb = Tables(spark, base_dir)
    return r.team_game_report(tb.games, tb.stat_lines, tb.tracked(), player_key="id")


def late_correction_audit(spark, base_dir):
    """Report rows that rows landing after the default cutoff add or change."""
    tb = Tables(spark, base_dir)
    return r.late_correction_audit(tb.games, tb.stat_lines, tb.tracked())


def game_sides(spark, base_dir):
    """Tracked teams' sides of every listed game with their greatest listed score."""
    tb = Tables(spark, base_dir)
    return g.game_sides(tb.games, tb.tracked())


def box_scores(spark, base_dir):
    """Totals and leaders per tracked team per game, from stat lines alone."""
    tb = Tables(spark, base_dir)
    return s.box_scores(tb.stat_lines, tb.tracked())


def league_box_scores(spark, base_dir):
    """The team-game report for every team in the league."""
    tb = Tables(spark, base_dir)
    return r.league_box_scores(tb.games, tb.stat_lines, tb.teams)


def report_preview(spark, base_dir):
    """The first twenty report rows in key order."""
    return r.report_preview(Tables(spark, base_dir).report())


def score_total_mismatch(spark, base_dir):
    """Report rows whose listed score differs from the players' summed points."""
    return r.score_total_mismatch(Tables(spark, base_dir).report())


def games_without_stats(spark, base_dir):
    """Tracked sides the report leaves out because no stat line names them."""
    tb = Tables(spark, base_dir)
    return r.games_without_stats(tb.games, tb.stat_lines, tb.tracked())


# --- stat lines ---------------------------------------------------------------

def dedup_stat_lines(spark, base_dir):
    """One stat line per game, team and player name, copies resolved."""
    return s.dedup_stat_lines(Tables(spark, base_dir).stat_lines)


def team_game_totals(spark, base_dir):
    """Summed measures per game and team over deduplicated lines, all teams."""
    return s.team_game_totals(Tables(spark, base_dir).stat_lines)


def team_game_leaders(spark, base_dir):
    """Category leaders per game and team, all teams."""
    return s.team_game_leaders(Tables(spark, base_dir).stat_lines)


def tied_leaders(spark, base_dir):
    """Every player holding a game-and-team maximum, ties included."""
    tb = Tables(spark, base_dir)
    return s.tied_leaders(tb.stat_lines, tb.tracked())


def team_game_max(spark, base_dir):
    """Kept lines of tracked teams with per-game maxima and leader flags."""
    tb = Tables(spark, base_dir)
    return s.team_game_max(tb.stat_lines, tb.tracked())


def stat_line_columns(spark, base_dir):
    """Stat lines with nested ids, names and measures as flat columns."""
    return s.stat_line_columns(Tables(spark, base_dir).stat_lines)


def tracked_team_filter(spark, base_dir):
    """Stat lines of tracked teams, matched by id."""
    tb = Tables(spark, base_dir)
    return s.tracked_team_filter(tb.stat_lines, tb.tracked())


def player_totals(spark, base_dir):
    """Career games and summed measures per player id, latest line versions."""
    return s.player_totals(Tables(spark, base_dir).stat_lines)


def player_game_log(spark, base_dir):
    """One current line per player per game."""
    return s.player_game_log(Tables(spark, base_dir).stat_lines)


def player_season_averages(spark, base_dir):
    """Games and mean measures per player and season, latest line versions."""
    return s.player_season_averages(Tables(spark, base_dir).stat_lines)


def approx_distinct_players(spark, base_dir):
    """Estimated distinct players per team and season (HyperLogLog++)."""
    return s.approx_distinct_players(Tables(spark, base_dir).stat_lines)


def namesake_audit(spark, base_dir):
    """Names shared by several player ids within one team's game."""
    return s.namesake_audit(Tables(spark, base_dir).stat_lines)


def conflicting_stat_lines(spark, base_dir):
    """A player's repeated lines in a game that disagree on a measure."""
    return s.conflicting_stat_lines(Tables(spark, base_dir).stat_lines)


def orphan_stat_lines(spark, base_dir):
    """Stat lines naming a game the listing lacks."""
    tb = Tables(spark, base_dir)
    return s.orphan_stat_lines(tb.stat_lines, tb.games)


def landing_delay_profile(spark, base_dir):
    """How long after tip-off stat lines land, per season."""
    tb = Tables(spark, base_dir)
    return s.landing_delay_profile(tb.stat_lines, tb.games)


# --- games --------------------------------------------------------------------

def home_sides(spark, base_dir):
    """Tracked home sides, one per listing row."""
    tb = Tables(spark, base_dir)
    return g.home_sides(tb.games, tb.tracked())


def visitor_sides(spark, base_dir):
    """Tracked visitor sides, one per listing row."""
    tb = Tables(spark, base_dir)
    return g.visitor_sides(tb.games, tb.tracked())


def union_sides(spark, base_dir):
    """Home and visitor sides together, repeats kept."""
    tb = Tables(spark, base_dir)
    return g.union_sides(tb.games, tb.tracked())


def game_latest_version(spark, base_dir):
    """Each game's latest landed version."""
    return g.game_latest_version(Tables(spark, base_dir).games)


def game_status_timeline(spark, base_dir):
    """Every listed copy of a game in landing order, with its status and scores."""
    return g.game_status_timeline(Tables(spark, base_dir).games)


def team_season_summary(spark, base_dir):
    """Games, wins, losses and points per team and season, finished games."""
    return g.team_season_summary(Tables(spark, base_dir).games)


def head_to_head_records(spark, base_dir):
    """Win-loss record of every pair of teams that met."""
    return g.head_to_head_records(Tables(spark, base_dir).games)


def conference_standings(spark, base_dir):
    """Wins, losses and rank within season and conference."""
    tb = Tables(spark, base_dir)
    return g.conference_standings(tb.games, tb.teams)


def duplicate_game_audit(spark, base_dir):
    """Games listed more than once and how many score versions they carry."""
    return g.duplicate_game_audit(Tables(spark, base_dir).games)


# --- collection requests --------------------------------------------------------

def resolve_team_ids(spark, base_dir):
    """Watched team names mapped to ids in listing order; an unknown name fails."""
    tb = Tables(spark, base_dir)
    return t.resolve_team_ids(tb.teams, tb.watchlist)


def team_requests(spark, base_dir):
    """The collector's request table: one row per watched team and season."""
    tb = Tables(spark, base_dir)
    return t.team_requests(tb.teams, tb.watchlist)


def team_season_games(spark, base_dir):
    """Games of each watched team in each requested season."""
    tb = Tables(spark, base_dir)
    return g.team_season_games(tb.games, tb.requests())


def team_game_ids(spark, base_dir):
    """A request's game ids as one ascending list."""
    tb = Tables(spark, base_dir)
    return g.team_game_ids(tb.games, tb.requests())


def batch_game_ids(spark, base_dir):
    """A request's game ids cut into batches of five."""
    tb = Tables(spark, base_dir)
    return g.batch_game_ids(tb.games, tb.requests())


def request_urls(spark, base_dir):
    """Games-listing URL per request."""
    return g.request_urls(Tables(spark, base_dir).requests())


def stats_request_plan(spark, base_dir):
    """Stats URL per batch of up to five games."""
    tb = Tables(spark, base_dir)
    return g.stats_request_plan(tb.games, tb.requests())


def stats_for_games(spark, base_dir):
    """Stored stat lines of each watched team in its requested games."""
    tb = Tables(spark, base_dir)
    return g.stats_for_games(tb.stat_lines, tb.games, tb.requests())


# --- dashboard -------------------------------------------------------------------

def team_averages(spark, base_dir):
    """Dashboard: mean points, rebounds, assists and blocks per team."""
    return dashboard.team_averages(Tables(spark, base_dir).report())


def leader_frequency(spark, base_dir):
    """Dashboard: games led per category and player."""
    return dashboard.leader_frequency(Tables(spark, base_dir).report())


def leader_count_matrix(spark, base_dir):
    """Dashboard: games led per player in each category side by side."""
    return dashboard.leader_count_matrix(Tables(spark, base_dir).report())


def player_impact(spark, base_dir):
    """Dashboard: the eight players with the most category leads."""
    return dashboard.player_impact(Tables(spark, base_dir).report())


def impact_stack_offsets(spark, base_dir):
    """Dashboard: bar-segment offsets for the player-impact chart."""
    return dashboard.impact_stack_offsets(Tables(spark, base_dir).report())


def top_scorers(spark, base_dir):
    """Dashboard: the five most frequent best scorers."""
    return dashboard.top_scorers(Tables(spark, base_dir).report())


def season_top_scorers(spark, base_dir):
    """The five most frequent best scorers per season."""
    tb = Tables(spark, base_dir)
    return dashboard.season_top_scorers(tb.report(), tb.games)


def points_distribution(spark, base_dir):
    """Dashboard: box-plot quartiles and whiskers of team game points."""
    return dashboard.points_distribution(Tables(spark, base_dir).report())


def points_outliers(spark, base_dir):
    """Team games beyond their team's whiskers."""
    return dashboard.points_outliers(Tables(spark, base_dir).report())


def approx_points_quartiles(spark, base_dir):
    """Approximate quartiles of team game points for very large reports."""
    return dashboard.approx_points_quartiles(Tables(spark, base_dir).report())


def approx_top_scorers(spark, base_dir):
    """Approximate five most frequent best scorers with estimated counts."""
    return dashboard.approx_top_scorers(Tables(spark, base_dir).report())


def player_scoring_streaks(spark, base_dir):
    """Longest run of consecutive team games led in scoring, per team, season and player."""
    tb = Tables(spark, base_dir)
    return trends.player_scoring_streaks(tb.report(), tb.games)


def team_rolling_form(spark, base_dir):
    """Each team's last-ten-game form within the season as of every finished game."""
    return trends.team_rolling_form(Tables(spark, base_dir).games)


def team_strength_ratings(spark, base_dir):
    """Every team's scoring margin per season, adjusted for the opponents it met."""
    return results.team_strength_ratings(Tables(spark, base_dir).games)


def season_win_projection(spark, base_dir):
    """Every team's expected wins at the end of the running seasons."""
    return results.season_win_projection(Tables(spark, base_dir).games)


def team_record_with_player(spark, base_dir):
    """Each team's results in games a player played and in those the player missed."""
    tb = Tables(spark, base_dir)
    return players.team_record_with_player(tb.games, tb.stat_lines)


def player_directory(spark, base_dir):
    """Usual name, spellings, latest team and active dates of every player id."""
    return players.player_directory(Tables(spark, base_dir).stat_lines)


# --- raw page log ------------------------------------------------------------------


def page_decode(spark, base_dir):
    """Status, next cursor and record count of every fetched API page."""
    return pg.page_decode(Tables(spark, base_dir).api_pages)


def cursor_chains(spark, base_dir):
    """Completeness of every request's cursor chain."""
    return pg.cursor_chains(Tables(spark, base_dir).api_pages)


def chain_resume_points(spark, base_dir):
    """Where and how to resume every cursor chain that was not collected completely."""
    return pg.chain_resume_points(Tables(spark, base_dir).api_pages)


def collection_resume(spark, base_dir):
    """Fetch the chains that the page log lacks in part again, answered from the stored tables; return the records of all chains."""
    tb = Tables(spark, base_dir)
    done = resume.resume_collection(spark, tb.api_pages, lambda requests: stored_pages(requests, tb.games, tb.stat_lines),
                                    work_dir(spark, "collection_resume"))
    return done.records()


def raw_page_ingest(spark, base_dir):
    """Store typed records, page statuses and incomplete chains of the page log; return the records' ids."""
    return etl.ingest_log(spark, Tables(spark, base_dir).api_pages, work_dir(spark, "raw_page_ingest"))


def record_field_profile(spark, base_dir):
    """Every field the API has delivered, with its JSON types and when each was seen."""
    return fields.record_field_profile(Tables(spark, base_dir).api_pages)


def json_fields(spark, base_dir):
    """First and last record ids and the sent cursor of each page, typed."""
    return pg.json_fields(Tables(spark, base_dir).api_pages)


# --- landed files --------------------------------------------------------------------

def flatten_pages(spark, base_dir):
    """Elements of every landed file after removing one level of nesting."""
    return land.flatten_pages(Tables(spark, base_dir).landed_files)


def flatten_audit(spark, base_dir):
    """Element counts per landed file before and after flattening."""
    return land.flatten_audit(Tables(spark, base_dir).landed_files)


def json_discover(spark, base_dir):
    """Landed JSON files a transform run picks up."""
    return land.json_discover(Tables(spark, base_dir).landed_files)


def json_scan_games(spark, base_dir):
    """Typed game rows of landed games files."""
    return land.json_scan_games(Tables(spark, base_dir).landed_files)


def json_scan_stats(spark, base_dir):
    """Typed stat-line rows of landed stats files."""
    return land.json_scan_stats(Tables(spark, base_dir).landed_files)


def landing_repair(spark, base_dir):
    """Land records again that were fetched but are in no readable landed file; return which."""
    tb = Tables(spark, base_dir)
    return repair.repair_landing(spark, tb.api_pages, tb.landed_files, work_dir(spark, "landing_repair"))


# --- sinks and whole runs -----------------------------------------------------------

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def local_table(name: str) -> JdbcTarget:
    """An in-process Derby database (no server) standing in for the report
    database; a real run passes its own JdbcTarget with credentials."""
    return JdbcTarget(url=f"jdbc:derby:memory:boxline_{uuid.uuid4().hex};create=true",
                      table=name, driver=DERBY_DRIVER)


def csv_sink(spark, base_dir):
    """Write the report as CSV with a header, overwriting, and read it back."""
    return export.csv_sink(spark, Tables(spark, base_dir).report(), work_dir(spark, "csv_sink"))


def report_csv_file(spark, base_dir):
    """Write the report as one CSV file under a chosen name and read it back."""
    return export.report_csv_file(spark, Tables(spark, base_dir).report(), work_dir(spark, "report_csv_file"), "team_game_report.csv")


def jdbc_sink(spark, base_dir):
    """Replace a relational table's rows with the report and read it back."""
    return export.jdbc_sink(spark, Tables(spark, base_dir).report(), local_table("TEAM_GAME_REPORT"))


def report_export(spark, base_dir):
    """Compute the report once, write CSV and table, return the CSV read back."""
    return export.export_report(spark, Tables(spark, base_dir).report(),
                                work_dir(spark, "report_export"), local_table("TEAM_GAME_REPORT"))


def land_raw_json(spark, base_dir):
    """Land page records as JSON partitioned by entity and team, read back."""
    path = work_dir(spark, "land_raw_json")
    recs = pg.page_records(Tables(spark, base_dir).api_pages)
    etl.land_raw_records(recs, path)
    back = etl.read_raw_records(spark, path)
    rid = F.try_variant_get(F.try_parse_json("record"), "$.id", "variant")
    return back.select("entity", "team_id", "page_id", "pos", integral(rid).alias("record_id"))


WRITE_FLAT_SCHEMA = ("file_id bigint, pos int, id bigint, season int, status string, "
                     "home_team_id bigint, visitor_team_id bigint, home_team_score bigint, "
                     "visitor_team_score bigint")


def write_flat_json(spark, base_dir):
    """Write typed game rows as JSON lines apart from the landing, read back."""
    path = work_dir(spark, "write_flat_json")
    write_json_lines(land.json_scan_games(Tables(spark, base_dir).landed_files), path)
    return read_json_lines(spark, path, WRITE_FLAT_SCHEMA)


def box_score_etl(spark, base_dir):
    """Whole collector run from the page log to the report in CSV and a table."""
    tb = Tables(spark, base_dir)
    res = etl.run_collector(spark, tb.api_pages, tb.tracked(), work_dir(spark, "box_score_etl"),
                            local_table("TEAM_GAME_REPORT"))
    return res.report


def landed_file_transform(spark, base_dir):
    """Flatten raw landed files into a separate folder with audit and quarantine."""
    return transform.transform_landing(spark, Tables(spark, base_dir).landed_files,
                                       work_dir(spark, "landed_file_transform"))


def warehouse_load(spark, base_dir):
    """Load current games and lines into tables by season, rejected lines apart; return what each game got."""
    tb = Tables(spark, base_dir)
    return warehouse.load_warehouse(spark, tb.games, tb.stat_lines, work_dir(spark, "warehouse_load"))


def stat_line_quarantine(spark, base_dir):
    """Split stat lines into clean and rejected rows with a reason."""
    tb = Tables(spark, base_dir)
    return quarantine.quarantine_stat_lines(spark, tb.stat_lines, tb.games,
                                            work_dir(spark, "stat_line_quarantine"))


def report_incremental_merge(spark, base_dir):
    """Stored report kept current by merging rows landed after a cutoff."""
    tb = Tables(spark, base_dir)
    return incremental.incremental_report(spark, tb.games, tb.stat_lines, tb.tracked(),
                                          work_dir(spark, "report_incremental_merge"))
