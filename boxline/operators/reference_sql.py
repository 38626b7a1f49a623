"""Reference SQL (DuckDB dialect) stating what the report-family jobs return.

Tests run these over the same tables, registered as views under their table
names, and compare them with the Spark jobs. Common parts are composed from
named fragments so each statement reads as one query.
"""

# Watchlist names resolved to the largest team id with that full name.
TRACKED_CTE = """
tracked AS (
  SELECT t.full_name, max(t.id) AS team_id
  FROM teams t WHERE t.full_name IN (SELECT full_name FROM watchlist)
  GROUP BY t.full_name
)"""

# Usable stat lines, named by player, deduplicated per (game, team, name).
KEPT_CTE = """
lines AS (
  SELECT game.id AS game_id, team.id AS team_id,
         concat_ws(' ', player.first_name, player.last_name) AS player_name,
         pts, reb, ast, blk
  FROM stat_lines WHERE game.id IS NOT NULL AND team.id IS NOT NULL
),
kept AS (
  SELECT game_id, team_id, player_name, pts, reb, ast, blk FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_name
      ORDER BY pts DESC NULLS LAST, reb DESC NULLS LAST,
               ast DESC NULLS LAST, blk DESC NULLS LAST) AS rn
    FROM lines) WHERE rn = 1
)"""

BOX_SELECT = """
  SELECT game_id, team_id,
    CAST(sum(pts) AS BIGINT) AS total_pts, CAST(sum(reb) AS BIGINT) AS total_reb,
    CAST(sum(ast) AS BIGINT) AS total_ast, CAST(sum(blk) AS BIGINT) AS total_blk,
    first(player_name ORDER BY pts DESC, player_name) FILTER (WHERE pts IS NOT NULL) AS best_scorer,
    first(player_name ORDER BY reb DESC, player_name) FILTER (WHERE reb IS NOT NULL) AS best_rebounder,
    first(player_name ORDER BY ast DESC, player_name) FILTER (WHERE ast IS NOT NULL) AS best_assist,
    first(player_name ORDER BY blk DESC, player_name) FILTER (WHERE blk IS NOT NULL) AS best_blocker
  FROM kept GROUP BY game_id, team_id"""

SIDES_CTE = """
sides AS (
  SELECT match_id, team_id, max(points) AS points FROM (
    SELECT id AS match_id, home_team.id AS team_id, home_team_score AS points FROM games
    UNION ALL
    SELECT id, visitor_team.id, visitor_team_score FROM games) s
  WHERE team_id IS NOT NULL GROUP BY match_id, team_id
)"""

TEAM_GAME_REPORT_SQL = f"""
WITH {TRACKED_CTE}, {KEPT_CTE}, {SIDES_CTE},
box AS ({BOX_SELECT})
SELECT s.match_id, s.team_id, tr.full_name AS team_name, s.points AS game_points,
       b.total_pts, b.total_reb, b.total_ast, b.total_blk,
       b.best_scorer, b.best_rebounder, b.best_assist, b.best_blocker
FROM sides s JOIN tracked tr ON s.team_id = tr.team_id
JOIN box b ON b.game_id = s.match_id AND b.team_id = s.team_id
"""

KEPT_BY_ID_CTE = """
lines AS (
  SELECT game.id AS game_id, team.id AS team_id, player.id AS player_id,
         concat_ws(' ', player.first_name, player.last_name) AS player_name,
         pts, reb, ast, blk
  FROM stat_lines WHERE game.id IS NOT NULL AND team.id IS NOT NULL
),
kept AS (
  SELECT game_id, team_id, player_name, pts, reb, ast, blk FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, team_id, player_id, CASE WHEN player_id IS NULL THEN player_name END
      ORDER BY pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
               blk DESC NULLS LAST, player_name DESC) AS rn
    FROM lines) WHERE rn = 1
)"""

TEAM_GAME_REPORT_BY_PLAYER_ID_SQL = f"""
WITH {TRACKED_CTE}, {KEPT_BY_ID_CTE}, {SIDES_CTE},
box AS ({BOX_SELECT})
SELECT s.match_id, s.team_id, tr.full_name AS team_name, s.points AS game_points,
       b.total_pts, b.total_reb, b.total_ast, b.total_blk,
       b.best_scorer, b.best_rebounder, b.best_assist, b.best_blocker
FROM sides s JOIN tracked tr ON s.team_id = tr.team_id
JOIN box b ON b.game_id = s.match_id AND b.team_id = s.team_id
"""

LEAGUE_BOX_SCORES_SQL = f"""
WITH {KEPT_CTE}, {SIDES_CTE},
box AS ({BOX_SELECT})
SELECT s.match_id, s.team_id, t.full_name AS team_name, s.points AS game_points,
       b.total_pts, b.total_reb, b.total_ast, b.total_blk,
       b.best_scorer, b.best_rebounder, b.best_assist, b.best_blocker
FROM sides s JOIN box b ON b.game_id = s.match_id AND b.team_id = s.team_id
LEFT JOIN teams t ON t.id = s.team_id
"""

GAME_SIDES_SQL = f"""
WITH {TRACKED_CTE}, {SIDES_CTE}
SELECT s.match_id, s.team_id, tr.full_name AS team_name, s.points
FROM sides s JOIN tracked tr ON s.team_id = tr.team_id
"""

BOX_SCORES_SQL = f"""
WITH {TRACKED_CTE}, {KEPT_CTE},
box AS ({BOX_SELECT})
SELECT b.game_id AS match_id, b.team_id, tr.full_name AS team_name,
       total_pts, total_reb, total_ast, total_blk,
       best_scorer, best_rebounder, best_assist, best_blocker
FROM box b JOIN tracked tr ON b.team_id = tr.team_id
"""

DEDUP_STAT_LINES_SQL = f"""
WITH {KEPT_CTE}
SELECT game_id, team_id, player_name, pts, reb, ast, blk FROM kept
"""

TEAM_GAME_TOTALS_SQL = f"""
WITH {KEPT_CTE}
SELECT game_id, team_id,
  CAST(sum(pts) AS BIGINT) AS total_pts, CAST(sum(reb) AS BIGINT) AS total_reb,
  CAST(sum(ast) AS BIGINT) AS total_ast, CAST(sum(blk) AS BIGINT) AS total_blk
FROM kept GROUP BY game_id, team_id
"""

TEAM_GAME_LEADERS_SQL = f"""
WITH {KEPT_CTE}, box AS ({BOX_SELECT})
SELECT game_id, team_id, best_scorer, best_rebounder, best_assist, best_blocker FROM box
"""

TIED_LEADERS_SQL = f"""
WITH {TRACKED_CTE}, {KEPT_CTE},
long AS (
  SELECT game_id, team_id, player_name, 'pts' AS category, pts AS value FROM kept
  UNION ALL SELECT game_id, team_id, player_name, 'reb', reb FROM kept
  UNION ALL SELECT game_id, team_id, player_name, 'ast', ast FROM kept
  UNION ALL SELECT game_id, team_id, player_name, 'blk', blk FROM kept
)
SELECT game_id, team_id, category, player_name, value FROM (
  SELECT *, max(value) OVER (PARTITION BY game_id, team_id, category) AS top FROM long
  WHERE value IS NOT NULL AND team_id IN (SELECT team_id FROM tracked))
WHERE value = top
"""

TEAM_GAME_MAX_SQL = f"""
WITH {TRACKED_CTE}, {KEPT_CTE},
m AS (
  SELECT *, max(pts) OVER w AS max_pts, max(reb) OVER w AS max_reb,
         max(ast) OVER w AS max_ast, max(blk) OVER w AS max_blk
  FROM kept WHERE team_id IN (SELECT team_id FROM tracked)
  WINDOW w AS (PARTITION BY game_id, team_id)
)
SELECT game_id, team_id, player_name, pts, reb, ast, blk, max_pts, max_reb, max_ast, max_blk,
  CASE WHEN pts = max_pts THEN player_name END AS pts_leader,
  CASE WHEN reb = max_reb THEN player_name END AS reb_leader,
  CASE WHEN ast = max_ast THEN player_name END AS ast_leader,
  CASE WHEN blk = max_blk THEN player_name END AS blk_leader
FROM m
"""

def report_ctes(games: str = "games", stat_lines: str = "stat_lines", sfx: str = "") -> str:
    """The report's CTEs over the named tables; ``sfx`` suffixes every CTE
    name so two reports can live in one statement."""
    return f"""
tracked{sfx} AS (
  SELECT t.full_name, max(t.id) AS team_id
  FROM teams t WHERE t.full_name IN (SELECT full_name FROM watchlist)
  GROUP BY t.full_name
),
lines{sfx} AS (
  SELECT game.id AS game_id, team.id AS team_id,
         concat_ws(' ', player.first_name, player.last_name) AS player_name,
         pts, reb, ast, blk
  FROM {stat_lines} WHERE game.id IS NOT NULL AND team.id IS NOT NULL
),
kept{sfx} AS (
  SELECT game_id, team_id, player_name, pts, reb, ast, blk FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_name
      ORDER BY pts DESC NULLS LAST, reb DESC NULLS LAST,
               ast DESC NULLS LAST, blk DESC NULLS LAST) AS rn
    FROM lines{sfx}) WHERE rn = 1
),
sides{sfx} AS (
  SELECT match_id, team_id, max(points) AS points FROM (
    SELECT id AS match_id, home_team.id AS team_id, home_team_score AS points FROM {games}
    UNION ALL
    SELECT id, visitor_team.id, visitor_team_score FROM {games}) s
  WHERE team_id IS NOT NULL GROUP BY match_id, team_id
),
box{sfx} AS ({BOX_SELECT.replace("FROM kept ", f"FROM kept{sfx} ")}),
report{sfx} AS (
  SELECT s.match_id, s.team_id, tr.full_name AS team_name, s.points AS game_points,
         b.total_pts, b.total_reb, b.total_ast, b.total_blk,
         b.best_scorer, b.best_rebounder, b.best_assist, b.best_blocker
  FROM sides{sfx} s JOIN tracked{sfx} tr ON s.team_id = tr.team_id
  JOIN box{sfx} b ON b.game_id = s.match_id AND b.team_id = s.team_id
)"""


REPORT_CTE = report_ctes()

REPORT_PREVIEW_SQL = f"""
WITH {REPORT_CTE}
SELECT * FROM report ORDER BY match_id, team_id LIMIT 20
"""

SCORE_TOTAL_MISMATCH_SQL = f"""
WITH {REPORT_CTE}
SELECT match_id, team_id, game_points, total_pts, game_points - total_pts AS diff
FROM report WHERE game_points IS DISTINCT FROM total_pts
"""

GAMES_WITHOUT_STATS_SQL = f"""
WITH {TRACKED_CTE}, {SIDES_CTE}
SELECT s.match_id, s.team_id, s.points FROM sides s
WHERE s.team_id IN (SELECT team_id FROM tracked)
  AND NOT EXISTS (SELECT 1 FROM stat_lines l
                  WHERE l.game.id = s.match_id AND l.team.id = s.team_id)
"""

LEADERS_CTE = """
leaders AS (
  SELECT * FROM (
    SELECT 'scoring' AS category, best_scorer AS player FROM report
    UNION ALL SELECT 'rebounding', best_rebounder FROM report
    UNION ALL SELECT 'assists', best_assist FROM report
    UNION ALL SELECT 'blocks', best_blocker FROM report)
  WHERE player IS NOT NULL AND player <> ''
),
matrix AS (
  SELECT player,
    count(*) FILTER (WHERE category = 'scoring') AS scoring,
    count(*) FILTER (WHERE category = 'rebounding') AS rebounding,
    count(*) FILTER (WHERE category = 'assists') AS assists,
    count(*) FILTER (WHERE category = 'blocks') AS blocks
  FROM leaders GROUP BY player
)"""

TEAM_AVERAGES_SQL = f"""
WITH {REPORT_CTE}
SELECT team_name,
  round_even(avg(game_points) * 10, 0) / 10 AS avg_points,
  round_even(avg(total_reb) * 10, 0) / 10 AS avg_reb,
  round_even(avg(total_ast) * 10, 0) / 10 AS avg_ast,
  round_even(avg(total_blk) * 10, 0) / 10 AS avg_blk
FROM report WHERE team_name IS NOT NULL GROUP BY team_name
"""

LEADER_FREQUENCY_SQL = f"""
WITH {REPORT_CTE}, {LEADERS_CTE}
SELECT category, player, count(*) AS games FROM leaders GROUP BY category, player
"""

LEADER_COUNT_MATRIX_SQL = f"""
WITH {REPORT_CTE}, {LEADERS_CTE}
SELECT player, scoring, rebounding, assists, blocks FROM matrix
"""

PLAYER_IMPACT_SQL = f"""
WITH {REPORT_CTE}, {LEADERS_CTE}
SELECT player, scoring, rebounding, assists, blocks,
       'Total: ' || CAST(scoring + rebounding + assists + blocks AS VARCHAR) AS total_label
FROM matrix ORDER BY scoring + rebounding + assists + blocks DESC, player LIMIT 8
"""

IMPACT_STACK_OFFSETS_SQL = f"""
WITH {REPORT_CTE}, {LEADERS_CTE},
top AS (SELECT * FROM matrix
        ORDER BY scoring + rebounding + assists + blocks DESC, player LIMIT 8)
SELECT player, 'scoring' AS category, scoring AS count, 0 AS "offset" FROM top
UNION ALL SELECT player, 'rebounding', rebounding, scoring FROM top
UNION ALL SELECT player, 'assists', assists, scoring + rebounding FROM top
UNION ALL SELECT player, 'blocks', blocks, scoring + rebounding + assists FROM top
"""

TOP_SCORERS_SQL = f"""
WITH {REPORT_CTE}
SELECT player, games, CAST(row_number() OVER (ORDER BY games DESC, player) AS INTEGER) AS rank
FROM (SELECT best_scorer AS player, count(*) AS games FROM report
      WHERE best_scorer IS NOT NULL AND best_scorer <> '' GROUP BY best_scorer)
ORDER BY games DESC, player LIMIT 5
"""

SEASON_TOP_SCORERS_SQL = f"""
WITH {REPORT_CTE},
season AS (SELECT id AS match_id, max(season) AS season FROM games GROUP BY id),
counts AS (
  SELECT s.season, r.best_scorer AS player, count(*) AS games
  FROM report r JOIN season s USING (match_id)
  WHERE r.best_scorer IS NOT NULL AND r.best_scorer <> ''
  GROUP BY s.season, r.best_scorer)
SELECT season, player, games, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY games DESC, player) AS rank
  FROM counts) WHERE rank <= 5
"""

POINTS_CTE = """
pts AS (SELECT match_id, team_id, team_name, game_points FROM report
        WHERE team_name IS NOT NULL AND game_points IS NOT NULL),
q AS (
  SELECT team_name, count(*) AS n,
    quantile_cont(game_points, 0.25) AS q1, quantile_cont(game_points, 0.5) AS median,
    quantile_cont(game_points, 0.75) AS q3
  FROM pts GROUP BY team_name
),
dist AS (
  SELECT q.team_name, q.n, q.q1, q.median, q.q3,
    min(p.game_points) FILTER (WHERE p.game_points >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
    max(p.game_points) FILTER (WHERE p.game_points <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q JOIN pts p USING (team_name) GROUP BY ALL
)"""

POINTS_DISTRIBUTION_SQL = f"""
WITH {REPORT_CTE}, {POINTS_CTE}
SELECT team_name, n, q1, median, q3, lower_whisker, upper_whisker FROM dist
"""

POINTS_OUTLIERS_SQL = f"""
WITH {REPORT_CTE}, {POINTS_CTE}
SELECT p.match_id, p.team_id, p.team_name, p.game_points
FROM pts p JOIN dist d USING (team_name)
WHERE p.game_points < d.lower_whisker OR p.game_points > d.upper_whisker
"""

# ---------------------------------------------------------------------------
# Stat lines: flat columns, latest versions, audits.

STAT_LINE_COLUMNS_SQL = """
SELECT id, landed_at, source_file, game.id AS game_id, team.id AS team_id,
       team.full_name AS team_name,
       concat_ws(' ', player.first_name, player.last_name) AS player_name,
       pts, reb, ast, blk
FROM stat_lines
"""

TRACKED_TEAM_FILTER_SQL = f"""
WITH {TRACKED_CTE}
SELECT id, landed_at, source_file, game.id AS game_id, team.id AS team_id
FROM stat_lines WHERE team.id IN (SELECT team_id FROM tracked)
"""

LATEST_LINES_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM stat_lines) WHERE rn = 1
)"""

PLAYER_TOTALS_SQL = f"""
WITH {LATEST_LINES_CTE}
SELECT player.id AS player_id, count(DISTINCT game.id) AS games,
  CAST(sum(pts) AS BIGINT) AS pts, CAST(sum(reb) AS BIGINT) AS reb,
  CAST(sum(ast) AS BIGINT) AS ast, CAST(sum(blk) AS BIGINT) AS blk
FROM cur WHERE game.id IS NOT NULL GROUP BY player.id
"""

PLAYER_GAME_LOG_SQL = f"""
WITH {LATEST_LINES_CTE}
SELECT id AS stat_id, player.id AS player_id, game.id AS game_id, game.season AS season,
       game.date AS date, team.id AS team_id, min, pts, reb, ast, blk
FROM cur WHERE game.id IS NOT NULL
"""

PLAYER_SEASON_AVERAGES_SQL = f"""
WITH {LATEST_LINES_CTE}
SELECT player.id AS player_id, game.season AS season, count(DISTINCT game.id) AS games,
  avg(pts) AS avg_pts, avg(reb) AS avg_reb, avg(ast) AS avg_ast, avg(blk) AS avg_blk
FROM cur WHERE game IS NOT NULL GROUP BY player.id, game.season
"""

NAMESAKE_AUDIT_SQL = """
SELECT game.id AS game_id, team.id AS team_id,
       concat_ws(' ', player.first_name, player.last_name) AS player_name,
       list(DISTINCT player.id ORDER BY player.id) FILTER (WHERE player.id IS NOT NULL) AS player_ids
FROM stat_lines WHERE game.id IS NOT NULL AND team.id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT player.id) >= 2
"""

CONFLICTING_STAT_LINES_SQL = f"""
WITH {KEPT_CTE}
SELECT game_id, team_id, player_name, count(*) AS lines,
       count(DISTINCT struct_pack(pts, reb, ast, blk)) AS versions
FROM lines GROUP BY ALL HAVING count(DISTINCT struct_pack(pts, reb, ast, blk)) >= 2
"""

ORPHAN_STAT_LINES_SQL = """
SELECT id, game.id AS game_id, team.id AS team_id, landed_at FROM stat_lines l
WHERE game.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM games g WHERE g.id = l.game.id)
"""

LANDING_DELAY_PROFILE_SQL = """
WITH tip AS (SELECT id, max(datetime) AS tipoff FROM games WHERE datetime IS NOT NULL GROUP BY id),
d AS (SELECT l.game.season AS season, epoch_us(l.landed_at) - epoch_us(t.tipoff) AS delay
      FROM stat_lines l JOIN tip t ON t.id = l.game.id)
SELECT season, count(*) AS lines,
  count(*) FILTER (WHERE delay > 86400000000) AS late_1d,
  count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_7d,
  count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_30d,
  max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY season
"""

# ---------------------------------------------------------------------------
# Game listing.

HOME_SIDES_SQL = f"""
WITH {TRACKED_CTE}
SELECT id AS match_id, home_team.id AS team_id, home_team.full_name AS team_name,
       home_team_score AS points
FROM games WHERE home_team.id IN (SELECT team_id FROM tracked)
"""

VISITOR_SIDES_SQL = f"""
WITH {TRACKED_CTE}
SELECT id AS match_id, visitor_team.id AS team_id, visitor_team.full_name AS team_name,
       visitor_team_score AS points
FROM games WHERE visitor_team.id IN (SELECT team_id FROM tracked)
"""

UNION_SIDES_SQL = f"""
WITH {TRACKED_CTE}
SELECT id AS match_id, home_team.id AS team_id, home_team.full_name AS team_name,
       home_team_score AS points
FROM games WHERE home_team.id IN (SELECT team_id FROM tracked)
UNION ALL
SELECT id, visitor_team.id, visitor_team.full_name, visitor_team_score
FROM games WHERE visitor_team.id IN (SELECT team_id FROM tracked)
"""

LATEST_GAMES_CTE = """
latest AS (
  SELECT id, season, status, home_team.id AS home_team_id, visitor_team.id AS visitor_team_id,
         home_team_score, visitor_team_score, landed_at, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
        FROM games) WHERE rn = 1
),
fin AS (
  SELECT * FROM latest
  WHERE status = 'Final' AND home_team_score IS NOT NULL AND visitor_team_score IS NOT NULL
),
results AS (
  SELECT home_team_id AS team_id, season, home_team_score AS own, visitor_team_score AS opp FROM fin
  UNION ALL SELECT visitor_team_id, season, visitor_team_score, home_team_score FROM fin
)"""

GAME_LATEST_VERSION_SQL = f"""
WITH {LATEST_GAMES_CTE}
SELECT * FROM latest
"""

GAME_STATUS_TIMELINE_SQL = """
WITH copies AS (
  SELECT DISTINCT id, landed_at, source_file, status, home_team_score, visitor_team_score FROM games)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST) AS INTEGER) AS seq,
  landed_at, source_file, status, home_team_score, visitor_team_score
FROM copies
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH {LATEST_GAMES_CTE}
SELECT team_id, season, count(*) AS games,
  count(*) FILTER (WHERE own > opp) AS wins, count(*) FILTER (WHERE own < opp) AS losses,
  CAST(sum(own) AS BIGINT) AS points_for, CAST(sum(opp) AS BIGINT) AS points_against
FROM results WHERE team_id IS NOT NULL GROUP BY team_id, season
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {LATEST_GAMES_CTE},
pairs AS (
  SELECT least(home_team_id, visitor_team_id) AS team_a,
         greatest(home_team_id, visitor_team_id) AS team_b,
         CASE WHEN home_team_id < visitor_team_id THEN home_team_score ELSE visitor_team_score END AS a,
         CASE WHEN home_team_id < visitor_team_id THEN visitor_team_score ELSE home_team_score END AS b
  FROM fin WHERE home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL)
SELECT team_a, team_b, count(*) AS games,
  count(*) FILTER (WHERE a > b) AS team_a_wins, count(*) FILTER (WHERE b > a) AS team_b_wins
FROM pairs GROUP BY team_a, team_b
"""

CONFERENCE_STANDINGS_SQL = f"""
WITH {LATEST_GAMES_CTE},
rec AS (
  SELECT season, team_id, count(*) FILTER (WHERE own > opp) AS wins,
         count(*) FILTER (WHERE own < opp) AS losses
  FROM results WHERE team_id IS NOT NULL GROUP BY season, team_id)
SELECT r.season, t.conference, r.team_id, r.wins, r.losses,
  CAST(row_number() OVER (PARTITION BY r.season, t.conference
       ORDER BY r.wins DESC, r.losses, r.team_id) AS INTEGER) AS rank
FROM rec r JOIN teams t ON t.id = r.team_id WHERE t.conference IS NOT NULL
"""

DUPLICATE_GAME_AUDIT_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT source_file) AS sources,
       count(DISTINCT struct_pack(home_team_score, visitor_team_score)) AS score_versions
FROM games GROUP BY id HAVING count(*) >= 2
"""

# ---------------------------------------------------------------------------
# Requests of a collection run.

REQUESTS_CTE = f"""{TRACKED_CTE},
requests AS (
  SELECT tr.team_id, min(w.full_name) AS full_name, w.season
  FROM watchlist w JOIN tracked tr ON tr.full_name = w.full_name
  GROUP BY tr.team_id, w.season
),
tsg AS (
  SELECT p.team_id, p.season, p.game_id, pg.date,
         coalesce(pg.home_id = p.team_id, false) AS home
  FROM (SELECT DISTINCT r.team_id, r.season, g.game_id FROM requests r JOIN (
          SELECT id AS game_id, season, home_team.id AS team_id FROM games
          UNION ALL SELECT id, season, visitor_team.id FROM games) g
        ON g.team_id = r.team_id AND g.season = r.season) p
  JOIN (SELECT id, max(date) AS date, arg_max_null(home_team.id, landed_at) AS home_id
        FROM games GROUP BY id) pg ON pg.id = p.game_id
),
batches AS (
  SELECT team_id, season, CAST((rn - 1) // 5 AS INTEGER) AS batch,
         list(game_id ORDER BY game_id) AS game_ids
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_id) AS rn FROM tsg)
  GROUP BY ALL
)"""

RESOLVE_TEAM_IDS_SQL = """
SELECT CAST(min(w.position) AS INTEGER) AS position, w.full_name,
       (SELECT max(t.id) FROM teams t WHERE t.full_name = w.full_name) AS team_id
FROM watchlist w GROUP BY w.full_name
"""

TEAM_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, full_name, season FROM requests
"""

TEAM_SEASON_GAMES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, season, game_id, date, home FROM tsg
"""

TEAM_GAME_IDS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, season, list(game_id ORDER BY game_id) AS game_ids, count(*) AS n_games
FROM tsg GROUP BY team_id, season
"""

BATCH_GAME_IDS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, season, batch, game_ids FROM batches
"""

REQUEST_URLS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, season,
  'https://api.courtfeed.example/v1/games?seasons[]=' || season || '&team_ids[]=' || team_id AS url
FROM requests
"""

STATS_REQUEST_PLAN_SQL = f"""
WITH {REQUESTS_CTE}
SELECT team_id, season, batch, CAST(len(game_ids) AS INTEGER) AS n_ids,
  'https://api.courtfeed.example/v1/stats?team_ids[]=' || team_id ||
  array_to_string(list_transform(game_ids, lambda x: '&game_ids[]=' || x), '') AS url
FROM batches
"""

STATS_FOR_GAMES_SQL = f"""
WITH {REQUESTS_CTE}
SELECT l.id, l.game.id AS game_id, l.team.id AS team_id, l.landed_at
FROM stat_lines l
WHERE l.game IS NOT NULL AND l.team.id IS NOT NULL
  AND EXISTS (SELECT 1 FROM tsg WHERE tsg.team_id = l.team.id AND tsg.game_id = l.game.id)
"""


# ---------------------------------------------------------------------------
# Runs and form over time.

PLAYER_SCORING_STREAKS_SQL = f"""
WITH {REPORT_CTE},
cal AS (
  SELECT id AS match_id, arg_max(season, (landed_at, source_file)) AS season,
         arg_max(date, (landed_at, source_file)) AS date,
         arg_max(status, (landed_at, source_file)) AS status,
         arg_max([home_team.id, visitor_team.id], (landed_at, source_file)) AS teams
  FROM games GROUP BY id
),
schedule AS (SELECT match_id, season, date, status, unnest(teams) AS team_id FROM cal),
numbered AS (
  -- A finished game without stat lines is one of the team's games as well.
  SELECT s.team_id, s.season, r.best_scorer AS player,
         row_number() OVER (PARTITION BY s.team_id, s.season ORDER BY s.date, s.match_id) AS n
  FROM schedule s LEFT JOIN report r USING (match_id, team_id) WHERE s.status = 'Final' OR r.match_id IS NOT NULL
),
led AS (
  SELECT *, n - row_number() OVER (PARTITION BY team_id, season, player ORDER BY n) AS island
  FROM numbered WHERE player IS NOT NULL AND player <> ''
),
runs AS (SELECT team_id, season, player, island, count(*) AS run FROM led GROUP BY ALL)
SELECT team_id, season, player, CAST(sum(run) AS BIGINT) AS games_led, max(run) AS longest_streak
FROM runs GROUP BY team_id, season, player
"""

TEAM_ROLLING_FORM_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT id, status, date, season, home_team.id AS home_team_id, visitor_team.id AS visitor_team_id,
           home_team_score, visitor_team_score,
           row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM games) WHERE rn = 1
),
fin AS (SELECT * FROM cur WHERE status = 'Final' AND home_team_score IS NOT NULL
                              AND visitor_team_score IS NOT NULL),
sides AS (
  SELECT home_team_id AS team_id, season, id AS game_id, date, home_team_score AS own,
         visitor_team_score AS opp FROM fin
  UNION ALL
  SELECT visitor_team_id, season, id, date, visitor_team_score, home_team_score FROM fin
)
SELECT team_id, season, game_id, date, count(*) OVER w AS games,
  CAST(sum(CASE WHEN own > opp THEN 1 ELSE 0 END) OVER w AS BIGINT) AS wins,
  avg(own) OVER w AS avg_points_for, avg(opp) OVER w AS avg_points_against
FROM sides WHERE team_id IS NOT NULL
WINDOW w AS (PARTITION BY team_id, season ORDER BY date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


# The report over rows landed before 2022-01-01 (the default cutoff), against
# the report over all rows.
LATE_CORRECTION_AUDIT_SQL = f"""
WITH games_early AS (SELECT * FROM games WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
stat_lines_early AS (SELECT * FROM stat_lines WHERE landed_at < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
{report_ctes()}, {report_ctes("games_early", "stat_lines_early", "_early")},
j AS (
  SELECT coalesce(b.match_id, a.match_id) AS match_id, coalesce(b.team_id, a.team_id) AS team_id,
    CASE WHEN b.match_id IS NULL THEN 'added' WHEN a.match_id IS NULL THEN 'removed'
         WHEN (b.team_name, b.game_points, b.total_pts, b.total_reb, b.total_ast, b.total_blk,
               b.best_scorer, b.best_rebounder, b.best_assist, b.best_blocker)
              IS DISTINCT FROM
              (a.team_name, a.game_points, a.total_pts, a.total_reb, a.total_ast, a.total_blk,
               a.best_scorer, a.best_rebounder, a.best_assist, a.best_blocker) THEN 'changed' END AS change,
    b.game_points AS before_game_points, a.game_points AS after_game_points,
    b.total_pts AS before_total_pts, a.total_pts AS after_total_pts,
    b.best_scorer AS before_best_scorer, a.best_scorer AS after_best_scorer
  FROM report_early b FULL OUTER JOIN report a ON a.match_id = b.match_id AND a.team_id = b.team_id
)
SELECT * FROM j WHERE change IS NOT NULL
"""

# Current stat lines: the last landed row of each id.
CURRENT_LINES_CTE = """
current_lines AS (
  SELECT id, min, pts, player.id AS player_id, player.first_name || ' ' || player.last_name AS spelling,
         team.id AS team_id, game.id AS game_id, game.date AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC) AS rn
        FROM stat_lines) WHERE rn = 1
)"""

TEAM_RECORD_WITH_PLAYER_SQL = f"""
WITH {LATEST_GAMES_CTE}, {CURRENT_LINES_CTE},
sides AS (
  SELECT id, season, home_team_id AS team_id, home_team_score - visitor_team_score AS margin FROM fin
  UNION ALL SELECT id, season, visitor_team_id, visitor_team_score - home_team_score FROM fin
),
appearances AS (
  SELECT DISTINCT game_id, team_id, player_id FROM current_lines WHERE min IS NOT NULL AND player_id IS NOT NULL
),
roster AS (
  SELECT DISTINCT s.season, s.team_id, a.player_id FROM sides s JOIN appearances a ON a.game_id = s.id AND a.team_id = s.team_id
),
games_of AS (
  SELECT r.season, r.team_id, r.player_id, s.margin,
    EXISTS (SELECT 1 FROM appearances a WHERE a.game_id = s.id AND a.team_id = r.team_id AND a.player_id = r.player_id) AS played
  FROM roster r JOIN sides s ON s.season = r.season AND s.team_id = r.team_id
)
SELECT season, team_id, player_id,
  count(*) FILTER (WHERE played) AS games_with, count(*) FILTER (WHERE played AND margin > 0) AS wins_with,
  avg(margin) FILTER (WHERE played) AS margin_with,
  count(*) FILTER (WHERE NOT played) AS games_without, count(*) FILTER (WHERE NOT played AND margin > 0) AS wins_without,
  avg(margin) FILTER (WHERE NOT played) AS margin_without
FROM games_of GROUP BY season, team_id, player_id
"""

PLAYER_DIRECTORY_SQL = f"""
WITH {CURRENT_LINES_CTE},
names AS (
  SELECT player_id, spelling, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, spelling) AS place
  FROM current_lines WHERE spelling IS NOT NULL GROUP BY player_id, spelling
),
teams_of AS (
  SELECT player_id, team_id, row_number() OVER (PARTITION BY player_id ORDER BY date DESC, id DESC) AS place
  FROM current_lines WHERE date IS NOT NULL AND team_id IS NOT NULL
)
SELECT c.player_id, any_value(n.spelling) AS player_name, count(DISTINCT c.spelling) AS spellings,
  any_value(t.team_id) AS team_id, min(c.date) AS first_date, max(c.date) AS last_date
FROM current_lines c
LEFT JOIN names n ON n.player_id = c.player_id AND n.place = 1
LEFT JOIN teams_of t ON t.player_id = c.player_id AND t.place = 1
WHERE c.player_id IS NOT NULL GROUP BY c.player_id
"""

WAREHOUSE_LOAD_SQL = f"""
WITH {LATEST_GAMES_CTE}, {CURRENT_LINES_CTE},
loaded AS (SELECT * FROM current_lines WHERE player_id IS NOT NULL)
SELECT g.id AS game_id, g.season,
  count(*) FILTER (WHERE l.team_id = g.home_team_id) AS home_lines,
  count(*) FILTER (WHERE l.team_id = g.visitor_team_id) AS visitor_lines,
  CAST(sum(l.pts) FILTER (WHERE l.team_id = g.home_team_id) AS BIGINT) AS home_pts,
  CAST(sum(l.pts) FILTER (WHERE l.team_id = g.visitor_team_id) AS BIGINT) AS visitor_pts
FROM latest g LEFT JOIN loaded l ON l.game_id = g.id GROUP BY g.id, g.season
"""
