"""Reference SQL (DuckDB dialect) for the page-log and landed-file readers.

DuckDB's JSON functions judge the same bodies independently of Spark's
VARIANT parser; tests run these over the same tables and compare.
"""

# Page envelope facts: validity, kind of data and meta, cursor, record count.
PAGE_FACTS_CTE = """
p AS (
  -- JSON functions only ever see valid JSON: an invalid body becomes null.
  SELECT page_id, chain_id, entity, team_id, season, attempt, cursor,
         json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body
  FROM api_pages
),
q AS (
  SELECT *,
    CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.data') END AS data_type,
    CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.meta') END AS meta_type
  FROM p
),
r AS (
  SELECT *,
    CASE WHEN meta_type = 'OBJECT' THEN json_extract_string(body, '$.meta.next_cursor') END AS next_cursor,
    CASE WHEN data_type = 'ARRAY' THEN CAST(json_array_length(body, '$.data') AS INTEGER) END AS records,
    CASE WHEN NOT valid THEN 'bad_json'
         WHEN data_type IS DISTINCT FROM 'ARRAY' THEN 'missing_data'
         WHEN meta_type IS NOT NULL AND meta_type <> 'OBJECT' THEN 'bad_envelope' END AS base
  FROM q
),
decoded AS (
  SELECT page_id, chain_id, entity, team_id, season, attempt, cursor, body, data_type,
    next_cursor, records,
    coalesce(base,
      CASE WHEN next_cursor IS NOT NULL AND EXISTS (
        SELECT 1 FROM api_pages e WHERE e.chain_id = r.chain_id AND e.attempt < r.attempt
          AND e.cursor = r.next_cursor) THEN 'cursor_loop' END,
      'ok') AS status
  FROM r
)"""

PAGE_DECODE_SQL = f"""
WITH {PAGE_FACTS_CTE}
SELECT page_id, chain_id, attempt, status, next_cursor, records FROM decoded
"""

CURSOR_CHAINS_SQL = f"""
WITH {PAGE_FACTS_CTE},
marked AS (
  SELECT d.*, EXISTS (SELECT 1 FROM api_pages l WHERE l.chain_id = d.chain_id
                      AND l.attempt > d.attempt AND l.cursor IS NOT DISTINCT FROM d.cursor) AS retried
  FROM decoded d
),
kept AS (
  SELECT *, lag(next_cursor) OVER w AS prev_next, row_number() OVER w AS rn,
         lead(attempt) OVER w AS nxt
  FROM marked WHERE NOT retried
  WINDOW w AS (PARTITION BY chain_id ORDER BY attempt)
),
good AS (
  SELECT chain_id, count(*) AS pages,
    CAST(coalesce(sum(records) FILTER (WHERE status IN ('ok', 'bad_envelope', 'cursor_loop')), 0) AS BIGINT) AS records,
    bool_and(status = 'ok'
             AND (CASE WHEN rn = 1 THEN cursor IS NULL ELSE cursor IS NOT DISTINCT FROM prev_next END)
             AND (nxt IS NOT NULL OR next_cursor IS NULL)) AS complete
  FROM kept GROUP BY chain_id
),
allr AS (
  SELECT chain_id, max(entity) AS entity, max(team_id) AS team_id, max(season) AS season,
         count(*) AS fetches, arg_max(status, attempt) AS stop_status
  FROM marked GROUP BY chain_id
)
SELECT a.chain_id, a.entity, a.team_id, a.season, a.fetches, g.pages, g.records, g.complete, a.stop_status
FROM allr a JOIN good g USING (chain_id)
"""

CHAIN_RESUME_POINTS_SQL = f"""
WITH {PAGE_FACTS_CTE},
marked AS (
  SELECT d.*, a.request_url,
    EXISTS (SELECT 1 FROM api_pages l WHERE l.chain_id = d.chain_id
            AND l.attempt > d.attempt AND l.cursor IS NOT DISTINCT FROM d.cursor) AS retried
  FROM decoded d JOIN api_pages a USING (page_id)
),
kept AS (
  SELECT *, lag(next_cursor) OVER w AS prev_next, row_number() OVER w AS rn
  FROM marked WHERE NOT retried
  WINDOW w AS (PARTITION BY chain_id ORDER BY attempt)
),
judged AS (
  SELECT *, CASE WHEN rn = 1 THEN cursor IS NULL ELSE cursor IS NOT DISTINCT FROM prev_next END AS linked,
    regexp_replace(regexp_replace(request_url, '[?&]cursor=[^&]*', '', 'g'), '^([^?]*)&', '\\1?') AS base
  FROM kept
),
chains AS (
  SELECT chain_id, max(entity) AS entity, max(team_id) AS team_id, max(season) AS season,
    min(base) AS base,
    arg_min_null(status, attempt) FILTER (WHERE NOT (status = 'ok' AND linked)) AS b_status,
    arg_min_null(linked, attempt) FILTER (WHERE NOT (status = 'ok' AND linked)) AS b_linked,
    arg_min_null(cursor, attempt) FILTER (WHERE NOT (status = 'ok' AND linked)) AS b_cursor,
    arg_min_null(prev_next, attempt) FILTER (WHERE NOT (status = 'ok' AND linked)) AS b_prev,
    count(*) FILTER (WHERE NOT (status = 'ok' AND linked)) AS n_bad,
    arg_max_null(next_cursor, attempt) AS last_next
  FROM judged GROUP BY chain_id
),
acts AS (
  SELECT chain_id, entity, team_id, season, base,
    CASE WHEN n_bad = 0 THEN 'continue'
         WHEN b_status = 'ok' AND NOT b_linked THEN 'continue'
         WHEN b_status IN ('bad_json', 'missing_data') THEN 'retry' ELSE 'manual' END AS action,
    CASE WHEN n_bad = 0 THEN last_next
         WHEN b_status = 'ok' AND NOT b_linked THEN b_prev
         WHEN b_status IN ('bad_json', 'missing_data') THEN b_cursor END AS resume_cursor
  FROM chains WHERE n_bad > 0 OR last_next IS NOT NULL
)
SELECT chain_id, entity, team_id, season, action, resume_cursor,
  CASE WHEN action = 'manual' THEN NULL
       WHEN resume_cursor IS NULL THEN base
       ELSE base || CASE WHEN contains(base, '?') THEN '&' ELSE '?' END || 'cursor=' || resume_cursor END
    AS resume_url
FROM acts
"""

# Integral JSON numbers as BIGINT; anything else null.
INTEGRAL_ID = """CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
                     WHEN json_type(e, '$.id') = 'DOUBLE'
                      AND CAST(json_extract(e, '$.id') AS DOUBLE) = floor(CAST(json_extract(e, '$.id') AS DOUBLE))
                     THEN TRY_CAST(CAST(json_extract(e, '$.id') AS DOUBLE) AS BIGINT) END"""

RAW_PAGE_INGEST_SQL = f"""
WITH {PAGE_FACTS_CTE},
elems AS (
  SELECT page_id, entity, chain_id, unnest(range(records)) AS pos, body
  FROM decoded WHERE data_type = 'ARRAY'
),
e AS (SELECT page_id, CAST(pos AS INTEGER) AS pos, entity, chain_id,
             json_extract(body, '$.data[' || pos || ']') AS e FROM elems)
SELECT page_id, pos, entity, chain_id, {INTEGRAL_ID} AS record_id FROM e
"""

JSON_FIELDS_SQL = f"""
WITH {PAGE_FACTS_CTE},
f AS (
  SELECT page_id, cursor,
         json_extract(body, '$.data[0]') AS first_e,
         json_extract(body, '$.data[' || (records - 1) || ']') AS last_e
  FROM decoded WHERE data_type = 'ARRAY' AND records >= 1
)
SELECT page_id,
  (SELECT {INTEGRAL_ID} FROM (SELECT first_e AS e)) AS first_id,
  (SELECT {INTEGRAL_ID} FROM (SELECT last_e AS e)) AS last_id,
  CASE WHEN regexp_full_match(cursor, '[0-9]+') THEN TRY_CAST(cursor AS BIGINT) END AS cursor_value
FROM f
"""

# Elements of each parsable file after removing one level of nesting.
FLAT_CTE = """
docs AS (
  SELECT file_id, path, CAST(CASE WHEN json_valid(content) THEN content ELSE 'null' END AS JSON) AS doc
  FROM landed_files WHERE json_valid(content)
),
lists AS (
  SELECT file_id, path,
    CASE WHEN json_type(doc) = 'ARRAY'
         THEN flatten(list_transform(json_extract(doc, '$[*]'), lambda x:
              CASE WHEN json_type(x) = 'ARRAY' THEN json_extract(x, '$[*]') ELSE [x] END))
         ELSE [doc] END AS elems,
    CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc) ELSE 1 END AS before
  FROM docs
),
flat AS (
  SELECT file_id, path, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e
  FROM lists
)"""

FLATTEN_PAGES_SQL = f"""
WITH {FLAT_CTE}
SELECT file_id, pos, json_type(e) = 'OBJECT' AS is_object,
       CASE WHEN json_type(e) = 'OBJECT' THEN {INTEGRAL_ID} END AS record_id
FROM flat
"""

FLATTEN_AUDIT_SQL = f"""
WITH {FLAT_CTE}
SELECT f.file_id, f.path, l.file_id IS NOT NULL AS parsed,
       CAST(l.before AS INTEGER) AS before, CAST(len(l.elems) AS INTEGER) AS after
FROM landed_files f LEFT JOIN lists l USING (file_id)
"""

JSON_DISCOVER_SQL = """
SELECT file_id, path, regexp_extract(path, '[^/]*$') AS file_name,
       starts_with(regexp_extract(path, '[^/]*$'), 'transformed_') AS transformed
FROM landed_files WHERE ends_with(path, '.json')
"""


def _integral(path: str) -> str:
    """SQL for the integral JSON number at ``path`` of ``e`` as BIGINT."""
    return INTEGRAL_ID.replace("'$.id'", f"'{path}'")


def _text(path: str) -> str:
    return f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN json_extract_string(e, '{path}') END"


RAW_FLAT_CTE = FLAT_CTE.replace(
    "  FROM landed_files WHERE json_valid(content)",
    "  FROM landed_files WHERE json_valid(content) AND ends_with(path, '{suffix}') "
    "AND NOT starts_with(regexp_extract(path, '[^/]*$'), 'transformed_')")

JSON_SCAN_GAMES_SQL = f"""
WITH {RAW_FLAT_CTE.format(suffix='_games.json')}
SELECT file_id, pos, {_integral('$.id')} AS id,
  CAST(CASE WHEN {_integral('$.season')} BETWEEN -2147483648 AND 2147483647
            THEN {_integral('$.season')} END AS INTEGER) AS season,
  {_text('$.status')} AS status,
  {_integral('$.home_team.id')} AS home_team_id, {_integral('$.visitor_team.id')} AS visitor_team_id,
  {_integral('$.home_team_score')} AS home_team_score,
  {_integral('$.visitor_team_score')} AS visitor_team_score
FROM flat WHERE json_type(e) = 'OBJECT'
"""

JSON_SCAN_STATS_SQL = f"""
WITH {RAW_FLAT_CTE.format(suffix='_stats.json')}
SELECT file_id, pos, {_integral('$.id')} AS id, {_integral('$.game.id')} AS game_id,
  {_integral('$.team.id')} AS team_id,
  {_text('$.player.first_name')} AS first_name, {_text('$.player.last_name')} AS last_name,
  {_integral('$.pts')} AS pts, {_integral('$.reb')} AS reb, {_integral('$.ast')} AS ast,
  {_integral('$.blk')} AS blk
FROM flat WHERE json_type(e) = 'OBJECT'
"""

WRITE_FLAT_JSON_SQL = JSON_SCAN_GAMES_SQL

# Ids of the fetched records, with their page and place.
FETCHED_CTE = f"""
elems AS (
  SELECT page_id, entity, chain_id, unnest(range(records)) AS pos, body
  FROM decoded WHERE data_type = 'ARRAY'
),
fetched AS (
  SELECT page_id, pos, entity, chain_id, CASE WHEN json_type(e) = 'OBJECT' THEN {INTEGRAL_ID} END AS record_id
  FROM (SELECT *, json_extract(body, '$.data[' || pos || ']') AS e FROM elems)
)"""

LANDING_REPAIR_SQL = f"""
WITH {PAGE_FACTS_CTE}, {FETCHED_CTE}, {RAW_FLAT_CTE.format(suffix='.json')},
landed AS (
  SELECT l.entity, CASE WHEN json_type(e) = 'OBJECT' THEN {INTEGRAL_ID} END AS record_id
  FROM flat JOIN landed_files l USING (file_id)
),
placed AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.entity, record_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM fetched f JOIN api_pages USING (page_id) WHERE record_id IS NOT NULL
)
SELECT entity, record_id, page_id, CAST(pos AS INTEGER) AS pos FROM placed p
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.entity = p.entity AND l.record_id = p.record_id)
"""

COLLECTION_RESUME_SQL = f"""
WITH {PAGE_FACTS_CTE}, {FETCHED_CTE},
chains AS ({CURSOR_CHAINS_SQL.replace("WITH " + PAGE_FACTS_CTE + ",", "WITH")}),
urls AS (SELECT chain_id, min(request_url) AS url FROM api_pages GROUP BY chain_id),
answers AS (
  SELECT c.chain_id, g.id AS record_id FROM chains c JOIN games g ON g.season = c.season
    AND c.team_id IN (g.home_team.id, g.visitor_team.id) WHERE c.entity = 'games' AND NOT c.complete
  UNION SELECT c.chain_id, s.id FROM chains c JOIN urls u USING (chain_id) JOIN stat_lines s ON s.team.id = c.team_id
    AND list_contains(regexp_extract_all(u.url, 'game_ids\\[\\]=(\\d+)', 1), CAST(s.game.id AS VARCHAR))
    WHERE c.entity = 'stats' AND NOT c.complete
),
found AS (
  SELECT chain_id, record_id, true AS logged FROM fetched WHERE record_id IS NOT NULL
  UNION ALL SELECT chain_id, record_id, false FROM answers
)
SELECT f.chain_id, f.record_id, c.entity, bool_or(logged) AS logged
FROM found f JOIN chains c USING (chain_id) GROUP BY f.chain_id, f.record_id, c.entity
"""
