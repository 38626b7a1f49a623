"""Answer API requests from stored tables.

Gives the page log that the paged API would give for games listings and stats
batches, out of ``games`` and ``stat_lines`` rows collected before. Used to collect
again without the API: to replay a run, or to try one out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.columns import latest

LANDING = ("landed_at", "source_file")


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and record id the newest record as JSON. ``rows`` has the keys, ``id``, the landing columns and ``record``."""
    return (rows.groupBy(*keys, "id").agg(latest(*LANDING, "record").alias("v"))
            .select(*keys, "id", F.to_json("v.record").alias("record")))


def _record(table: DataFrame) -> Column:
    return F.struct(*[c for c in table.columns if c not in LANDING]).alias("record")


def stored_answers(requests: DataFrame, games: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """(chain_id, id, record) of every record that answers a request.

    A games request is answered by all games that its team played in its season, a
    stats request by the team's lines in the games named in its URL.
    """
    listed = games.select(F.explode(F.array_distinct(F.array("home_team.id", "visitor_team.id"))).alias("team_id"),
                          "season", "id", *LANDING, _record(games))
    asked = requests.where("entity = 'games'").select("chain_id", "team_id", "season")
    found = asked.join(_newest(listed, ["team_id", "season"]), ["team_id", "season"]).select("chain_id", "id", "record")

    lines = stat_lines.select(F.col("team.id").alias("team_id"), F.col("game.id").alias("game_id"), "id", *LANDING, _record(stat_lines))
    numbers = F.regexp_extract_all("request_url", F.lit(r"game_ids\[\]=(\d+)"), F.lit(1)).cast("array<long>")
    asked = requests.where("entity = 'stats'").select("chain_id", "team_id", F.explode(F.array_distinct(numbers)).alias("game_id"))
    wanted = lines.join(asked.select("team_id", "game_id").distinct(), ["team_id", "game_id"], "left_semi")
    stats = asked.join(_newest(wanted, ["team_id", "game_id"]), ["team_id", "game_id"]).select("chain_id", "id", "record")
    return found.unionByName(stats)


def stored_pages(requests: DataFrame, games: DataFrame, stat_lines: DataFrame, per_page: int = 100) -> DataFrame:
    """The page log of the requests (chain_id, entity, team_id, season, request_url), answered from stored rows.

    Records come in the order of their ids, ``per_page`` to a page; the cursor is the last
    id of a page. A request without records gets one page with an empty ``data`` array.
    """
    order = Window.partitionBy("chain_id").orderBy("id")  # one request's records: a season of a team, or five games
    paged = (stored_answers(requests, games, stat_lines)
             .withColumn("attempt", F.ceil(F.row_number().over(order) / per_page).cast("int"))
             .groupBy("chain_id", "attempt")
             .agg(F.max("id").alias("last_id"), F.sort_array(F.collect_list(F.struct("id", "record"))).alias("found")))
    chain = Window.partitionBy("chain_id").orderBy("attempt")
    paged = paged.select("chain_id", "attempt", "found", F.lag("last_id").over(chain).cast("string").alias("cursor"),
                         F.when(F.lead("attempt").over(chain).isNotNull(), F.col("last_id")).alias("next_cursor"))
    log = requests.select("chain_id", "entity", "team_id", "season", "request_url").join(paged, "chain_id", "left")
    body = F.concat(F.lit('{"data":['), F.coalesce(F.array_join(F.transform("found", lambda r: r.record), ","), F.lit("")),
                    F.lit('],"meta":{"next_cursor":'), F.coalesce(F.col("next_cursor").cast("string"), F.lit("null")), F.lit("}}"))
    url = F.when(F.col("cursor").isNull(), F.col("request_url")).otherwise(F.concat("request_url", F.lit("&cursor="), "cursor"))
    attempt = F.coalesce("attempt", F.lit(1))
    return log.select(F.xxhash64("chain_id", attempt).alias("page_id"), "chain_id", "entity", "team_id", "season",
                      attempt.alias("attempt"), "cursor", url.alias("request_url"), F.current_timestamp().alias("fetched_at"),
                      F.lit(200).alias("http_status"), body.alias("body"))
