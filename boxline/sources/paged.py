"""Collect pages from the paged stats API on the executors.

A request (one games listing of a team and season, or one stats batch of up
to five games) is followed through its cursors: each fetch is one row of the
page log, the same shape the decoders read. Chains are independent, so a
request table spread over ``n`` tasks fetches ``n`` chains at a time; each
task waits ``delay_seconds`` after every fetch, which bounds the request rate
at ``n / delay_seconds``.

The transport is a function ``url -> (http_status, body)``; ``http_transport``
is the live one. Responses are judged later, from the log, by
``boxline.sources.pages``; here only the cursor is read to know what to fetch
next.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.operators.games import DEFAULT_BASE_URL

Transport = Callable[[str], tuple[int, str]]

PAGE_LOG_SCHEMA = ("page_id bigint, chain_id bigint, entity string, team_id bigint, season int, "
                   "attempt int, cursor string, request_url string, fetched_at timestamp, "
                   "http_status int, body string")
NO_RESPONSE = 0  # logged as the status when a fetch times out or the connection fails
RETRY_STATUSES = frozenset({NO_RESPONSE, 429, 500, 502, 503, 504})


def http_transport(api_key: str | None = None, timeout: float = 30.0) -> Transport:
    """GET with an ``Authorization`` header; errors are returned as a status, not raised."""

    def get(url: str) -> tuple[int, str]:
        headers = {"Authorization": api_key} if api_key else {}
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:
            return NO_RESPONSE, str(err)

    return get


def with_cursor(url: str, cursor: str | None) -> str:
    """The request URL with ``cursor`` as an encoded query parameter."""
    if cursor is None:
        return url
    sep = "&" if urllib.parse.urlsplit(url).query else "?"
    return f"{url}{sep}cursor={urllib.parse.quote(cursor, safe='')}"


def next_cursor(body: str) -> tuple[bool, str | None]:
    """(parsed, cursor as text) of a response body."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return False, None
    meta = doc.get("meta") if isinstance(doc, dict) else None
    cur = meta.get("next_cursor") if isinstance(meta, dict) else None
    if cur is None or isinstance(cur, (dict, list)):
        return True, None
    return True, cur if isinstance(cur, str) else json.dumps(cur)


def follow_chain(transport: Transport, url: str, delay_seconds: float,
                 max_retries: int, sleep: Callable[[float], None] = time.sleep) -> Iterator[tuple]:
    """Yield (attempt, cursor, url, fetched_at, status, body) for one chain.

    Rate-limit, gateway and network errors and unparsable bodies are retried
    with the same cursor up to ``max_retries`` times in a row; the chain stops
    when no cursor comes back or when a cursor repeats.
    """
    cursor, seen, retries = None, set(), 0
    for attempt in count(1):
        target = with_cursor(url, cursor)
        status, body = transport(target)
        yield attempt, cursor, target, datetime.now(timezone.utc), status, body
        sleep(delay_seconds)
        parsed, nxt = next_cursor(body)
        if (status in RETRY_STATUSES or not parsed) and retries < max_retries:
            retries += 1
            continue
        retries = 0
        if nxt is None or nxt in seen:
            return
        seen.add(nxt)
        cursor = nxt


def fetch_pages(requests: DataFrame, transport: Transport, delay_seconds: float = 2.0,
                max_retries: int = 3,
                parallelism: int | None = None) -> DataFrame:
    """Page log rows for every request row.

    ``requests`` has chain_id, entity, team_id, season and request_url.
    ``page_id`` is derived from (chain_id, attempt). ``parallelism`` is how many
    chains are fetched at a time, by default one per core.
    """
    reqs = requests.select("chain_id", "entity", "team_id", "season", "request_url")
    reqs = reqs.repartition(parallelism or requests.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for req in pdf.itertuples(index=False):
                for attempt, cursor, url, at, status, body in follow_chain(
                        transport, req.request_url, delay_seconds, max_retries):
                    row = (req.chain_id, req.entity, req.team_id, req.season, attempt,
                           cursor, url, at, status, body)
                    yield pd.DataFrame([row], columns=["chain_id", "entity", "team_id", "season",
                                                       "attempt", "cursor", "request_url",
                                                       "fetched_at", "http_status", "body"])

    schema = PAGE_LOG_SCHEMA.split(", ", 1)[1]
    log = reqs.mapInPandas(run, schema)
    return log.select(F.xxhash64("chain_id", "attempt").alias("page_id"), *log.columns)


def chain_id(*cols) -> "F.Column":
    return F.abs(F.xxhash64(*cols))


def games_requests(requests: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One games-listing request per (team_id, season)."""
    from boxline.operators.games import request_urls
    urls = request_urls(requests, base)
    return urls.select(chain_id(F.lit("games"), "team_id", "season").alias("chain_id"),
                       F.lit("games").alias("entity"), "team_id", "season",
                       F.col("url").alias("request_url"))


def stats_requests(games: DataFrame, requests: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One stats request per batch of up to five game ids of a request."""
    from boxline.operators.games import stats_request_plan
    plan = stats_request_plan(games, requests, base)
    return plan.select(chain_id(F.lit("stats"), "team_id", "season", "batch").alias("chain_id"),
                       F.lit("stats").alias("entity"), "team_id", "season",
                       F.col("url").alias("request_url"))
