"""Following cursor chains with a transport made up for the test."""

from __future__ import annotations

import json
from boxline.sources import paged


def fake_api():
    """Responses keyed by URL; the first fetch of team 1 is rate-limited."""
    base = "https://api.example/v1/games?seasons[]=2023&team_ids[]="
    pages = {
        base + "1": [(429, '{"error":"Too Many Requests"}'),
                     (200, json.dumps({"data": [{"id": 1}, {"id": 2}], "meta": {"next_cursor": 2}}))],
        base + "1&cursor=2": [(200, json.dumps({"data": [{"id": 3}], "meta": {"next_cursor": None}}))],
        base + "2": [(200, json.dumps({"data": [{"id": 5}], "meta": {"next_cursor": "x"}}))],
        base + "2&cursor=x": [(200, json.dumps({"data": [{"id": 6}], "meta": {"next_cursor": "x"}}))],
    }
    served = {}

    def transport(url):
        n = served.get(url, 0)
        served[url] = n + 1
        answers = pages[url]
        return answers[min(n, len(answers) - 1)]

    return base, transport


def test_follow_chain_retries_and_stops():
    base, transport = fake_api()
    got = [(a, c, s) for a, c, _, _, s, _ in paged.follow_chain(transport, base + "1", 0, 3,
                                                                  sleep=lambda _: None)]
    assert got == [(1, None, 429), (2, None, 200), (3, "2", 200)]


def test_request_tables(spark):
    from tests import golden
    from boxline.operators import tracking as t
    reqs = t.team_requests(golden.teams(spark), golden.watchlist(spark)).select("team_id", "season")
    g = paged.games_requests(reqs).collect()
    assert sorted(r.request_url for r in g) == [
        "https://api.courtfeed.example/v1/games?seasons[]=2022&team_ids[]=1",
        "https://api.courtfeed.example/v1/games?seasons[]=2022&team_ids[]=2"]
    s = paged.stats_requests(golden.games(spark, [golden.game(101, 1, 3, 1, 2), golden.game(102, 2, 1, 3, 4)]),
                             reqs).collect()
    assert sorted(r.request_url for r in s) == [
        "https://api.courtfeed.example/v1/stats?team_ids[]=1&game_ids[]=101&game_ids[]=102",
        "https://api.courtfeed.example/v1/stats?team_ids[]=2&game_ids[]=102"]


def test_with_cursor_encodes_and_picks_the_separator():
    assert paged.with_cursor("https://a/v1/games?seasons[]=1", None) == "https://a/v1/games?seasons[]=1"
    assert paged.with_cursor("https://a/v1/games?seasons[]=1", "25") == "https://a/v1/games?seasons[]=1&cursor=25"
    assert paged.with_cursor("https://a/v1/games", "a b&c") == "https://a/v1/games?cursor=a%20b%26c"


def test_next_cursor_reads_numbers_strings_and_oddities():
    assert paged.next_cursor('{"data":[],"meta":{"next_cursor":25}}') == (True, "25")
    assert paged.next_cursor('{"data":[],"meta":{"next_cursor":"x"}}') == (True, "x")
    assert paged.next_cursor('{"data":[],"meta":{"next_cursor":null}}') == (True, None)
    assert paged.next_cursor('{"data":[],"meta":"oops"}') == (True, None)
    assert paged.next_cursor('{"data":[]}') == (True, None)
    assert paged.next_cursor("<html>502</html>") == (False, None)


def test_follow_chain_gives_up_after_retries():
    def always_busy(url):
        return 429, '{"error":"Too Many Requests"}'
    got = list(paged.follow_chain(always_busy, "https://a/x", 0, 2, sleep=lambda _: None))
    assert [s for _, _, _, _, s, _ in got] == [429, 429, 429]


def test_a_chain_of_over_a_thousand_pages_arrives_whole():
    # Made-up API: every hundredth fetch times out once.
    failed = set()

    def transport(url):
        at = int(url.partition("cursor=")[2] or 0)
        if at % 100 == 99 and at not in failed:
            failed.add(at)
            return paged.NO_RESPONSE, "timed out"
        meta = {"next_cursor": at + 1} if at < 1000 else {}
        return 200, json.dumps({"data": [at], "meta": meta})

    pages = [body for *_, status, body in paged.follow_chain(transport, "http://api/games", 0, 3, lambda s: None) if status == 200]
    assert [json.loads(p)["data"][0] for p in pages] == list(range(1001))
