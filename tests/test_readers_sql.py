"""Page-log and landed-file readers against DuckDB's JSON functions."""

from __future__ import annotations

import os

import pytest

from boxline import jobs
from boxline.sources import reference_sql as ref
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "page_decode": ref.PAGE_DECODE_SQL,
    "cursor_chains": ref.CURSOR_CHAINS_SQL,
    "chain_resume_points": ref.CHAIN_RESUME_POINTS_SQL,
    "raw_page_ingest": ref.RAW_PAGE_INGEST_SQL,
    "json_fields": ref.JSON_FIELDS_SQL,
    "flatten_pages": ref.FLATTEN_PAGES_SQL,
    "flatten_audit": ref.FLATTEN_AUDIT_SQL,
    "json_discover": ref.JSON_DISCOVER_SQL,
    "json_scan_games": ref.JSON_SCAN_GAMES_SQL,
    "json_scan_stats": ref.JSON_SCAN_STATS_SQL,
    "landing_repair": ref.LANDING_REPAIR_SQL,
    "collection_resume": ref.COLLECTION_RESUME_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, base), duck(base), CASES[name])
