"""The field profile on page bodies made up for the test."""

from __future__ import annotations

from datetime import datetime

from boxline.sources.fields import record_field_profile

SCHEMA = ("page_id bigint, chain_id bigint, entity string, team_id bigint, season int, attempt int, cursor string, "
          "request_url string, fetched_at timestamp, http_status int, body string")


def profile(spark, bodies):
    log = spark.createDataFrame([(k, 1, "games", 1, 2023, k, None, "u", datetime(2024, 1, k), 200, body) for k, body in enumerate(bodies, 1)], SCHEMA)
    return {(r.path, r.json_type): (r.records, r.first_seen.day, r.last_seen.day) for r in record_field_profile(log).collect()}


def test_fields_of_nested_objects_with_types_and_dates(spark):
    assert profile(spark, [
        '{"data": [{"id": 1, "Id": "x", "team": {"id": 2.5, "city": {"name": null}}}, 7, [{"no": 1}]], "meta": 3}',
        "<html>", '{"data": {"id": 1}}', '{"data": [{"id": 1e40, "ok": true, "list": [{"in": 1}], "team": {}}]}',
    ]) == {
        ("id", "number"): (2, 1, 4), ("Id", "string"): (1, 1, 1), ("team", "object"): (2, 1, 4), ("team.id", "number"): (1, 1, 1),
        ("team.city", "object"): (1, 1, 1), ("team.city.name", "null"): (1, 1, 1), ("ok", "boolean"): (1, 4, 4), ("list", "array"): (1, 4, 4)}


def test_no_records_give_no_fields(spark):
    assert profile(spark, ["{}", '{"data": []}']) == {}
