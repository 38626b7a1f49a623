"""Round trips and overwrite laws of the sinks; keyed upserts."""

from __future__ import annotations

import os
import unicodedata
import uuid

import pytest
from pyspark.sql import functions as F

from boxline.operators.report import REPORT_COLUMNS, REPORT_SCHEMA
from boxline.plans import  incremental, quarantine
from boxline.operators import report as r, tracking as t
from boxline.sinks.batches import latest_batch, read_batches, write_batch
from tests import golden

# Made-up names that stress CSV quoting and text handling.
ODD = ["", None, " lead", "trail ", 'q"uote', "com,ma", "Zoë", unicodedata.normalize("NFD", "Zoë"), "Ó Briain"]


def odd_report(spark):
    rows = [(i, 1, name, i, None, 1, 2, 3, name, None, "x", "y") for i, name in enumerate(ODD)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def as_set(df):
    return sorted((tuple(x) for x in df.select(*REPORT_COLUMNS).collect()), key=repr)


def test_a_batch_written_again_replaces_only_itself(spark, scratch_dir):
    path, s = os.path.join(scratch_dir, "batches"), "k bigint, v bigint"
    assert read_batches(spark, path, s).count() == 0
    write_batch(spark.createDataFrame([(1, 10), (2, 20)], s), path, 0)
    for _ in range(2):
        write_batch(spark.createDataFrame([(2, 5), (3, 30)], s), path, 1)
    write_batch(spark.createDataFrame([], s), path, 2)
    rows = read_batches(spark, path, s)
    assert sorted(tuple(x) for x in rows.collect()) == [(1, 10, 0), (2, 5, 1), (2, 20, 0), (3, 30, 1)]
    assert sorted(tuple(x) for x in latest_batch(rows, ["k"]).collect()) == [(1, 10), (2, 5), (3, 30)]


def test_quarantine_writes_two_tables(spark, scratch_dir):
    lines = golden.stat_lines(spark)
    quarantine.quarantine_stat_lines(spark, lines, golden.games(spark), scratch_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean_lines"))
    rejected = spark.read.parquet(os.path.join(scratch_dir, "rejected_lines"))
    assert clean.columns == lines.columns
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, lines.filter("game.id <> 199").collect()))
    assert [(x.game.id, x.reason) for x in rejected.collect()] == [(199, "unknown_game")]


def test_empty_report_merges_to_an_empty_table(spark, scratch_dir):
    tr = t.tracked(golden.teams(spark), golden.watchlist(spark))
    got = incremental.incremental_report(spark, golden.games(spark).limit(0), golden.stat_lines(spark).limit(0), tr,
                                         os.path.join(scratch_dir, "none"))
    assert set(got.columns) == set(REPORT_COLUMNS)
    assert got.isEmpty()


def test_incremental_merge_laws(spark, scratch_dir):
    teams, watch = golden.teams(spark), golden.watchlist(spark)
    late = golden.T0.replace(year=2024)
    games = golden.games(spark).unionByName(golden.games(spark, [golden.game(106, 1, 3, 40, 30, landed=late)]))
    stats = golden.stat_lines(spark).unionByName(golden.stat_lines(spark, [
        golden.line(106, 1, "Ann", "Ash", 40, 1, 1, 1, landed=late),
        golden.line(101, 1, "Bo", "Beck", 16, 7, None, 0, landed=late)]))   # late correction
    tr = t.tracked(teams, watch)
    full = as_set(r.team_game_report(games, stats, tr))
    for cutoff in ("2023-06-01T00:00:00Z", "2020-01-01T00:00:00Z", "2030-01-01T00:00:00Z"):
        path = os.path.join(scratch_dir, cutoff[:4])
        got = incremental.incremental_report(spark, games, stats, tr, path, cutoff)
        assert as_set(got) == full
        landed = F.col("landed_at") >= F.to_timestamp(F.lit(cutoff))
        again = incremental.contributions(games.filter(landed), stats.filter(landed), tr)
        incremental.apply_batch(spark, again, tr, path, 1)
        assert as_set(incremental.read_report(spark, path)) == full
