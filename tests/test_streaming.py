"""Streams over a landing folder that grows, stopped and restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxline.operators import report as r, tracking as t
from boxline.operators.games import game_latest_version
from boxline.plans import incremental as inc
from boxline.streaming import games as gs
from boxline.streaming import report as rs
from boxline.streaming.common import read_parquet_stream, run_available
from tests import golden


def append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def test_report_and_leader_streams_survive_restart(spark, scratch_dir):
    teams, watch = golden.teams(spark), golden.watchlist(spark)
    tr = t.tracked(teams, watch)
    late = golden.T0.replace(year=2024)
    games = golden.games(spark)
    stats = golden.stat_lines(spark).unionByName(golden.stat_lines(spark, [
        golden.line(101, 1, "Bo", "Beck", 16, 7, None, 0, landed=late)]))   # a late correction
    g_in, s_in = os.path.join(scratch_dir, "g"), os.path.join(scratch_dir, "s")
    root, progress = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "progress")
    halves = [F.col("landed_at") < F.lit(late), F.col("landed_at") >= F.lit(late)]
    append(games, g_in)
    for cond in halves:
        append(stats.filter(cond), s_in)
        q = rs.start_report_stream(spark, read_parquet_stream(spark, g_in, games.schema, 1),
                                   read_parquet_stream(spark, s_in, stats.schema, 1), tr, root,
                                   progress)
        run_available(q)
    expected = r.team_game_report(games, stats, tr)
    assert rows(rs.read_report(spark, root)) == rows(expected)
    from boxline.operators.dashboard import leader_frequency
    assert rows(rs.read_leader_counts(spark, root)) == rows(leader_frequency(expected))
    # The correction moved the 101 scoring lead from Ann Ash to Bo Beck.
    counts = {(x.category, x.player): x.games for x in rs.read_leader_counts(spark, root).collect()}
    assert counts[("scoring", "Ann Ash")] == 2 and counts[("scoring", "Bo Beck")] == 1


def test_game_updates_keep_newest_when_older_arrives_late(spark, scratch_dir):
    newer = golden.T0.replace(year=2024)
    first = golden.games(spark, [golden.game(1, 1, 2, 100, 90, landed=newer, source="b")])
    second = golden.games(spark, [golden.game(1, 1, 2, 50, 40, landed=golden.T0, status="3rd Qtr"),
                                  golden.game(2, 2, 3, 70, 71)])
    folder, table, progress = (os.path.join(scratch_dir, x) for x in ("in", "t", "p"))
    for part in (first, second):
        append(part, folder)
        run_available(gs.start_game_updates(spark, read_parquet_stream(spark, folder, part.schema, 1),
                                            table, progress))
    expected = game_latest_version(first.unionByName(second))
    assert rows(gs.read_game_table(spark, table)) == rows(expected.select(*gs.COLUMNS))


def apply(spark, root, batch_id, games, stats):
    tr = t.tracked(golden.teams(spark), golden.watchlist(spark))
    inc.apply_batch(spark, inc.contributions(games, stats, tr), tr, root, batch_id)


def test_a_replay_at_any_point_gives_the_same_report(spark, scratch_dir, monkeypatch):
    """A correction takes a lead away. Its batch dies after storing contributions or
    after storing the report, and is applied again; so is the batch before it."""
    late = golden.T0.replace(year=2024)
    first = golden.games(spark), golden.stat_lines(spark)
    second = (golden.games(spark, [golden.game(101, 1, 3, 31, 20)]),
              golden.stat_lines(spark, [golden.line(101, 1, "Bo", "Beck", 16, 7, None, 0, landed=late)]))
    tr = t.tracked(golden.teams(spark), golden.watchlist(spark))
    expected = rows(r.team_game_report(*(a.unionByName(b) for a, b in zip(first, second)), tr))
    for survived in (0, 1, 2):
        root = os.path.join(scratch_dir, f"state{survived}")
        apply(spark, root, 0, *first)
        assert rows(inc.read_report(spark, root)) == sorted(golden.EXPECTED_REPORT, key=repr)
        writes = []

        def dying(df, path, batch_id, write=inc.write_batch):
            if len(writes) == survived:
                raise RuntimeError("driver lost")
            writes.append(path)
            write(df, path, batch_id)

        with monkeypatch.context() as m:
            m.setattr(inc, "write_batch", dying)
            if survived < 2:
                with pytest.raises(RuntimeError, match="driver lost"):
                    apply(spark, root, 1, *second)
        apply(spark, root, 1, *second)
        assert rows(inc.read_report(spark, root)) == expected
        apply(spark, root, 0, *first)
        assert rows(inc.read_report(spark, root)) == expected
    counts = {(x.category, x.player): x.games for x in rs.read_leader_counts(spark, root).collect()}
    assert counts[("scoring", "Ann Ash")] == 2 and counts[("scoring", "Bo Beck")] == 1


def test_state_can_start_anew_as_one_batch(spark, scratch_dir):
    old, new = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    stats = golden.stat_lines(spark)
    apply(spark, old, 0, golden.games(spark), stats.filter("game.id < 103"))
    inc.start_anew(spark, old, new)
    apply(spark, new, 1, golden.games(spark).limit(0), stats.filter("game.id >= 103"))
    assert rows(inc.read_report(spark, new)) == sorted(golden.EXPECTED_REPORT, key=repr)
