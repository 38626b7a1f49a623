"""The command-line runner."""

from __future__ import annotations

import os

from boxline import cli
from tests.conftest import sf_dir


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("team_game_report", "page_decode", "report_incremental_merge"):
        assert name in listed
    assert len(cli.job_names()) >= 70


def test_runs_a_job(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    assert cli.main(["team_game_report", "--tables", sf_dir("sf0.001"), "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("match_id", "team_id").distinct().count() > 0
