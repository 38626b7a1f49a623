"""Run one job over a folder of tables and write its result.

    python -m boxline team_game_report --tables s3://bucket/tables --out s3://bucket/marts/report

Under spark-submit, ship the package with ``--py-files`` and submit a script
that calls ``boxline.cli.main()``. Jobs are the functions of
``boxline.jobs``; ``--list`` prints them with their one-line descriptions.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from boxline import jobs
from boxline.session import apply_conf, build_session
from boxline.sinks.files import write_csv


def job_names() -> dict[str, str]:
    """Job name -> first docstring line, for every job of ``boxline.jobs``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "base_dir"] and fn.__doc__:
            out[name] = fn.__doc__.strip().splitlines()[0]
    return out


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="boxline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        for name, doc in sorted(names.items()):
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in names or not args.tables or not args.out:
        parser.error("a known job, --tables and --out are required")
    spark = spark or build_session()
    apply_conf(spark)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.format == "csv":
        # Header, doubled quotes, spaces around values kept.
        write_csv(result, args.out)
    else:
        getattr(result.write.mode("overwrite"), args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
