"""A whole collection run against the paged API.

watchlist -> request table -> games listings fetched and landed -> stats
batches planned from the landed games -> stats fetched and landed -> the
page log decoded, records landed and flattened, the report built once and
written to CSV and a table (``boxline.plans.etl.run_collector``).

Each fetched log is written before anything reads it: fetching is not
repeatable, and a retried task must not yield different pages to two readers. Chains
that came back incomplete are asked for again before the next step builds on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators.games import DEFAULT_BASE_URL
from boxline.operators.tracking import Tracked, team_requests
from boxline.plans.etl import EtlResult, run_collector
from boxline.plans.outputs import RunFolders
from boxline.plans.resume import Fetch, resume_collection
from boxline.sinks.jdbc import JdbcTarget
from boxline.sources.pages import page_records, typed_games
from boxline.sources.paged import Transport, fetch_pages, games_requests, stats_requests


def landed_games(log: DataFrame) -> DataFrame:
    """Game records of a landed games log in the stored games shape."""
    stamps = log.select("page_id", F.col("fetched_at").alias("landed_at"),
                        F.col("page_id").cast("string").alias("source_file"))
    return typed_games(page_records(log)).join(stamps, "page_id")


def complete_log(spark: SparkSession, requests: DataFrame, fetch: Fetch, path: str, rounds: int) -> DataFrame:
    """Fetch and store the pages of all requests, and fetch incomplete chains again up to ``rounds`` times."""
    fetch(requests).write.mode("overwrite").parquet(path)
    return resume_collection(spark, spark.read.parquet(path), fetch, f"{path}_resumed", rounds).pages()


def collect(spark: SparkSession, teams: DataFrame, watchlist: DataFrame, tracked: Tracked,
            transport: Transport, out_dir: str, target: JdbcTarget,
            base: str = DEFAULT_BASE_URL, delay_seconds: float = 2.0,
            parallelism: int | None = None, resume_rounds: int = 1) -> EtlResult:
    folders = RunFolders(out_dir)
    requests = team_requests(teams, watchlist).select("team_id", "season")

    def fetch(wanted: DataFrame) -> DataFrame:
        return fetch_pages(wanted, transport, delay_seconds, parallelism=parallelism)

    games_log = complete_log(spark, games_requests(requests, base), fetch, folders.games_log, resume_rounds)
    stats_log = complete_log(spark, stats_requests(landed_games(games_log), requests, base), fetch, folders.stats_log, resume_rounds)
    return run_collector(spark, games_log.unionByName(stats_log), tracked, folders.run, target)
