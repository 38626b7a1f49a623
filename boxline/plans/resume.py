"""Finish an interrupted collection.

Chains that a page log does not hold completely are asked for again from their
start, and only those. Each round's pages are stored before they are judged, since
fetching cannot be repeated; chains still incomplete go into the next round. What
is incomplete after the last round is listed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import field, integral
from boxline.plans.outputs import RunFolders
from boxline.sources.paged import PAGE_LOG_SCHEMA
from boxline.sources.pages import base_url, cursor_chains, page_records

#: Page log rows for a table of requests.
Fetch = Callable[[DataFrame], DataFrame]
REQUEST = ("chain_id", "entity", "team_id", "season", "request_url")


def incomplete_requests(log: DataFrame) -> DataFrame:
    """The requests behind the chains of a page log that were not collected completely."""
    urls = log.groupBy("chain_id").agg(F.min(base_url()).alias("request_url"))
    return cursor_chains(log).where("NOT complete").join(urls, "chain_id").select(*REQUEST)


@dataclass
class Resumed:
    """What asking again brought."""

    log: DataFrame         # the original pages
    fetched: DataFrame     # pages of all rounds, with their round from 1
    finished: DataFrame    # chain_id and round of the chains that are complete now
    incomplete: DataFrame  # requests whose chains still are not

    def pages(self) -> DataFrame:
        """The page log with finished chains as their last round gave them, and every page of all others."""
        every = self.log.withColumn("round", F.lit(0)).unionByName(self.fetched)
        last = self.finished.withColumnRenamed("round", "finished_in")
        return (every.join(last, "chain_id", "left").where("finished_in IS NULL OR finished_in = round")
                .select(*self.log.columns))

    def records(self) -> DataFrame:
        """(chain_id, record_id, entity, logged): every record with an id, and whether the original log has it."""
        def ids(pages: DataFrame, logged: bool) -> DataFrame:
            return page_records(pages).select("chain_id", "entity", integral(field(F.col("record"), "$.id")).alias("record_id"),
                                              F.lit(logged).alias("logged"))
        both = ids(self.log, True).unionByName(ids(self.fetched, False)).where("record_id IS NOT NULL")
        return both.groupBy("chain_id", "record_id").agg(F.max("entity").alias("entity"), F.max("logged").alias("logged"))


def resume_collection(spark: SparkSession, log: DataFrame, fetch: Fetch, out_dir: str, rounds: int = 3) -> Resumed:
    """Fetch the incomplete chains of ``log`` again, up to ``rounds`` times.

    New pages are stored under ``out_dir`` as ``fetched/round=1`` and so on, the requests
    still open after each round as ``incomplete/after=1`` and so on. A second run over the same folder
    replaces what the first one stored.
    """
    folders = RunFolders(out_dir)

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    open_requests = stored(incomplete_requests(log), f"{folders.incomplete}/after=0")
    fetched = spark.createDataFrame([], PAGE_LOG_SCHEMA + ", round int")
    finished = spark.createDataFrame([], "chain_id bigint, round int")
    for number in range(1, rounds + 1):
        if open_requests.isEmpty():
            break
        pages = fetch(open_requests).withColumn("page_id", F.xxhash64("chain_id", F.lit(number), "attempt"))
        pages = stored(pages, f"{folders.fetched}/round={number}")
        complete = cursor_chains(pages).where("complete").select("chain_id", F.lit(number).alias("round"))
        complete = stored(complete, f"{folders.finished}/round={number}")
        fetched = fetched.unionByName(pages.withColumn("round", F.lit(number)))
        finished = finished.unionByName(complete)
        open_requests = stored(open_requests.join(complete, "chain_id", "left_anti"), f"{folders.incomplete}/after={number}")
    return Resumed(log, fetched, finished, open_requests)
