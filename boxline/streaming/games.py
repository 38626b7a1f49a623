"""Upsert each game's latest version as listing rows stream in.

Rows may arrive in any order. Each micro-batch is reduced to one row per game
(greatest landed_at, then source_file) and stored under its id. The current version
follows from all batches by the same rule, so an older copy arriving late never
replaces a newer one, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxline.functions.columns import latest
from boxline.operators.games import LATEST_FIELDS
from boxline.sinks.batches import read_batches, write_batch

COLUMNS = ("id", *LATEST_FIELDS, "landed_at", "source_file")
SCHEMA = ("id bigint, season int, status string, home_team_id bigint, visitor_team_id bigint, "
          "home_team_score bigint, visitor_team_score bigint, landed_at timestamp, source_file string")


def flat_games(games: DataFrame) -> DataFrame:
    return games.select("id", "season", "status",
                        F.col("home_team.id").alias("home_team_id"),
                        F.col("visitor_team.id").alias("visitor_team_id"),
                        "home_team_score", "visitor_team_score", "landed_at", "source_file")


def keep_latest(rows: DataFrame) -> DataFrame:
    """One row per id: the greatest (landed_at, source_file)."""
    keep = latest("landed_at", "source_file", *LATEST_FIELDS)
    return rows.groupBy("id").agg(keep.alias("v")).select(
        "id", *[F.col(f"v.{c}").alias(c) for c in LATEST_FIELDS],
        F.col("v.landed_at").alias("landed_at"), F.col("v.source_file").alias("source_file"))


def start_game_updates(spark: SparkSession, games_stream: DataFrame, table: str,
                       progress: str) -> StreamingQuery:
    """Start the upsert stream; ``progress`` is its checkpoint folder."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(keep_latest(flat_games(batch)), table, batch_id)

    return (games_stream.writeStream.foreachBatch(store)
            .option("checkpointLocation", progress)
            .trigger(availableNow=True).start())


def read_game_table(spark: SparkSession, table: str) -> DataFrame:
    return keep_latest(read_batches(spark, table, SCHEMA)).select(*COLUMNS)
