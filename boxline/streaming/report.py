"""Keep the team-game report current while games and stat lines land.

Both landings are read as streams and merged into one stream of contributions.
Every micro-batch is applied to the stored report as an ordinary batch
(``boxline.plans.incremental``) under its own id, so a batch that is replayed after a
restart leaves the same report. No watermark drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxline.operators.dashboard import leader_frequency
from boxline.operators.tracking import Tracked
from boxline.plans.incremental import apply_batch, contributions, read_report


def start_report_stream(spark: SparkSession, games_stream: DataFrame, stats_stream: DataFrame,
                        tracked: Tracked, root: str, progress: str) -> StreamingQuery:
    """Start the stream; the stored report lives under ``root`` and
    the stream's progress under ``progress``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, tracked, root, batch_id)

    return (contributions(games_stream, stats_stream, tracked).writeStream.foreachBatch(handle)
            .option("checkpointLocation", progress)
            .trigger(availableNow=True).start())


def read_leader_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games led per category and player. Counted over the current report, so a
    player who lost a lead to a late line loses the count as well."""
    return leader_frequency(read_report(spark, root))


__all__ = ["start_report_stream", "read_report", "read_leader_counts"]
