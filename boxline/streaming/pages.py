"""Decode API pages as the collector appends them to the page log.

Decoding is a per-row map (parse the body, explode its data array), so the
stream is stateless; the file sink and the checkpoint together write each
decoded record exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxline.sources.pages import raw_page_ingest


def start_page_decode(pages_stream: DataFrame, out: str, progress: str) -> StreamingQuery:
    return (raw_page_ingest(pages_stream).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", progress)
            .outputMode("append").trigger(availableNow=True).start())


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
