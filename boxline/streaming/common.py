"""Stream sources and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_parquet_stream(spark: SparkSession, folder: str, schema,
                        files_per_batch: int | None = None) -> DataFrame:
    """Files of a landing folder as a stream, oldest files first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger to finish and
    surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
