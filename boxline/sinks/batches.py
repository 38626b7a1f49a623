"""Tables that grow by numbered batches.

A batch is one Parquet partition, ``batch=<id>``. Writing a batch again replaces
exactly that partition, so a batch that is replayed after a crash leaves what it left
the first time. Rows are never changed in place: readers take the greatest value or the row
of the latest batch per key, by an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxline.sinks.files import file_system


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches with their ``batch``; none if nothing was written yet."""
    full = StructType.fromDDL(f"{schema}, batch bigint")
    folder, files = file_system(spark, path)
    return spark.read.schema(full).parquet(path) if files.exists(folder) else spark.createDataFrame([], full)


def latest_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the row of its latest batch."""
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *rest)).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in rest])
