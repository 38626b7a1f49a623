"""Reading, saving and batching shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.session import work_dir
from boxline.sources.tables import read_table

#: Cells of the bitmap in ``maybe_in``, as a power of two.
CELLS = 24
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(col: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(col, UPPER, UPPER.lower())


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint area and read it back.

    Later steps then read files that outlive any executor instead of running
    the plan again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maybe_in(keys: DataFrame, name: str, column: str | None = None) -> Column:
    """Whether a row's ``column`` may be among the values ``name`` of ``keys``; False is certain.

    Told from a bitmap of hashes, 2 MB whatever the input. Rows that a join with
    ``keys`` would not match are mostly left out before it shuffles them.
    """
    cells = keys.select(F.shiftrightunsigned(F.xxhash64(name), 64 - CELLS).alias("cell"))
    words = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << CELLS - 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    held = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        at = (hashes.to_numpy().view(np.uint64) >> np.uint64(64 - CELLS)).astype(np.int64)
        return pd.Series(held.value[at >> 6] >> (at & 63) & 1 == 1)

    return maybe(F.xxhash64(column or name))


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``max_bytes``, one row at least.

    Texts differ in length by orders of magnitude, so a batch of a fixed number
    of rows has no bound in bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
