"""Nearest neighbours by block matrix products.

Queries and candidates are packed into blocks. For each pair of blocks a product
of vectors rounded to int8 gives every cosine to within a known error. Only pairs
that can still be among a query's nearest are computed again from the original
vectors; each block pair keeps its best few on a heap and these are merged.
The bounds hold for every pair, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxline.llm.common import saved
from boxline.sources.tables import read_table

BLOCK = "dim int, ids binary, vectors binary"


def packed_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows (vec_id, embedding) into blocks of at most ``rows`` vectors of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                for at in range(0, part.num_rows, rows):
                    cut = part.slice(at, rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dim], pa.int32()), pa.array([cut.column("vec_id").to_numpy().tobytes()]),
                         pa.array([cut.column("embedding").flatten().to_numpy().tobytes()])], ["dim", "ids", "vectors"])

    return vectors.mapInArrow(run, BLOCK)


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values (held as float32), their scale, and the length of what rounding lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - small * scale[:, None], axis=1)
    return small.astype(np.float32), scale, lost


def product_tile(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of int8 vectors. Sums over 1,024 components are exact in float32."""
    return sum(np.asarray(a[:, k:k + 1024] @ b[:, k:k + 1024].T, float) for k in range(0, a.shape[1], 1024))


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """(query_id, vec_id, cosine) of each query's ``k`` nearest in the tile."""
    (qa, qs, ql), (va, vs, vl) = rounded(queries), rounded(vectors)
    near = product_tile(qa, va) * qs[:, None] * vs
    error = ql[:, None] + (1 + ql[:, None]) * vl + 1e-9
    near[query_ids[:, None] == ids] = -np.inf
    least = near - error
    place = min(k, len(ids)) - 1
    cut = -np.partition(-least, place, axis=1)[:, place]
    norms = np.sqrt((vectors * vectors).sum(1))
    for row, query in enumerate(queries):
        at = np.flatnonzero((near[row] + error[row] >= cut[row]) & (ids != query_ids[row]))
        # Summed row by row, so that equal vectors get equal scores.
        score = (vectors[at] * query).sum(1) / (norms[at] * np.sqrt((query * query).sum()))
        for away, found in heapq.nsmallest(k, zip((-score).tolist(), ids[at].tolist())):
            yield int(query_ids[row]), found, -away


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 2048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each of ``queries``.

    Both need ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id,
    and a query is not its own neighbour. Vectors that are null, zero, empty or
    hold a null, infinite or NaN component take no part, nor do rows without an id.
    Of rows that repeat an id one vector is used. Only vectors of equal length are
    compared. Without candidates a query has no rows.
    """

    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return (rows.where(F.col("vec_id").isNotNull() & sound).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))

    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Blocks meet lane by lane: each query block goes once to every lane, each candidate block to one.
    candidates = saved(packed_blocks(usable(vectors), block).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))), "vector_blocks")
    asked = (saved(packed_blocks(usable(queries).repartition(max(1, lanes // 4)), block // 4), "query_blocks")
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("lane", F.col("lane").cast("long"))
             .withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, *data in zip(*(batch.column(c).to_pylist() for c in ("dim", "query_ids", "queries", "ids", "vectors"))):
                query_ids, ids = np.frombuffer(data[0], np.int64), np.frombuffer(data[2], np.int64)
                tile = [*best_of_tile(query_ids, np.frombuffer(data[1]).reshape(-1, dim), ids, np.frombuffer(data[3]).reshape(-1, dim), k)]
                if tile:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*tile), (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    # The repeated query blocks are far larger than their files: never gathered for a broadcast.
    found = asked.hint("merge").join(candidates, ["lane", "dim"]).select("dim", "query_ids", "queries", "ids", "vectors").mapInArrow(
        run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
