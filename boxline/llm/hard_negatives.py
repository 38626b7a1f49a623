"""Hard negatives for contrastive training, by an inverted multi-index.

Rows are packed into blocks, and each block is indexed by two codebooks, one for each
half of the vectors: a row's nearest code in either half names its cell. The product
of an anchor with a cell's codes, plus the anchor's length times how far rows lie from
their codes, bounds the score of every row in the cell. A heap walks the cells from the
highest bound down, over the two sorted lists of half scores, and stops once no cell
left can change what was found in any of the anchor's score windows. The bounds hold
for every row, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.llm.common import saved

CODES = 8  # per half, so up to 64 cells in a block
ROUNDS = 4  # of moving codes to the middle of their rows
FIRST_LOOK = 16  # cells visited before what was found is looked at, then twice as many each time
LONGEST = 2.0 ** 62  # squared length up to which products fit 64 bits
ANY_SCORE = -(1 << 63), (1 << 63) - 1

ANCHORS = "dim int, anchor_ids binary, anchor_labels binary, anchors binary, windows array<array<long>>"
INDEX = "dim int, ids binary, labels binary, vectors binary, codes binary, radii binary, ends binary"
HITS = "anchor_id long, window int, vec_id long, score long"


def whole_blocks(batch: pa.RecordBatch, rows: int, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Ids, labels and whole-number vectors of at most ``rows`` rows with vectors of one length, and their part of the batch."""
    lengths = np.diff(batch.column("embedding").offsets.to_numpy())
    for dim in np.unique(lengths):
        part = batch.filter(pa.array(lengths == dim))
        values = np.floor(part.column("embedding").flatten().to_numpy() * step).reshape(-1, dim)
        with np.errstate(over="ignore"):
            short = (values * values).sum(1) < LONGEST
        part, values = part.filter(pa.array(short)), values[short].astype(np.int32)
        for at in range(0, part.num_rows, rows):
            cut = part.slice(at, rows)
            yield cut.column("vec_id").to_numpy(), cut.column("label").to_numpy(), values[at:at + rows], cut


def codebook(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, the nearest code of each row, and how far a code's rows lie from it at most."""
    codes = rows[np.linspace(0, len(rows) - 1, CODES).astype(int)]
    for last in (*[False] * ROUNDS, True):
        nearest = (rows @ codes.T - (codes * codes).sum(1) / 2).argmax(1)
        if not last:
            codes = np.array([rows[nearest == k].mean(0) if (nearest == k).any() else codes[k] for k in range(CODES)])
    radii = np.zeros(CODES)
    np.maximum.at(radii, nearest, np.linalg.norm(rows - codes[nearest], axis=1))
    return codes, nearest, radii + 1e-9 * (1 + radii + np.linalg.norm(codes, axis=1))  # room for rounding


def indexed(vectors: DataFrame, rows: int, step: int) -> DataFrame:
    """Blocks of rows sorted by cell, with both codebooks side by side and where each cell ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, values, _ in whole_blocks(batch, rows, step):
                middle = values.shape[1] // 2
                (one, first, r), (two, second, s) = codebook(values[:, :middle].astype(float)), codebook(values[:, middle:].astype(float))
                cells = first * CODES + second
                order = np.argsort(cells, kind="stable")
                ends = np.searchsorted(cells[order], np.arange(CODES * CODES + 1))
                block = ids[order], labels[order], values[order], np.hstack([one, two]), np.stack([r, s]), ends
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values.shape[1]], pa.int32()), *(pa.array([x.tobytes()]) for x in block)],
                    ["dim", "ids", "labels", "vectors", "codes", "radii", "ends"])

    return vectors.mapInArrow(run, INDEX)


def anchor_blocks(anchors: DataFrame, rows: int, step: int) -> DataFrame:
    """Blocks of anchors, each with its list of lowest and highest scores wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, values, part in whole_blocks(batch, rows, step):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([values.shape[1]], pa.int32()), *(pa.array([x.tobytes()]) for x in (ids, labels, values)),
                     pa.array([part.column("windows").to_pylist()], pa.list_(pa.list_(pa.int64())))],
                    ["dim", "anchor_ids", "anchor_labels", "anchors", "windows"])

    return anchors.mapInArrow(run, ANCHORS)


def cells_by_bound(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[float, int]]:
    """Every cell with the sum of its halves' bounds, highest first."""
    first, second = np.argsort(-one), np.argsort(-two)
    a, b = one[first].tolist(), two[second].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(first[i] * CODES + second[j])
        if j + 1 < CODES:
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if not j and i + 1 < CODES:
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class Tile:
    """One indexed block and one block of anchors. A cell's products are made for all anchors when the first one visits it."""

    def __init__(self, row: dict):
        dim = row["dim"]
        self.ids, self.labels, self.ends, self.anchor_ids, self.anchor_labels = (
            np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "ends", "anchor_ids", "anchor_labels"))
        vectors, anchors = (np.frombuffer(row[c], np.int32).reshape(-1, dim) for c in ("vectors", "anchors"))
        codes, radii = np.frombuffer(row["codes"]).reshape(-1, dim), np.frombuffer(row["radii"]).reshape(2, -1)
        self.windows = row["windows"]
        halves = slice(0, dim // 2), slice(dim // 2, dim)
        self.bounds = [anchors[:, h] @ codes[:, h].T + np.linalg.norm(anchors[:, h].astype(float), axis=1)[:, None] * r
                       for h, r in zip(halves, radii)]
        longest = np.prod([max(1.0, np.linalg.norm(x.astype(float), axis=1).max()) for x in (vectors, anchors)])
        # Sums of whole numbers are exact in floats of 24 or 53 bits as long as they fit.
        exact = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
        self.vectors, self.anchors = vectors.astype(exact), anchors.astype(exact)
        self.products: dict[int, np.ndarray] = {}

    def scores(self, at: int, cells: list[int]) -> np.ndarray:
        for cell in cells:
            if cell not in self.products:
                self.products[cell] = self.anchors @ self.vectors[self.ends[cell]:self.ends[cell + 1]].T
        return np.concatenate([self.products[cell][at] for cell in cells])

    def in_windows(self, at: int, cells: list[int], windows: list[tuple[int, int]], same: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, scores and ids of its ``k`` highest rows in the cells and of those tied with the last."""
        rows = np.concatenate([np.arange(self.ends[cell], self.ends[cell + 1]) for cell in cells])
        scores = self.scores(at, cells)
        fits = ((self.labels[rows] == self.anchor_labels[at]) == same) & (self.ids[rows] != self.anchor_ids[at])
        fits &= scores >= min(low for low, _ in windows)
        rows, scores = rows[fits], scores[fits].astype(np.int64)
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            found.append((scores[inside], self.ids[rows[inside]]))
        return found

    def best(self, at: int, same: bool, k: int) -> Iterator[tuple[int, int, int, int]]:
        """(anchor_id, window, vec_id, score) of the ``k`` highest scores in each window of an anchor."""
        windows = list(zip(self.windows[at][::2], self.windows[at][1::2]))
        least, look = min(low for low, _ in windows), FIRST_LOOK
        cells: list[int] = []
        for bound, cell in cells_by_bound(self.bounds[0][at], self.bounds[1][at]):
            if bound < least:  # neither this cell nor any after it can add to a window
                break
            if self.ends[cell] < self.ends[cell + 1]:
                cells.append(cell)
                if len(cells) == look:
                    found = self.in_windows(at, cells, windows, same, k)
                    least = min(low if len(scores) < k else scores.min() for (low, _), (scores, _) in zip(windows, found))
                    look *= 2
        if cells:
            for window, (scores, ids) in enumerate(self.in_windows(at, cells, windows, same, k)):
                for hit in np.lexsort((ids, -scores))[:k]:
                    yield int(self.anchor_ids[at]), window, int(ids[hit]), int(scores[hit])


def best_in_windows(anchors: DataFrame, index: DataFrame, lanes: int, rows: int, step: int, same: bool, k: int) -> DataFrame:
    """The ``k`` highest scores in each window of each anchor, over rows with its label or with any other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tile = Tile(batch.slice(at, 1).to_pylist()[0])
                hits = [hit for anchor in range(len(tile.anchor_ids)) for hit in tile.best(anchor, same, k)]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*hits), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        ["anchor_id", "window", "vec_id", "score"])

    # Blocks meet lane by lane: each block of anchors goes once to every lane, each indexed block is in one.
    asked = (saved(anchor_blocks(anchors, rows, step), "anchor_blocks")
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("lane", F.col("lane").cast("long")))
    # The repeated anchor blocks are far larger than their files: never gathered for a broadcast.
    found = asked.hint("merge").join(index, ["lane", "dim"]).drop("lane").mapInArrow(run, HITS)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   step: int = 256, block: int = 8192) -> DataFrame:
    """Rows of another label that score almost as high with an anchor as its positives do.

    Both tables need ``vec_id``, ``label`` (a whole number) and ``embedding``; other columns are ignored.
    Components times ``step`` are rounded down to whole numbers, and a score is their inner product with
    the anchor. An anchor's positives are its ``positives`` highest rows of the same label. For each, its
    negatives are the ``negatives`` highest rows of any other label from ``low`` to ``high`` percent of the
    positive's score. Ties go to the smaller id; an anchor is not its own positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or a label take no part, nor do vectors that are null, empty,
    hold a null, infinite or NaN component, or are too long for scores of 64 bits. Of rows that repeat an
    id, one is used. Only vectors of equal length are compared. A positive without negatives has no rows.
    """

    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
        row = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")))
        return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
                .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row")).select("vec_id", "row.*"))

    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = saved(indexed(usable(vectors), block, step).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))), "vector_index")
    asked = saved(usable(anchors).repartition(max(1, lanes // 4)), "anchors")
    search = {"lanes": lanes, "rows": max(1, block // 16), "step": step}

    every = F.array(*map(F.lit, ANY_SCORE))
    liked = saved(best_in_windows(asked.withColumn("windows", every), index, **search, same=True, k=positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          (F.col("rank") - 1).alias("window"))
                  .where("positive_score >= 0"), "positives")  # a negative score has no window
    windows = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("liked"))
    part = lambda score, percent: (score.positive_score.cast("decimal(20,0)") * percent / 100)
    windows = windows.select("vec_id", F.flatten(F.transform("liked", lambda p: F.array(
        F.ceil(part(p, low)).cast("long"), F.floor(part(p, high)).cast("long")))).alias("windows"))
    found = best_in_windows(asked.join(windows, "vec_id"), index, **search, same=False, k=negatives)
    return found.join(liked, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
