"""Removing passages that occur more than once, behind a count-min prefilter.

1. Of every word window the shorter run with the least hash is its mark. Every partition
   counts its marks in a count-min sketch; the sketches are merged cell by cell. A
   mark's estimate is never below its true count, and a repeated window has a repeated
   mark. Neighbouring windows share marks, so few runs are counted.
2. Only windows whose mark is estimated to repeat are grouped exactly. Those that turn
   out to be alone are few, and each belongs to one document.
3. Each document drops the words covered by windows estimated to repeat, save those
   found alone.

So no group of equal windows is ever gathered or joined: repeated windows are only
counted, with partial counts made before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import documents, saved, slices
from boxline.llm.words import hasher, spans, text_bytes

ROWS = 2  # hash rows of the sketch
PARTS = 256  # pieces that a row of the sketch travels in, whatever its size
HELD = 1_000_000  # marks that a task gathers before it sends their cells
FEWEST_BITS = 16


def window_hashes(text: str | None, size: int, seed: int = 1) -> np.ndarray:
    data = text_bytes(text)
    own = hasher(seed)
    return own.windows(own.words(data, *spans(data)), size)


def over_stretches(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each stretch of ``size`` values, by doubling."""
    done = 1
    while done < size and len(values):
        step = min(done, size - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def run_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of the runs, about a third of a window long, that marks are chosen from."""
    return window_hashes(text, -(-size // 3), seed=3)


def runs_in(size: int) -> int:
    return size - -(-size // 3) + 1


def marks(text: str | None, size: int) -> np.ndarray:
    """For each window the least hash of a run in it."""
    return over_stretches(run_hashes(text, size), runs_in(size), np.minimum)


def marking_runs(text: str | None, size: int) -> np.ndarray:
    """The runs of a text that are the mark of a window they lie in, one for each place."""
    runs = run_hashes(text, size)
    least = over_stretches(runs, runs_in(size), np.minimum)
    if not len(least):
        return least
    edge = np.zeros(runs_in(size) - 1, np.uint64)
    return runs[over_stretches(np.concatenate([edge, least, edge]), runs_in(size), np.maximum) == runs]


def sketch_cells(marks: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each mark in each row of the sketch."""
    mask = np.uint64((1 << bits) - 1)
    return [(marks >> np.uint64(row * 32)) & mask for row in range(ROWS)]


def repeated_cells(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether its count is two or more."""
    part = (1 << bits) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            found = np.concatenate(held)
            held.clear()
            for row, cells in enumerate(sketch_cells(found, bits)):
                cells, counts = np.unique(cells, return_counts=True)
                cells = np.repeat(cells, np.minimum(counts, 2))
                cuts = np.searchsorted(cells, np.arange(PARTS + 1, dtype=np.uint64) * np.uint64(part))
                data = (cells % np.uint64(part)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(PARTS, dtype=np.int32) + row * PARTS),
                     pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(data)])],
                    ["part", "cells"])

        for batch in slices(batches):
            held += [m for text in batch.column("text").to_pylist() if len(m := marking_runs(text, size))]
            if sum(map(len, held)) > HELD:
                yield from flush()
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, data in zip(batch.column("part").to_pylist(), batch.column("cells")):
                seen = counts.setdefault(key, np.zeros(part, np.uint8))
                cells = np.frombuffer(data.as_buffer(), "<u4")
                seen[cells] = np.minimum(seen[cells] + 1, 2)
                seen[cells[1:][cells[1:] == cells[:-1]]] = 2
        for key, seen in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int32()), pa.array([np.packbits(seen > 1, bitorder="little").tobytes()])], ["part", "bits"])

    partial = texts.select("text").mapInArrow(count, "part int, cells binary")
    merged = partial.repartition("part").mapInArrow(merge, "part int, bits binary")
    sketch = np.zeros((ROWS << bits) // 8, np.uint8)
    for row in saved(merged, "sketch").toLocalIterator():  # as large as the sketch, whatever the input
        sketch[row.part * part // 8: (row.part + 1) * part // 8] = np.frombuffer(row.bits, np.uint8)
    return sketch


def maybe_repeated(marks: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """For each mark, whether its estimated count is two or more."""
    found = np.ones(len(marks), bool)
    for row, cells in enumerate(sketch_cells(marks, bits)):
        at = cells + np.uint64(row << bits)
        found &= (sketch[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def sketch_bits(texts: DataFrame, size: int, most: int) -> int:
    """The sketch's size for a corpus: at least four cells per mark, between ``2 ** FEWEST_BITS`` and ``2 ** most`` cells.

    Of random runs about two in every ``runs_in(size)`` are marks.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(most, max(FEWEST_BITS, (8 * n_bytes // 7 // runs_in(size)).bit_length()))


def drop_repeated(docs: DataFrame, size: int = 35, most_bits: int = 30) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words
    left, joined by one space). Runs are judged on the input, within a document as
    well as between them, so all copies go. A text that is null, empty or shorter
    than ``size`` words loses nothing. Equal rows count as copies of one another.

    The sketch has two rows of at least four cells per mark, but at most ``2 ** most_bits``
    cells each, and takes two bits per cell in each Python worker. The default is enough
    for about 20 GB of text with ``size=35``. Beyond that more windows are grouped in step 2; the
    result is the same.
    """
    spark = docs.sparkSession
    # Ids may be missing or repeated; a row is told by its id and text together.
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    bits = sketch_bits(texts, size, most_bits)
    sketch = spark.sparkContext.broadcast(repeated_cells(texts, size, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist()):
                at = np.flatnonzero(maybe_repeated(marks(text, size), sketch.value, bits))
                if len(at):
                    windows = window_hashes(text, size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows[at].view(np.int64)),
                         pa.array(window_hashes(text, size, seed=2)[at].astype(np.uint32).view(np.int32)),
                         pa.array(np.full(len(at), key, np.int64)), pa.array(at.astype(np.int32))],
                        ["window", "check", "row_key", "at"])

    alone = (texts.select("row_key", "text").mapInArrow(candidates, "window long, check int, row_key long, at int")
             .groupBy("window", "check")
             .agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
             .where("n = 1").groupBy("row_key").agg(F.collect_list("at").alias("alone")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, single in zip(batch.column("text").to_pylist(), batch.column("alone")):
                data = text_bytes(text)
                first, last = spans(data)
                repeated = maybe_repeated(marks(text, size), sketch.value, bits)
                if single.is_valid:
                    repeated[single.values.to_numpy()] = False
                change = np.zeros(len(first) + 1, np.int64)
                change[: len(repeated)] += repeated
                change[size: size + len(repeated)] -= repeated
                keep = np.cumsum(change[:-1]) == 0
                raw = data.tobytes()
                kept = b" ".join([raw[a:b] for a, b in zip(first[keep].tolist(), last[keep].tolist())])
                out.append((len(first), len(first) - int(keep.sum()), kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(alone, "row_key", "left").select("doc_id", "text", "alone")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its passages of 35 words or more that occur elsewhere too."""
    return drop_repeated(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
