"""Packing token sequences of a fixed length from documents, with few sequences.

Lengths are whole numbers up to the capacity, so a histogram with one bin per
length describes any corpus. The plan is made from it alone, by linear grouping:
long pieces, sorted by length, are cut into groups of equal size and each is
rounded up to its group's longest; patterns that fill a sequence with these few
sizes are chosen and repeated; the real pieces take the places; the room they
leave is filled with short pieces, each where it fits best. Spark then looks up
every piece's place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from boxline.llm.common import documents, saved, slices

#: The byte-level split pattern of the tokenizer file's pre-tokenizer.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def best_pattern(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill a sequence best: {index in sizes: number}.

    The largest size left is always part of it, so every pattern makes progress.
    """
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    # by[f]: the item that first reached fill f, taken from fill f - its size
    by = np.full(room + 1, -1)
    by[0] = len(sizes)
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            reached = np.zeros(room + 1, bool)
            reached[sizes[i]:] = by[: room + 1 - sizes[i]] >= 0
            fresh = reached & (by < 0)
            if not fresh.any():
                break
            by[fresh] = i
    fill = int(np.flatnonzero(by >= 0)[-1])
    pattern = Counter({first: 1})
    while fill:
        pattern[int(by[fill])] += 1
        fill -= sizes[by[fill]]
    return pattern


def plan(histogram: dict[int, int], capacity: int, groups: int = 400) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns runs ``(length, first, last, sequence, offset)``: the piece with rank
    ``first + i`` among those of ``length`` goes to ``sequence + i`` at ``offset``.
    Their number depends on the capacity and the groups, not on the pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    rank: Counter = Counter()
    sequence = 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences (first, number)

    def place(length: int, n: int, at: int, offset: int) -> None:
        runs.append((length, rank[length], rank[length] + n, at, offset))
        rank[length] += n

    if full := histogram.get(capacity, 0):
        place(capacity, full, 0, 0)
        sequence = full
    large = [(length, histogram[length]) for length in sorted(histogram, reverse=True)
             if capacity // 3 < length < capacity and histogram[length]]
    # Groups of equal size; each keeps its real lengths, longest first.
    quota = max(1, -(-sum(n for _, n in large) // groups))
    grouped: list[list[list[int]]] = [[]]
    space = quota
    for length, n in large:
        while n:
            if not space:
                grouped.append([])
                space = quota
            take = min(n, space)
            grouped[-1].append([length, take])
            n, space = n - take, space - take
    rounded: dict[int, list[list[int]]] = defaultdict(list)
    for group in filter(None, grouped):
        rounded[group[0][0]] += group
    sizes = sorted(rounded, reverse=True)
    left = [sum(n for _, n in rounded[size]) for size in sizes]
    while any(left):
        pattern = best_pattern(sizes, left, capacity)
        times = min(left[i] // n for i, n in pattern.items())
        slots = [i for i, n in sorted(pattern.items()) for _ in range(n)]
        for i, n in pattern.items():
            left[i] -= n * times
        taken = []
        for i in slots:  # real pieces for each slot, as runs of equal length
            need, run = times, []
            while need:
                length, n = rounded[sizes[i]][0]
                take = min(n, need)
                run.append((length, take))
                need -= take
                rounded[sizes[i]][0][1] -= take
                if take == n:
                    rounded[sizes[i]].pop(0)
            taken.append(run)
        done = 0
        while done < times:  # stretches over which no slot changes its length
            step, offset = min(run[0][1] for run in taken), 0
            for k, run in enumerate(taken):
                length, n = run[0]
                place(length, step, sequence + done, offset)
                offset += length
                taken[k] = [(length, n - step), *run[1:]] if n > step else run[1:]
            gaps[capacity - offset].append((sequence + done, step))
            done += step
        sequence += times

    rooms = sorted(room for room in gaps if room)
    for length in sorted((x for x in histogram if 0 < x <= capacity // 3), reverse=True):
        n = histogram[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # nothing has room for it: open as many sequences as these need
                more = -(-n // (capacity // length))
                gaps[capacity] = [(sequence, more)]
                insort(rooms, capacity)
                sequence += more
                continue
            room = rooms[at]
            first, there = gaps[room].pop()
            take = min(n, there)
            if take < there:
                gaps[room].append((first + take, there - take))
            if not gaps[room]:
                rooms.pop(at)
            place(length, take, first, capacity - room)
            n -= take
            if room - length:
                if not gaps[room - length]:
                    insort(rooms, room - length)
                gaps[room - length].append((first, take))
    return runs


def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``own`` to rows ``size``, ``piece``: the row's number among those of its size that have passed by."""
    seen: Counter = Counter()
    for batch in batches:
        own = []
        for size in batch.column("size").to_pylist():
            own.append(seen[size])
            seen[size] += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64())], ["size", "piece", "own"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``length``; columns of the two new names are replaced, all others kept. Pieces
    of a sequence follow one another without gaps. No pieces give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.col("length").cast("long").alias("size"), F.struct(*pieces.columns).alias("piece"))
    return pack_numbered(rows.mapInArrow(number, StructType([*rows.schema, StructField("own", LongType())])), capacity)


def pack_numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack what ``number`` returns in each task.

    Counting while rows pass by needs no shuffle, so tokens stay where they were made. ``share`` is the task that counted.
    """
    spark = pieces.sparkSession
    stored = saved(pieces.withColumn("share", F.spark_partition_id()), "numbered_pieces")
    counts = stored.groupBy("size", "share").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("size").orderBy("share").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = saved(counts.withColumn("before", before), "packing")
    histogram = {r["size"]: r.n for r in starts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    # As an Arrow table it needs no Python process to be read.
    runs = spark.createDataFrame(pa.table(
        list(np.array(plan(histogram, capacity), np.int64).reshape(-1, 5).T), ["run_length", "first", "last", "sequence", "offset"]))
    # One row per size and task: Spark broadcasts it while it is small and sorts both sides beyond that.
    ranked = stored.join(starts.drop("n"), ["size", "share"]).withColumn("rank", F.col("own") + F.col("before"))
    # At most a few thousand runs, whatever the number of pieces.
    place = (F.col("size") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return ranked.join(F.broadcast(runs), place).select(
        "piece.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


@lru_cache(maxsize=1)
def byte_encoding(spec: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a tokenizers file. Its ids are in merge order, so they serve as ranks."""
    rules = json.loads(spec)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in rules["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cutter(spark: SparkSession, tokenizer_file: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What turns batches of ``doc_id``, ``text`` into those of :func:`token_pieces`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        # Python processes outlive their tasks, but let go of a broadcast value that the next task does not use.
        encoding = spark.sparkContext.broadcast(byte_encoding(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoding.value.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                out += [(doc_id, k, a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut what is longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``piece``, ``start`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). All pieces of a cut document are full but the first. A null or
    empty text gives one piece that holds ``end_id`` alone.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cutter(docs.sparkSession, tokenizer_file, end_id, capacity), "doc_id long, piece int, start long, ids binary")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences of 1,024 tokens, each document ended by id 2.

    Returns the pieces of :func:`token_pieces` with their tokens, their ``length`` and
    where they stand: a sequence is the ``ids`` of its ``sequence_id``, by ``offset``.
    """
    cut = cutter(docs.sparkSession, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, capacity=1024)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            doc_id, piece, start, ids = batch.columns
            length = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            pieces = pa.StructArray.from_arrays([doc_id, piece, start, length, ids], ["doc_id", "piece", "start", "length", "ids"])
            yield pa.RecordBatch.from_arrays([length, pieces], ["size", "piece"])

    # Pieces are numbered where they are cut: a second pass would take one more Python process per core, which stays.
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: number(sized(batches)), "size long, piece struct<doc_id: long, piece: int, start: long, length: long, ids: binary>, own long")
    return pack_numbered(pieces, capacity=1024)


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place and a checksum of every document's tokens in packed sequences of 1,024."""
    return packed_documents(documents(spark, base_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
