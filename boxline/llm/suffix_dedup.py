"""Passages that documents share, found with a sparse suffix array.

Only suffixes that start at a minimiser are kept: the place with the smallest
hash among neighbouring word runs. The choice depends on the words alone, so
copies of a passage keep the same suffixes. Suffixes are sorted and compared
with their neighbours, and each match is extended to the left and right. Where
more suffixes start alike than neighbours are compared, all runs of words around
their start are hashed as well, and those that several documents have count.

A match is extended as far as the next kept suffix reaches, so suffixes carry a
few words on either side, not the rest of the document. Chains of overlapping
matches then make up passages of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxline.llm.common import documents, saved, slices
from boxline.llm.words import hasher, word_hashes

RUN = 8  # words hashed together to choose a minimiser
NEIGHBOURS = 4  # on each side of a sorted suffix


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, span: int) -> np.ndarray:
    """Places whose word run has the smallest hash among ``span`` neighbouring ones."""
    runs = hasher(4).windows(words, RUN)
    if len(runs) < span:
        return np.zeros(0, np.int64)
    least = sliding(runs, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), span, np.maximum) == runs)


def matched(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, how many leading words are equal and present."""
    same = (a == b) & (a != 0)
    return np.where(same.all(1), same.shape[1], np.argmin(same, 1))


def shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that another document has as well.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``first_word`` (its place in the document) and ``n_words``, one row for
    each longest stretch of such passages. A passage within one document alone is
    not reported. Null texts and those shorter than ``least`` words have none; rows
    equal in id and text count as one document.
    """
    span = least // 2  # a passage has a minimiser among its first `span` places
    core = least - span + 1  # words that two copies share from there on, at least
    side = span - 1  # further words on each side, as far as the next suffix reaches
    if span + RUN - 1 > least:
        raise ValueError(f"passages need at least {2 * RUN - 2} words")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def places(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = word_hashes(text)
        at = minimisers(words, span) if len(words) >= least else np.zeros(0, np.int64)
        keys = hasher(5).windows(words, core)
        at = at[at < len(keys)]
        return words, at, keys[at].view(np.int64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [places(text)[1:] for text in batch.column("text").to_pylist()]
            sizes = [len(at) for at, _ in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for _, k in found])), pa.array(np.repeat(batch.column("row_key").to_numpy(), sizes)),
                     pa.array(np.concatenate([at for at, _ in found]).astype(np.int32))], ["key", "row_key", "at"])

    # Suffixes whose core occurs once cannot match. Each belongs to one document, which is told to leave it out.
    alone = (texts.select("row_key", "text").mapInArrow(keys, "key long, row_key long, at int")
             .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
             .where("n = 1").groupBy("row_key").agg(F.collect_list("at").alias("alone")))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, row_key, text, single in zip(*(batch.column(c) for c in ("doc_id", "row_key", "text", "alone"))):
                words, at, key = places(text.as_py())
                if single.is_valid:
                    keep = ~np.isin(at, single.values.to_numpy())
                    at, key = at[keep], key[keep]
                if not len(at):
                    continue
                small = np.concatenate([np.zeros(side), (words >> np.uint64(32)) | np.uint64(1), np.zeros(side)]).astype(">u4")
                right = small[at[:, None] + side + core + np.arange(side)]
                left = small[at[:, None] + side - 1 - np.arange(side)]
                packed = [pa.array([row.tobytes() for row in part]) for part in (right, left)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), *packed, pa.array(np.full(len(at), row_key.as_py())),
                     pa.array([doc_id.as_py()] * len(at), pa.int64()), pa.array(at.astype(np.int32))],
                    ["key", "right", "left", "row_key", "doc_id", "at"])

    kept = saved(texts.join(alone, "row_key", "left").select("doc_id", "row_key", "text", "alone").mapInArrow(
        suffixes, "key long, right binary, left binary, row_key long, doc_id long, at int"), "suffixes")
    # Copies agree on all a suffix carries, so they become one row before suffixes are sorted.
    distinct = kept.groupBy("key", "right", "left").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        context = NEIGHBOURS + 1

        def reach(table: pa.Table, skip: int, upto: int) -> pa.RecordBatch:
            key, low, high = (table[c].to_numpy() for c in ("key", "low", "high"))
            right, left = (np.frombuffer(b"".join(table[c].to_pylist()), ">u4").reshape(len(key), side) for c in ("right", "left"))
            copies = low != high
            ahead, back = (right != 0).sum(1), (left != 0).sum(1)
            found = copies & (core + ahead + back >= least)
            ahead, back = np.where(found, ahead, 0), np.where(found, back, 0)
            for step in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
                a, b = slice(None, -step), slice(step, None)
                other = (key[a] == key[b]) & ((low[a] != low[b]) | copies[a] | copies[b])
                r, l = matched(right[a], right[b]), matched(left[a], left[b])
                good = other & (core + r + l >= least)
                for part in (a, b):  # all matches hold the core, so together they are one stretch
                    found[part] |= good
                    ahead[part] = np.maximum(ahead[part], np.where(good, r, 0))
                    back[part] = np.maximum(back[part], np.where(good, l, 0))
            # Two suffixes that were not compared both have an equal core beyond their neighbours.
            crowded = np.zeros(len(key), bool)
            further = key[:-context] == key[context:]
            crowded[:-context] |= further
            crowded[context:] |= further
            cut = np.arange(skip, upto)
            cut = cut[found[cut] | crowded[cut]]
            among = cut[crowded[cut]]
            around = np.concatenate([left[among, ::-1], key[among, None].view(np.uint64), right[among]], 1, dtype=np.uint64)
            runs = hasher(6).windows(around.ravel(), side + 1)[np.arange(len(among))[:, None] * (2 * side + 1) + np.arange(side + 1)]
            whole = (around[:, : side + 1] != 0) & (around[:, side:] != 0)
            ends = np.concatenate([[0], np.cumsum(np.where(crowded[cut], side + 1, 0))]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(table[c].to_numpy()[cut]) for c in ("key", "suffix", "low", "high")),
                 *(pa.array(x[cut].astype(np.int32), mask=~found[cut]) for x in (ahead, back)),
                 pa.ListArray.from_arrays(ends, pa.array(runs.view(np.int64).ravel(), mask=~whole.ravel()))],
                ["key", "suffix", "low", "high", "ahead", "back", "runs"])

        seen = 0  # rows of `held` that were already given out
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            upto = held.num_rows - context
            if upto > seen:
                yield reach(held, seen, upto)
                start = max(0, upto - context)
                held, seen = held[start:], upto - start
        if held is not None:
            yield reach(held, seen, held.num_rows)

    suffix = F.xxhash64("right", "left").alias("suffix")
    compared = saved(distinct.select("*", suffix).repartition("key").sortWithinPartitions("key", "right", "left").mapInArrow(
        compare, "key long, suffix long, low long, high long, ahead int, back int, runs array<long>"), "suffix_matches")
    # Run k of a suffix has k words behind its core. Equal runs are only counted, with partial counts made before the shuffle.
    runs = compared.select("key", "suffix", "low", "high", F.posexplode("runs").alias("ahead", "run")).where("run IS NOT NULL")
    shared = runs.groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("run")
    crowded = runs.join(shared, "run").groupBy("key", "suffix").agg(
        F.max("ahead").alias("ahead"), (side - F.min("ahead")).alias("back"))
    matches = compared.where("ahead IS NOT NULL").select("key", "suffix", "ahead", "back").unionByName(crowded)
    # Both sides of this join are shuffled, so a passage with very many copies is split across tasks.
    spans = kept.select("key", suffix, "doc_id", "row_key", "at").join(matches, ["key", "suffix"]).select(
        "doc_id", "row_key", (F.col("at") - F.col("back")).alias("first"), (F.col("at") + core + F.col("ahead")).alias("last")).distinct()
    order = Window.partitionBy("row_key").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.sum(F.when(F.col("first") <= F.col("before"), 0).otherwise(1)).over(order)
    return (spans.withColumn("before", before).withColumn("passage", passage).groupBy("row_key", "passage")
            .agg(F.first("doc_id").alias("doc_id"), F.min("first").alias("first_word"), F.max("last").alias("last"))
            .select("doc_id", "first_word", (F.col("last") - F.col("first_word")).alias("n_words")))


def passages_shared_by_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that several documents have."""
    return shared_passages(documents(spark, base_dir))
