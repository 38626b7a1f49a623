"""Near duplicates by an exact-threshold Jaccard join on word n-grams.

All possible shingles are dealt by hash into segments, more for larger sets. Two sets
that are similar enough differ in so few shingles that they must agree in a whole
segment. What a set holds of a segment is therefore a key: sets without a common
key need no comparison.

* A set with more unique keys than a partner may differ in has no partner. That
  rules out nearly all texts before any pair is formed.
* Sets meet by the rarest of their shared keys. The few holders of a rare key are compared with each other.
* A key with more holders has a centre, one set that stands for all of them. The others are compared
  with their centres only, which joins groups of copies without comparing all their pairs.
* Two similar sets of which one is unlike their centre must have changed it alike, in a
  shingle both added or both lack. Further pairs are formed from such changes, the rarest first,
  as many as a set needs. Every pair is verified on the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxline.llm.common import documents, maybe_in, saved, slices
from boxline.llm.components import connected
from boxline.llm.words import hasher, mix, word_hashes

WORDS = 5
#: Similar means 100 * intersection >= LEAST * union.
LEAST = 75
#: Sets with more shingles than this are compared by a sample of them, the same for all sets.
FULL = 256
#: Standard deviations allowed for when differences are counted in a sample.
SAFETY = 6
#: Keys with at most so many holders have no centre; all their holders are compared.
FEW = 4
#: Sets compared with the same set in one task.
TOGETHER = 1000


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct word n-grams, A-Z lower-cased; a shorter text is one n-gram."""
    words = word_hashes(text, seed=6, fold_case=True)
    if not len(words):
        return words
    return np.unique(hasher(7).windows(words, min(WORDS, len(words))))


def set_id(items: np.ndarray) -> int | None:
    """One number for a set, whatever the order; None for the empty set."""
    if not len(items):
        return None
    return int(mix(np.array([mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def bands(size: int) -> tuple[int, ...]:
    """A set's own size band and, if a partner can be in it, the next; band ``b`` starts at ``2 ** b``."""
    own = size.bit_length() - 1
    return () if not size else (own, own + 1) if size * 100 >= LEAST * (2 << own) else (own,)


def may_differ(size: int, band: int) -> int:
    """In how many of the shingles compared a set and a partner of the band can differ at most."""
    most = (2 << band) - 1
    differ = (size + min(most, size * 100 // LEAST)) * (100 - LEAST) // (100 + LEAST)
    rate = min(1.0, FULL / (1 << band))
    return differ if rate == 1 else math.ceil(differ * rate + SAFETY * math.sqrt(differ * rate))


def segment_keys(items: np.ndarray, band: int) -> list[np.ndarray]:
    """Keys of a set among sets of the band: whole segments, and single shingles if those are too few."""
    size, most = len(items), (2 << band) - 1
    if (1 << band) > FULL:
        items = items[: np.searchsorted(items, np.uint64(FULL * 2**64 >> band))]
    segments = min(most, 2 * FULL - 1)
    if not len(items):
        return [items, items]
    spread = mix(items + np.uint64(band))
    at = (spread >> np.uint64(32)) % np.uint64(segments)
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order].astype(np.int64), prepend=-1))
    keys = mix(np.add.reduceat(spread[order], first) ^ mix(at[order][first] + np.uint64(band << 32)))
    # If too many shingles share segments, partners in the same position meet by single shingles.
    few = len(keys) <= may_differ(size, band)
    return [keys, mix(spread ^ np.uint64(0x2545F4914F6CDD1D)) if few else keys[:0]]


def first_keys(keys: np.ndarray, size: int, band: int) -> np.ndarray:
    """Enough keys, in an order common to all sets, to tell a set without partners.

    Of its first ``may_differ + 1 + k`` keys a set shares ``k + 1`` with any partner, and these are
    among the partner's first keys too, as ``k`` is the same for the whole band.
    """
    return np.sort(keys)[: may_differ(size, band) + 1 + min(FULL, 1 << band) // 8]


def keyed(texts: DataFrame, first: bool = False) -> DataFrame:
    """Rows ``key``, ``set_id``, ``lane``: 0 and 1 for segments in a set's bands, 2 and 3 for single shingles.

    With ``first`` only the first segments, and no single shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                items = shingles(text)
                owner = set_id(items)
                for lane, band in enumerate(bands(len(items))):
                    whole, single = segment_keys(items, band)
                    out += [(first_keys(whole, len(items), band), owner, lane)] if first else [(whole, owner, lane), (single, owner, lane + 2)]
            if out:
                sizes = [len(keys) for keys, _, _ in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys for keys, _, _ in out]).view(np.int64)),
                     pa.array(np.repeat(np.array([o for _, o, _ in out], np.int64), sizes)),
                     pa.array(np.repeat(np.array([x for _, _, x in out], np.int8), sizes))], ["key", "set_id", "lane"])

    return texts.select("text").mapInArrow(run, "key long, set_id long, lane byte")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the sets ``a`` with the sets ``b`` on their whole texts.

    Returns for each pair whether it is ``alike``, the sizes of both sets, how many
    shingles ``a`` has ``more`` and ``less`` than ``b``, and, if ``b`` is there as a ``centre``, these shingles
    as ``added`` and ``removed``, as far as a set similar to ``a`` could share them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out, last, y = [], None, None
            for b, centre, one, other in zip(*(batch.column(c).to_pylist() for c in ("b", "centre", "one", "other"))):
                if b != last:  # pairs arrive sorted by b
                    last, y = b, shingles(other)
                x = shingles(one)
                added, removed = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
                more, less = len(added), len(removed)
                alike = (100 + LEAST) * (more + less) <= (100 - LEAST) * (len(x) + len(y))
                # Sets that share what they lack, but nothing they added, are smaller than b or have added little.
                lacks = len(x) < len(y) if alike else LEAST * more <= (100 - LEAST) * (len(y) - less)
                added, removed = added if centre else added[:0], removed if centre and lacks else removed[:0]
                out.append((alike, len(x), len(y), more, less, added.view(np.int64), removed.view(np.int64)))
            alike, size, centre_size, more, less, added, removed = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(alike), *(pa.array(x, pa.int64()) for x in (size, centre_size, more, less)),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (added, removed))],
                ["a", "b", "alike", "size", "centre_size", "more", "less", "added", "removed"])

    # A set that very many are compared with is repeated, so that they are spread over tasks.
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("parts"))
    one = texts.select(F.col("set_id").alias("a"), F.col("text").alias("one"))
    other = parts.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("other")), "b").select(
        "b", "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return (pairs.join(parts, "b").select("a", "b", "centre", F.pmod(F.xxhash64("a"), "parts").alias("part")).join(one, "a").join(other, ["b", "part"])
            .select("a", "b", "centre", "one", "other").mapInArrow(
                run, "a long, b long, alike boolean, size long, centre_size long, more long, less long, added array<long>, removed array<long>"))


def changed_alike(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` from different groups that may be similar because they changed a common centre alike.

    With ``d`` the most shingles in which two similar sets differ, the one with fewer
    additions shares all but ``d / 2`` of them with the other, and at least one. So it looks for partners by its
    ``d / 2 + 1`` rarest. If they share no addition, the same holds for what they lack.
    """
    grouped = compared.join(groups.select(F.col("node").alias("a"), "component"), "a", "left").withColumn("group", F.coalesce("component", "a"))
    centres = grouped.groupBy("b").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.expr("centre_size - size")).alias("smaller"))
    changed = grouped.join(centres.where("low < high").select("b", "smaller"), "b")
    lacks = F.expr(f"{100 + LEAST} * (more + less) - {100 - LEAST} * (size + centre_size) <= {2 * LEAST} * smaller")
    each = [changed.select("b", "a", "group", "size", "more", "less", F.lit(lane).alias("lane"), F.explode(name).alias("item"))
            for lane, name, changed in ((0, "added", changed), (1, "removed", changed.where(lacks)))]
    changes = saved(each[0].unionByName(each[1]), "changes")
    place = ["b", "lane", "item"]
    mixed = changes.groupBy(place).agg(F.count(F.lit(1)).alias("holders"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    shared = saved(changes.join(mixed.select(*place, "holders"), place).withColumn("own", F.expr("if(lane = 0, more, less)")), "shared_changes")
    rare = Window.partitionBy("a", "b", "lane")
    # Changes that nobody in another group made come first; they lead nowhere.
    seekers = (shared.withColumn("before", F.col("own") - F.count(F.lit(1)).over(rare)).withColumn("at", F.row_number().over(rare.orderBy("holders", "item")))
               .where(f"before + at <= size * {100 - LEAST} div {2 * LEAST} + 1"))
    x, y = seekers.alias("x"), shared.alias("y")
    differ = "if(x.lane = 0, abs(x.more - y.more), x.more + y.more) + abs(x.less - y.less)"
    fits = F.expr(f"x.group <> y.group and (x.own < y.own or x.own = y.own and x.a < y.a) and {100 + LEAST} * ({differ}) <= {100 - LEAST} * (x.size + y.size)")
    same = (F.col("x.b") == F.col("y.b")) & (F.col("x.lane") == F.col("y.lane")) & (F.col("x.item") == F.col("y.item"))
    return x.join(y, same & fits).select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b"), F.lit(False).alias("centre")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to. A text of fewer than five words is one shingle. A
    null or empty text has none and is linked with nothing, not even its like.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets), pa.int64()),
                 pa.array([[may_differ(len(items), band) for band in bands(len(items))] for items in sets], pa.list_(pa.int32()))],
                ["doc_id", "row_key", "n_shingles", "set_id", "differ"])

    sets = saved(texts.mapInArrow(measure, "doc_id long, row_key long, n_shingles long, set_id long, differ array<int>"), "shingle_sets")

    # First keys that one set alone has, counted per set. Beyond `differ` of them no partner is possible.
    unique = (keyed(texts, first=True).groupBy("key").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"), F.min("lane").alias("lane"))
              .where("set_id = last").groupBy("set_id", "lane").agg(F.count(F.lit(1)).alias("n")))
    distinct = sets.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.first("differ").alias("differ"))
    open_sets = saved(distinct.select("set_id", "row_key", F.posexplode("differ").alias("lane", "differ"))
                      .join(unique, ["set_id", "lane"], "left").where("coalesce(n, 0) <= differ")
                      .groupBy("row_key", "set_id").agg(F.max("differ").alias("differ")), "open_sets")
    open_texts = saved(texts.where(maybe_in(open_sets, "row_key")).join(open_sets, "row_key").dropDuplicates(["set_id"]).select("set_id", "text", "differ"), "open_texts")
    keys = saved(keyed(open_texts), "shingle_keys")

    # The set with the fewest keys of its own is the centre of those it shares: among copies with changes
    # of their own that is the one they were made from.
    held = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key")
    common = saved(keys.join(held, "key"), "common_keys")
    weights = (common.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).join(keys.groupBy("set_id").agg(F.count(F.lit(1)).alias("all")), "set_id")
               .select("set_id", (F.col("n") / F.col("all")).alias("weight")))
    centres = saved(common.join(weights, "set_id").groupBy("key").agg(
        F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"), F.count(F.lit(1)).alias("holders")), "centres")
    # All keys count now: those that a set has alone are differences from any partner.
    per_lane = ["set_id", "lane"]
    alone = (keys.groupBy(per_lane).agg(F.count(F.lit(1)).alias("all")).join(common.groupBy(per_lane).agg(F.count(F.lit(1)).alias("n")), per_lane)
             .select(*per_lane, F.expr("if(lane < 2, all - n, 0)").alias("alone")))
    # Similar sets share one of their first keys in any order common to all. Rare keys come first, as few
    # unlike sets share them, then those of the largest centres, so that a set has few centres to be compared with.
    largest = centres.groupBy("centre").agg(F.sum("holders").alias("reach"))
    first = Window.partitionBy("set_id", "lane").orderBy(F.least("holders", F.lit(FEW + 1)), F.desc("reach"), "centre", "key")
    needed = alone.join(open_texts.select("set_id", "differ"), "set_id").selectExpr(*per_lane, "differ - alone + 1 as needed").where("needed > 0")
    meetings = (common.join(centres.join(largest, "centre"), "key").join(needed, per_lane)
                .withColumn("place", F.row_number().over(first)).where("place <= needed")
                .select("set_id", F.expr(f"holders > {FEW}").alias("centre"), F.expr(f"if(holders > {FEW}, centre, key)").alias("at")).distinct())
    meetings = saved(meetings, "meetings")
    followers = meetings.where("centre and set_id <> at").select(F.col("set_id").alias("a"), F.col("at").alias("b"), "centre")
    few = (meetings.where("not centre").groupBy("at").agg(F.collect_set("set_id").alias("sets"))
           .select("sets", F.explode("sets").alias("a")).select("a", F.explode("sets").alias("b")).where("a < b"))
    pairs = followers.unionByName(few.withColumn("centre", F.lit(False))).groupBy("a", "b").agg(F.max("centre").alias("centre"))
    compared = saved(compare(saved(pairs, "pairs"), open_texts), "compared")
    links = compared.where("alike").select("a", "b")
    groups = connected(links)
    further = saved(compare(saved(changed_alike(compared, groups), "further"), open_texts).where("alike").select("a", "b"), "similar")
    if not further.isEmpty():
        groups = connected(links.unionByName(further))

    # Groups are named by their smallest document before documents are told, one row per distinct set.
    smallest = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(groups, smallest.set_id == groups.node, "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    named = saved(named, "named_sets")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = saved(named.join(lowest, "component").select("set_id", "component_id"), "named_sets")
    return sets.join(component, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(documents(spark, base_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with their columns unchanged.

    Of each group the document with the smallest id stays. Documents without words stay.
    """
    dropped = saved(near_duplicates(docs).groupBy("doc_id").agg(F.max(F.expr("doc_id <=> component_id")).alias("first"))
                    .where("not first").select("doc_id"), "near_copies")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    # Only rows that may be among the dropped ones are looked up, so the others are not shuffled.
    maybe = maybe_in(dropped, "doc_id", "id")
    looked_up = rows.where(maybe).join(dropped, rows.id.eqNullSafe(dropped.doc_id), "left_anti")
    return rows.where(~maybe).unionByName(looked_up).select("row.*")
