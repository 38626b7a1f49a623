"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per distinct text, anti-joined with the index bucket by bucket and
appended, so neither old texts nor old digests are shuffled again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxline.llm.common import documents, lower_ascii, saved
from boxline.session import work_dir


def digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256))


class DigestIndex:
    """The distinct texts seen so far, one row each: ``digest``, ``keep_id``.

    ``folder`` holds the table's files and must be shared storage. Opening the
    same folder again, in any session, continues the same index with the
    ``buckets`` it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = "digest_index_" + hashlib.md5(folder.encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch and append its new texts.

        ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
        Returns one row per input row: ``doc_id``, ``digest``, ``keep_id`` (the
        document that stands for the text: the one already indexed, or else the
        largest id in the batch), ``group_size`` (rows of the batch with this
        text) and ``kept``. Null and empty texts are one text. Rows that repeat
        a ``doc_id`` share its outcome; a null ``doc_id`` is kept only if all
        ids of its text are null. An empty batch gives no rows.
        """
        rows = docs.select("doc_id", digest(F.col("text")).alias("digest"))
        texts = rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("group_size"))
        texts = saved(texts, "exact_dedup")
        fresh = texts.join(self.rows(), "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
        known = saved(texts.join(self.rows(), "digest", "left")
                      .select("digest", F.coalesce("keep_id", "last_id").alias("keep_id"), "group_size"), "exact_dedup")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        # Both sides are shuffled here, so a text that fills many rows is split across tasks.
        return rows.join(known, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged.

    Of rows that repeat both ``doc_id`` and text, one stays.
    """
    kept = index.add(docs).where("kept").select("digest", "doc_id").distinct()
    # The whole row travels as one column, so its own column names cannot clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", digest(F.col("text")).alias("digest"))
    same = (rows.digest == kept.digest) & rows.doc_id.eqNullSafe(kept.doc_id)
    copy = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("digest"))
    return rows.join(kept, same, "left_semi").withColumn("copy", copy).where("copy = 1").select("row.*")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    index = DigestIndex(spark, work_dir(spark, "digest_index"))
    return index.add(documents(spark, base_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
