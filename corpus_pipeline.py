"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import documents, saved
from boxline.llm.exact_dedup import DigestIndex, drop_copies
from boxline.llm.ngram_join import keep_one_of_each
from boxline.llm.packing import packed_documents
from boxline.llm.pii import replace_personal_data
from boxline.llm.quality import keep_good
from boxline.session import work_dir
from boxline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, base_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs, DigestIndex(spark, work_dir(spark, "digest_index")))


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data; lengths follow the new texts."""
    return replace_personal_data(docs, key="boxline").withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("personal data", personal_data),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
