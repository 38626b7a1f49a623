"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every node with the smallest node it can reach, as ``node``, ``component``.

    Each round takes the smallest label among neighbours and then follows labels
    once, so chains shorten by half. No links give no rows.
    """
    both = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        lower = saved(lower, "labels")
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        next_labels = saved(lower.join(jump, "component").select("node", "old", F.col("further").alias("component")), "labels")
        if next_labels.where("old <> component").isEmpty():
            return next_labels.select("node", "component")
        labels = next_labels.select("node", "component")
