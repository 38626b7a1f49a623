"""Which fields the API delivers, with their JSON types and when each was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.sources.pages import page_records


def record_field_profile(api_pages: DataFrame) -> DataFrame:
    """One row per entity, field path and JSON type, over all records of the page log.

    Objects inside records are entered to any depth, one level per step; arrays are
    not. A path joins field names with dots. Where a name itself holds a dot and
    so reads like a nested path, both fields count.
    """
    spark = api_pages.sparkSession
    level = page_records(api_pages).select("entity", "fetched_at", F.lit(None).cast("string").alias("parent"), F.col("record").alias("within"))
    level = level.filter(F.schema_of_variant("within").startswith("OBJECT"))
    found = None
    while found is None or not level.isEmpty():
        kind = F.schema_of_variant("value")
        fields = (level.lateralJoin(spark.tvf.variant_explode(F.col("within").outer()))
                  .select("entity", "fetched_at", F.concat_ws(".", "parent", "key").alias("path"), "value",
                          F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "VOID", "null")
                          .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number").alias("json_type")))
        seen = fields.groupBy("entity", "path", "json_type").agg(
            F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
        found = seen if found is None else found.unionByName(seen)
        level = fields.filter("json_type = 'object'").select("entity", "fetched_at", F.col("path").alias("parent"), F.col("value").alias("within"))
    return found.groupBy("entity", "path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
