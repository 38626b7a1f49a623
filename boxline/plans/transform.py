"""Transform run over the landing folder.

Picks raw JSON files (never an earlier ``transformed_`` output), flattens
each one level, writes the records to an output folder apart from the
landing, audits element counts per file and sets aside files that are not
valid JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import field, integral, is_object
from boxline.plans.outputs import RunFolders
from boxline.sources.landing import flatten_audit, flatten_files, raw_inputs

FLAT_SCHEMA = "file_id bigint, path string, pos int, record_id bigint, record string"


def transform_landing(spark: SparkSession, landed_files: DataFrame, out_dir: str) -> DataFrame:
    folders = RunFolders(out_dir)
    inputs = raw_inputs(landed_files)
    flat = flatten_files(inputs).select(
        "file_id", "path", "pos",
        F.when(is_object(F.col("e")), integral(field(F.col("e"), "$.id"))).alias("record_id"),
        F.to_json("e").alias("record"))
    flat.write.mode("overwrite").json(folders.flat)
    audit = flatten_audit(inputs)
    audit.write.mode("overwrite").parquet(folders.audit)
    (spark.read.parquet(folders.audit).filter(~F.col("parsed")).select("file_id", "path")
     .write.mode("overwrite").parquet(folders.quarantine))
    return spark.read.schema(FLAT_SCHEMA).json(folders.flat).select("file_id", "pos", "record_id")
