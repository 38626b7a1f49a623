"""Land records again that the API delivered but no readable landed file holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.columns import field, integral, is_object
from boxline.plans.outputs import RunFolders
from boxline.sources.landing import flatten_files, raw_inputs
from boxline.sources.pages import page_records


def record_ids(records: DataFrame, column: str) -> DataFrame:
    """Rows whose record is a JSON object with a whole number as id, as ``record_id``."""
    record = F.col(column)
    return (records.where(is_object(record)).withColumn("record_id", integral(field(record, "$.id")))
            .where("record_id IS NOT NULL"))


def lost_records(api_pages: DataFrame, landed_files: DataFrame) -> DataFrame:
    """(entity, record_id, page_id, pos) of every fetched record that is in no landed file.

    ``page_id`` and ``pos`` name its newest fetched copy. Ids alone are shuffled, never
    pages or files, and repeated copies collapse before the shuffle.
    """
    newest = record_ids(page_records(api_pages), "record").groupBy("entity", "record_id").agg(F.max(F.struct("fetched_at", "page_id", "pos")).alias("copy"))
    landed = record_ids(flatten_files(raw_inputs(landed_files)), "e").select("entity", "record_id").distinct()
    return newest.join(landed, ["entity", "record_id"], "left_anti").select("entity", "record_id", "copy.page_id", "copy.pos")


def repair_landing(spark: SparkSession, api_pages: DataFrame, landed_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the lost records to ``out_dir`` and return which they are.

    ``records`` gets them with all their fields, one JSON object a line, in a folder
    for each entity; ``lost`` lists them. Landed files stay as they are. ``out_dir`` is a
    folder of its own, not part of ``landed_files``, and is written anew by each run, so a
    rerun leaves one copy of each record.
    """
    folders = RunFolders(out_dir)
    lost = lost_records(api_pages, landed_files)
    lost.write.mode("overwrite").parquet(folders.lost)
    lost = spark.read.schema(lost.schema).parquet(folders.lost)
    copies = page_records(api_pages).join(lost.select("page_id", "pos"), ["page_id", "pos"], "left_semi")
    copies.select(F.to_json("record").alias("value"), "entity").write.mode("overwrite").partitionBy("entity").text(folders.records)
    return lost
