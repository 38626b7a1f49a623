"""boxline: box-score analytics on Spark.

Builds one row per tracked team per game (score, stat totals, category
leaders) from landed game listings and player stat lines, plus the dashboard
panels, audits, ingestion of the raw API page log and landed JSON files, and
the sinks and streaming jobs around them. Every operator is a function from
DataFrames to DataFrames; `boxline.jobs` binds them to a folder of tables.
"""

__all__ = ["session", "jobs"]
