"""Writers: CSV, JDBC, partitioned JSON landing and keyed upserts."""
