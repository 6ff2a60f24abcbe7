"""Progress of a listing run, from its journal of discovered and finished prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_progress_report(journal: DataFrame) -> DataFrame:
    """Per top-level prefix: prefixes seen, finished and pending, and the last note."""
    per_prefix = journal.groupBy("prefix").agg(
        F.max((F.col("status") == "done").cast("int")).alias("_done"),
        F.max("noted_at").alias("_last"),
    )
    top = F.concat(F.substring_index("prefix", "/", 1), F.lit("/"))
    return per_prefix.groupBy(top.alias("top")).agg(
        F.count(F.lit(1)).alias("n_discovered"),
        F.sum("_done").cast("bigint").alias("n_done"),
        F.sum(1 - F.col("_done")).cast("bigint").alias("n_pending"),
        F.max("_last").alias("last_noted"),
    )


# Reference SQL (DuckDB dialect).

LISTING_PROGRESS_REPORT_SQL = """
WITH p AS (
  SELECT prefix, max(CASE WHEN status = 'done' THEN 1 ELSE 0 END) AS done, max(noted_at) AS last_noted
  FROM listing_progress GROUP BY prefix
)
SELECT split_part(prefix, '/', 1) || '/' AS top, CAST(count(*) AS BIGINT) AS n_discovered,
       CAST(sum(done) AS BIGINT) AS n_done, CAST(sum(1 - done) AS BIGINT) AS n_pending, max(last_noted) AS last_noted
FROM p GROUP BY 1
"""
