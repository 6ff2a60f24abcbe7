"""Reports over the raw bucket inventory: current objects, repeats, storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.functions import keys as K
from fleetindex.plans.log_index import LOG_INDEX_CTE

ARCHIVE_CLASSES = ("GLACIER", "DEEP_ARCHIVE")


def sized_inventory(objects: DataFrame) -> DataFrame:
    """One row per distinct key: its latest listing and how often it was listed.

    The latest row has the greatest ``last_modified``; ties go to the larger
    size, then the greater etag. One aggregation per key, partially computed
    before the shuffle.
    """
    best = F.max(
        F.struct(
            F.col("last_modified").alias("_o0"),
            F.col("size_bytes").alias("_o1"),
            F.col("etag").alias("_o2"),
            F.col("storage_class").alias("storage_class"),
        )
    )
    return objects.groupBy("key").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_listed")).select(
        "key",
        F.col("_b._o1").alias("size_bytes"),
        F.col("_b._o0").alias("last_modified"),
        F.col("_b.storage_class").alias("storage_class"),
        F.col("_b._o2").alias("etag"),
        "n_listed",
    )


def duplicate_objects(objects: DataFrame) -> DataFrame:
    """Keys listed more than once; overwritten when their versions differ."""
    version = F.struct("size_bytes", "etag", "last_modified")
    per = objects.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )
    return per.filter(F.col("n_rows") > 1).select(
        "key",
        "n_rows",
        "n_versions",
        (F.col("n_versions") > 1).alias("overwritten"),
        "first_modified",
        "last_modified",
    )


def storage_class_breakdown(sized: DataFrame) -> DataFrame:
    """Objects and bytes per storage class, flagging archive classes."""
    return sized.groupBy("storage_class").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).withColumn("archived", F.coalesce(F.col("storage_class").isin(*ARCHIVE_CLASSES), F.lit(False)))


def late_uploads(indexed: DataFrame, days: int = 7) -> DataFrame:
    """Indexed objects that arrived more than ``days`` after their recording started."""
    limit = F.timestamp_add("DAY", F.lit(days), F.col("start_ts"))
    delay = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("last_modified"))
    return indexed.filter(F.col("last_modified") > limit).select(
        "key", "start_ts", "last_modified", (delay.cast("double") / F.lit(3.6e9)).alias("delay_hours")
    )


def approx_top_devices(objects: DataFrame, share: float = 0.02) -> DataFrame:
    """Devices holding more than ``share`` of all inventory rows.

    Device serials have a fixed shape (``C1`` and four digits), so there are
    at most 10,001 device values including the empty one. Counting them
    exactly is a partial aggregate whose shuffle carries at most that many
    rows per partition, which is as cheap as a sketch and has no error.
    """
    per = objects.groupBy(K.log_device("key").alias("device_id")).agg(
        F.count(F.lit(1)).alias("n_objects")
    )
    # ``per`` is bounded by the serial domain; a global window over it is small.
    total = F.sum("n_objects").over(Window.partitionBy(F.lit(0)))
    return (
        per.withColumn("_n", total)
        .filter(F.col("n_objects") > F.lit(share) * F.col("_n"))
        .select("device_id", "n_objects")
    )


def approx_object_size_quantiles(indexed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per log type: distinct keys and approximate p50, p90 and p99 object size.

    ``percentile_approx`` returns observed values with rank error at most
    1/accuracy of the group size.
    """
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return indexed.groupBy("log_type").agg(F.count(F.lit(1)).alias("n_keys"), q.alias("_q")).select(
        "log_type",
        "n_keys",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# Reference SQL (DuckDB dialect) for the inventory reports.

SIZED_INVENTORY_SQL = """
SELECT key, size_bytes, last_modified, storage_class, etag, CAST(n_listed AS BIGINT) AS n_listed FROM (
  SELECT *, count(*) OVER (PARTITION BY key) AS n_listed,
         row_number() OVER (PARTITION BY key ORDER BY last_modified DESC NULLS LAST,
                            size_bytes DESC NULLS LAST, etag DESC NULLS LAST,
                            storage_class DESC NULLS LAST) AS rn
  FROM bucket_objects) WHERE rn = 1
"""

DUPLICATE_OBJECTS_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (size_bytes, etag, last_modified)) AS BIGINT) AS n_versions,
       count(DISTINCT (size_bytes, etag, last_modified)) > 1 AS overwritten,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM bucket_objects GROUP BY key HAVING count(*) > 1
"""

STORAGE_CLASS_BREAKDOWN_SQL = """
WITH sized AS (SELECT key, arg_max(storage_class, (last_modified, size_bytes, etag, storage_class)) AS storage_class,
                      arg_max(size_bytes, (last_modified, size_bytes, etag, storage_class)) AS size_bytes
               FROM bucket_objects GROUP BY key)
SELECT storage_class, CAST(count(*) AS BIGINT) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       coalesce(storage_class IN ('GLACIER', 'DEEP_ARCHIVE'), false) AS archived
FROM sized GROUP BY storage_class
"""

LATE_UPLOADS_SQL = "WITH " + LOG_INDEX_CTE + """
SELECT key, start_ts, max(last_modified) AS last_modified,
       (epoch_us(max(last_modified)) - epoch_us(start_ts)) / 3.6e9 AS delay_hours
FROM bucket_objects JOIN (SELECT DISTINCT key, start_ts FROM logs) USING (key)
GROUP BY key, start_ts HAVING max(last_modified) > start_ts + INTERVAL 7 DAY
"""
