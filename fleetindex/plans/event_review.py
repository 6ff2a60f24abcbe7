"""Reviewing large acceleration events: where they happened and which recordings show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions.keys import LOG_MAX_SECONDS
from fleetindex.functions.timecols import epoch_seconds
from fleetindex.plans.archive_progress import archived
from fleetindex.plans.matching import MATCHES_CTE, RESOLVE_SHARED_SERIALS_SQL, robot_unit
from fleetindex.plans.telemetry import SPIKE_LOCATIONS_SQL


def own_files(matches: DataFrame, robots: DataFrame) -> DataFrame:
    """The matches without files that another robot of the same serial recorded.

    ``robots`` names the unit behind each trip of a shared serial. Files that lie in no
    unit's folder stay.
    """
    known = matches.join(robots.select("trip_id", "unit"), "trip_id", "left")
    file_unit = robot_unit("key")
    return known.filter(F.col("unit").isNull() | (file_unit == "") | (file_unit == F.col("unit"))).drop("unit")


def recordings_of_spikes(spikes: DataFrame, matches: DataFrame, sized: DataFrame) -> DataFrame:
    """Each spike with the files that were being recorded when it happened.

    ``files`` are in byte order and ``archived`` has those to be restored first. Spikes and
    files meet in stretches of time as long as the longest file, so a trip with very many of
    both is spread over tasks, and a file lies in two stretches at most.
    """

    def stretch(ts: str) -> Column:
        return F.floor(epoch_seconds(ts) / F.lit(LOG_MAX_SECONDS))

    files = matches.filter("log_start_ts < log_end_ts").select("trip_id", "key", "log_start_ts", "log_end_ts")
    files = files.join(sized.select("key", "size_bytes", archived().alias("stored")), "key", "left")
    files = files.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch("log_start_ts"), stretch("log_end_ts")))))
    seen = spikes.withColumn("stretch", stretch("ts")).join(files, ["trip_id", "stretch"]).filter("log_start_ts <= ts AND ts < log_end_ts")
    stored = F.col("stored")
    per = seen.groupBy("trip_id", "seq").agg(
        F.sort_array(F.collect_list("key")).alias("files"),
        F.collect_list(F.when(stored, F.col("key"))).alias("archived"),
        F.sum(F.when(stored, F.col("size_bytes")).otherwise(0)).alias("archived_bytes"),
    )
    none = F.array().cast("array<string>")
    return spikes.join(per, ["trip_id", "seq"], "left").select(
        "trip_id", "seq", "ts", "accel", "lat", "lon",
        F.coalesce("files", none).alias("files"), F.coalesce("archived", none).alias("archived"),
        F.coalesce("archived_bytes", F.lit(0)).cast("bigint").alias("archived_bytes"),
    )


# Reference SQL (DuckDB dialect).

REVIEW_IMU_EVENTS_SQL = "WITH " + MATCHES_CTE + ", spikes AS (" + SPIKE_LOCATIONS_SQL + "), robots AS (" + RESOLVE_SHARED_SERIALS_SQL + """),
seen AS (
  SELECT s.trip_id, s.seq, m.key, z.size_bytes, z.storage_class IN ('GLACIER', 'DEEP_ARCHIVE') AS stored
  FROM spikes s JOIN matches m ON m.trip_id = s.trip_id AND m.log_start_ts <= s.ts AND s.ts < m.log_end_ts
  JOIN sized z ON z.key = m.key LEFT JOIN robots r ON r.trip_id = s.trip_id
  WHERE r.unit IS NULL OR m.key NOT LIKE '%/unit-%/%' OR split_part(m.key, '/', 2) NOT LIKE 'unit-%' OR split_part(m.key, '/', 2) = r.unit
)
SELECT s.trip_id, s.seq, s.ts, s.accel, s.lat, s.lon,
       coalesce(list(x.key ORDER BY x.key) FILTER (WHERE x.key IS NOT NULL), []) AS files,
       count(*) FILTER (WHERE x.stored) AS n_archived,
       CAST(coalesce(sum(x.size_bytes) FILTER (WHERE x.stored), 0) AS BIGINT) AS archived_bytes
FROM spikes s LEFT JOIN seen x ON x.trip_id = s.trip_id AND x.seq = s.seq
WHERE s.trip_id IN (SELECT trip_id FROM kept) GROUP BY ALL
"""
