"""Per device and calendar day: recorded hours next to trip hours.

A day on which a device drove trips but recorded neither bags nor video is a
day whose trips cannot be matched to any log; the calendar makes such days
easy to find. Hours are unions: overlapping or repeated files, and
overlapping trips, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions import keys as K
from fleetindex.functions.timecols import seconds_between
from fleetindex.operators.intervals import merge_intervals
from fleetindex.plans.log_index import LOG_INDEX_CTE
from fleetindex.plans.trips import SETTLED_CTE


def _day_bounds(day_from: str, day_to: str) -> tuple[Column, Column]:
    """Start of ``day_from``'s day and end of ``day_to``'s day, zone-less."""
    lo = F.to_date(F.lit(day_from).cast("timestamp_ntz")).cast("timestamp_ntz")
    hi = F.timestamp_add("DAY", F.lit(1), F.to_date(F.lit(day_to).cast("timestamp_ntz")).cast("timestamp_ntz"))
    return lo, hi


def split_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per calendar day each [start, end) touches, clipped to that day.

    Adds ``day`` and replaces ``start`` / ``end`` with the clipped bounds.
    The input should already be clipped to a bounded window, which bounds
    the rows per interval by the window's days.
    """
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end)))
    rows = df.withColumn("day", F.explode(F.sequence(F.to_date(F.col(start)), last)))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.timestamp_add("DAY", F.lit(1), day_start)
    return rows.withColumn(start, F.greatest(F.col(start), day_start)).withColumn(
        end, F.least(F.col(end), day_end)
    )


def _clip(df: DataFrame, lo: Column, hi: Column) -> DataFrame:
    clipped = df.withColumn("start_ts", F.greatest("start_ts", lo)).withColumn("end_ts", F.least("end_ts", hi))
    return clipped.filter(F.col("start_ts") < F.col("end_ts"))


def device_recording_calendar(
    logs: DataFrame,
    settled: DataFrame,
    day_from: str = K.INDEX_FROM,
    day_to: str = K.INDEX_TO,
) -> DataFrame:
    """Bag, video and trip hours per device and day, from ``day_from``'s day to ``day_to``'s day.

    Bag and video files (with a device and an end) are merged per device and
    type, trips per device; the merged stretches are cut at midnight and
    summed per day. ``n_trips`` counts the trips touching the day, and
    ``trips_without_recording`` flags days with trip time but no recorded
    time. A day appears when the device recorded or drove on it. Time
    outside the range is left off the calendar, which also bounds the days
    a mistyped trip end can spread over.
    """
    lo, hi = _day_bounds(day_from, day_to)
    files = logs.filter(
        F.col("log_type").isin("bag", "video") & (F.col("device_id") != "") & F.col("end_ts").isNotNull()
    ).select("device_id", "log_type", "start_ts", "end_ts").distinct()
    recorded = merge_intervals(_clip(files, lo, hi), ["device_id", "log_type"], "start_ts", "end_ts")
    hours = seconds_between("start_ts", "end_ts") / F.lit(3600.0)
    rec_days = split_by_day(recorded, "start_ts", "end_ts").groupBy("device_id", "day").agg(
        F.coalesce(F.sum(F.when(F.col("log_type") == "bag", hours)), F.lit(0.0)).alias("bag_hours"),
        F.coalesce(F.sum(F.when(F.col("log_type") == "video", hours)), F.lit(0.0)).alias("video_hours"),
    )
    trips = _clip(settled.select("trip_id", "device_id", "start_ts", "end_ts"), lo, hi)
    trip_counts = split_by_day(trips, "start_ts", "end_ts").groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    driven = merge_intervals(trips, ["device_id"], "start_ts", "end_ts")
    trip_hours = split_by_day(driven, "start_ts", "end_ts").groupBy("device_id", "day").agg(
        F.sum(hours).alias("trip_hours")
    )
    trip_days = trip_counts.join(trip_hours, ["device_id", "day"])
    both = rec_days.join(trip_days, ["device_id", "day"], "full")
    zero = F.lit(0.0)
    out = both.select(
        "device_id", "day",
        F.coalesce("bag_hours", zero).alias("bag_hours"),
        F.coalesce("video_hours", zero).alias("video_hours"),
        F.coalesce("trip_hours", zero).alias("trip_hours"),
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
    )
    return out.withColumn(
        "trips_without_recording",
        (F.col("n_trips") > 0) & (F.col("bag_hours") == 0) & (F.col("video_hours") == 0),
    )


# Reference SQL (DuckDB dialect) for the calendar over the default index range.

DEVICE_RECORDING_CALENDAR_SQL = "WITH " + LOG_INDEX_CTE + "," + SETTLED_CTE + """,
win AS (SELECT TIMESTAMP '2025-01-01 00:00:00' AS lo, TIMESTAMP '2025-12-16 00:00:00' AS hi),
files AS (
  SELECT DISTINCT device_id, log_type, greatest(start_ts, lo) AS s, least(end_ts, hi) AS e
  FROM logs, win
  WHERE log_type IN ('bag', 'video') AND device_id <> '' AND end_ts IS NOT NULL
),
fp AS (SELECT *, max(e) OVER (PARTITION BY device_id, log_type ORDER BY s, e
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
       FROM files WHERE s < e),
fq AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id, log_type ORDER BY s, e, CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid FROM fp),
fisl AS (SELECT device_id, log_type, min(s) AS s, max(e) AS e FROM fq GROUP BY device_id, log_type, sid),
fday AS (
  SELECT device_id, log_type, s, e,
         CAST(unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM fisl
),
rec AS (
  SELECT device_id, day,
         coalesce(sum((epoch_us(least(e, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) / 3.6e9)
                  FILTER (WHERE log_type = 'bag'), 0.0) AS bag_hours,
         coalesce(sum((epoch_us(least(e, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) / 3.6e9)
                  FILTER (WHERE log_type = 'video'), 0.0) AS video_hours
  FROM fday GROUP BY device_id, day
),
tr AS (
  SELECT trip_id, device_id, greatest(start_ts, lo) AS s, least(end_ts, hi) AS e
  FROM settled, win WHERE greatest(start_ts, lo) < least(end_ts, hi)
),
tday AS (
  SELECT device_id, CAST(unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tr
),
tn AS (SELECT device_id, day, count(*) AS n_trips FROM tday GROUP BY device_id, day),
tp AS (SELECT *, max(e) OVER (PARTITION BY device_id ORDER BY s, e
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM tr),
tq AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id ORDER BY s, e, CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid FROM tp),
tisl AS (SELECT device_id, min(s) AS s, max(e) AS e FROM tq GROUP BY device_id, sid),
tiday AS (
  SELECT device_id, s, e,
         CAST(unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tisl
),
th AS (
  SELECT device_id, day,
         sum((epoch_us(least(e, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) / 3.6e9) AS trip_hours
  FROM tiday GROUP BY device_id, day
),
cal AS (
  SELECT coalesce(r.device_id, t.device_id) AS device_id, coalesce(r.day, t.day) AS day,
         coalesce(r.bag_hours, 0.0) AS bag_hours, coalesce(r.video_hours, 0.0) AS video_hours,
         coalesce(t.trip_hours, 0.0) AS trip_hours, CAST(coalesce(t.n_trips, 0) AS BIGINT) AS n_trips
  FROM rec r FULL JOIN (SELECT * FROM tn JOIN th USING (device_id, day)) t
    ON r.device_id = t.device_id AND r.day = t.day
)
SELECT *, n_trips > 0 AND bag_hours = 0 AND video_hours = 0 AS trips_without_recording FROM cal
"""
