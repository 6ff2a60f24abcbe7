"""Matching trips to log files, and everything derived from the matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions import keys as K
from fleetindex.functions.timecols import iso_text, seconds_between
from fleetindex.operators.components import connected_components
from fleetindex.operators.intervals import DEFAULT_BIN_SECONDS, merge_intervals, overlap_join
from fleetindex.plans.log_index import LOG_INDEX_CTE, SIZED_INVENTORY_CTE
from fleetindex.plans.trips import SETTLED_CTE, normalise_serial
from fleetindex.session import shared_root

MATCH_COLUMNS = [
    "trip_id", "trip_start_ts", "trip_end_ts", "device_id", "key", "log_type",
    "log_duration_min", "log_start_ts", "log_end_ts",
]
TYPE_COUNTS = {
    "n_bag": "bag", "n_video": "video", "n_session": "driveu_session", "n_unknown": "unknown",
}
METADATA_COUNTS = [
    "n_files", "n_bag", "n_video", "n_session", "n_unknown",
    "bag_minutes", "video_minutes", "total_bytes",
]


def match_trip_logs(
    settled: DataFrame,
    logs: DataFrame,
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    log_max_seconds: int | None = K.LOG_MAX_SECONDS,
    sized_files: bool = False,
) -> DataFrame:
    """Each settled trip paired with every log file overlapping it on its device.

    Only logs with an end and a non-empty device take part, and repeated
    index rows count once. Overlap is strict on both ends. The interval join
    runs on (device, time bin), so a device with many robots or files is
    spread over many join keys; trips of any length stay exact.

    Index rows last their nominal minutes, so no log is longer than
    ``log_max_seconds``; pass None for a log table whose lengths are unknown.

    With ``sized_files``, ``logs`` has each key once, with its ``size_bytes``, which the
    matches keep for ``metadata_of_sized``.
    """
    more = ["size_bytes"] if sized_files else []
    files = (
        logs.filter(F.col("end_ts").isNotNull() & (F.col("device_id") != ""))
        .select(
            F.col("device_id").alias("log_device_id"), "key", "log_type", "log_duration_min",
            F.col("start_ts").alias("log_start_ts"), F.col("end_ts").alias("log_end_ts"), *more,
        )
    )
    trips = settled.select(
        "trip_id", F.col("start_ts").alias("trip_start_ts"),
        F.col("end_ts").alias("trip_end_ts"), "device_id",
    )
    pairs = overlap_join(
        trips, files, [("device_id", "log_device_id")],
        ("trip_start_ts", "trip_end_ts"), ("log_start_ts", "log_end_ts"), bin_seconds,
        right_max_seconds=log_max_seconds, right_id="key", right_copies=not sized_files,
    )
    return pairs.select(*MATCH_COLUMNS, *more)


def trip_metadata(matches: DataFrame, sized: DataFrame) -> DataFrame:
    """Per matched trip: file counts by type, minutes, bytes and log time span."""
    return metadata_of_sized(matches.join(sized.select("key", "size_bytes"), "key", "left"))


def metadata_of_sized(matches: DataFrame) -> DataFrame:
    """``trip_metadata`` of matches that hold their file's ``size_bytes``."""

    def count_type(t: str):
        return F.count(F.when(F.col("log_type") == t, F.lit(1)))

    def minutes(t: str):
        m = F.when(F.col("log_type") == t, F.col("log_duration_min")).otherwise(0)
        return F.sum(m).cast("bigint")

    return matches.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        *[count_type(t).alias(n) for n, t in TYPE_COUNTS.items()],
        minutes("bag").alias("bag_minutes"),
        minutes("video").alias("video_minutes"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("log_start_ts").alias("first_log_start"),
        F.max("log_end_ts").alias("last_log_end"),
    )


def unified_trips(settled: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every settled trip with its metadata; zero counts for trips without files."""
    joined = settled.join(metadata, "trip_id", "left")
    return joined.select(
        "trip_id", "device_id", "pilot_name", "start_ts", "end_ts", "length_seconds",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in METADATA_COUNTS],
        "first_log_start", "last_log_end",
    )


def drop_incident_trips(unified: DataFrame, incidents: DataFrame) -> DataFrame:
    """Trips with no incident report of any kind (NULL trip ids remove nothing)."""
    reported = incidents.filter(F.col("trip_id").isNotNull()).select("trip_id")
    kept = unified.join(reported, "trip_id", "left_anti")
    return kept.select(
        "trip_id", "device_id", "pilot_name", "start_ts", "end_ts", "length_seconds",
        "n_files", "total_bytes",
    )


def restore_manifest(matches: DataFrame, kept: DataFrame, bucket: str) -> DataFrame:
    """Distinct keys matched to a kept trip, with the bucket and encoded key.

    A key shared with an incident trip stays if a kept trip also needs it.
    """
    keys = matches.join(kept.select("trip_id"), "trip_id", "left_semi").select("key").distinct()
    return keys.select(
        F.lit(bucket).alias("bucket"), "key", K.percent_encode("key").alias("encoded_key")
    )


def robot_unit(key: str) -> Column:
    """The unit whose folder holds a file: the second part of its key, or '' for files of no unit."""
    # The part between the first two slashes; a key with fewer than two has none.
    return F.regexp_extract(key, "^[^/]*/(unit-[^/]*)/", 1)


def resolve_shared_serials(matches: DataFrame, sized: DataFrame) -> DataFrame:
    """Which robot drove each trip of a serial that several robots share.

    The files of such robots lie in a folder of their unit, the second part of the key. A
    robot starts recording with its trip, so the trip belongs to the unit whose file
    starts nearest to it, or to the first of several at the same distance. ``n_foreign``
    files belong to other units and only match because of the serial.
    """
    gap = F.abs(seconds_between("trip_start_ts", "log_start_ts"))
    files = matches.withColumns({"unit": robot_unit("key"), "gap": gap}).filter("unit <> ''").join(sized.select("key", "size_bytes"), "key", "left")
    per = files.groupBy("trip_id", "unit").agg(
        F.min("gap").alias("gap"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes")
    )
    whole = per.groupBy("trip_id").agg(
        F.min(F.struct("gap", "unit", "n", "bytes")).alias("own"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes")
    )
    return whole.select(
        "trip_id", "own.unit", F.col("own.gap").alias("start_gap_seconds"), F.col("own.n").alias("n_own"),
        (F.col("n") - F.col("own.n")).alias("n_foreign"), (F.col("bytes") - F.col("own.bytes")).alias("foreign_bytes"),
    )


FILE_STRUCT = "struct<key:string,log_type:string,log_start_ts:timestamp_ntz,size_bytes:bigint>"


def trip_work_units(matches: DataFrame, kept: DataFrame, sized: DataFrame) -> DataFrame:
    """One unit of work per kept trip with files: its files in time order.

    The file list of one trip is bounded by the trip's length, so collecting
    it per trip is safe even for the busiest device. ``payload`` is the same
    unit as JSON text for a work queue.
    """
    files = (
        matches.join(kept.select("trip_id"), "trip_id", "left_semi")
        .select("trip_id", "key", "log_type", "log_start_ts")
        .dropDuplicates(["trip_id", "key"])
        .join(sized.select("key", "size_bytes"), "key", "left")
    )
    entry = F.struct(
        F.col("log_start_ts").alias("log_start_ts"), F.col("key").alias("key"),
        F.col("log_type").alias("log_type"), F.col("size_bytes").alias("size_bytes"),
    )
    per_trip = files.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(entry)).alias("_files"),
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    reshaped = F.transform(
        "_files",
        lambda f: F.struct(
            f["key"].alias("key"), f["log_type"].alias("log_type"),
            f["log_start_ts"].alias("log_start_ts"), f["size_bytes"].alias("size_bytes"),
        ),
    )
    units = kept.select("trip_id", "device_id", "start_ts", "end_ts").join(per_trip, "trip_id")
    units = units.withColumn("files", reshaped.cast(f"array<{FILE_STRUCT}>"))
    json_files = F.transform(
        "files",
        lambda f: F.struct(
            f["key"].alias("key"), f["log_type"].alias("log_type"),
            iso_text(f["log_start_ts"]).alias("log_start_ts"), f["size_bytes"].alias("size_bytes"),
        ),
    )
    payload = F.to_json(
        F.struct(
            F.col("trip_id"), F.col("device_id"),
            iso_text("start_ts").alias("start_ts"), iso_text("end_ts").alias("end_ts"),
            json_files.alias("files"),
        )
    )
    return units.select(
        "trip_id", "device_id", "start_ts", "end_ts", "files", "n_files", "total_bytes",
        payload.alias("payload"),
    )


def shared_files(matches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Keys matched to two or more trips, and how many of those had incidents."""
    incident_trips = (
        incidents.filter(F.col("trip_id").isNotNull()).select("trip_id").distinct()
        .withColumn("_incident", F.lit(1))
    )
    pairs = matches.select("trip_id", "key").distinct().join(incident_trips, "trip_id", "left")
    per = pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("_incident").alias("n_incident_trips"),
    )
    return per.filter(F.col("n_trips") >= 2).withColumn(
        "mixed", (F.col("n_incident_trips") > 0) & (F.col("n_incident_trips") < F.col("n_trips"))
    )


def shared_file_trip_groups(matches: DataFrame) -> DataFrame:
    """Trips grouped transitively by shared log files (connected components)."""
    shared_root(matches.sparkSession)
    pairs = matches.select("trip_id", "key").checkpoint()
    labels = connected_components(pairs, "trip_id", "key").checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # All trips of a file are in one group, so any of them says which.
    files = pairs.groupBy("key").agg(F.min("trip_id").alias("trip_id")).join(labels, "trip_id")
    files = files.groupBy("component").agg(F.count(F.lit(1)).alias("group_files"))
    return labels.join(sizes, "component").join(files, "component").select(
        "trip_id", F.col("component").alias("group_id"), "group_size", "group_files"
    )


def unmatched_logs(logs: DataFrame, matches: DataFrame) -> DataFrame:
    """Indexed bag and video files that no settled trip covers."""
    av = logs.filter(F.col("log_type").isin("bag", "video")).dropDuplicates(["key"])
    left = av.join(matches.select("key"), "key", "left_anti")
    return left.select("key", "device_id", "log_type", "start_ts", "end_ts")


def trips_without_logs(settled: DataFrame, matches: DataFrame) -> DataFrame:
    """Settled trips with no bag or video match, and their other matches."""
    per = matches.groupBy("trip_id").agg(
        F.count(F.when(F.col("log_type").isin("bag", "video"), F.lit(1))).alias("_av"),
        F.count(F.when(~F.col("log_type").isin("bag", "video"), F.lit(1))).alias("n_other"),
    )
    joined = settled.join(per, "trip_id", "left")
    return joined.filter(F.coalesce(F.col("_av"), F.lit(0)) == 0).select(
        "trip_id", "device_id", "start_ts", "end_ts",
        F.coalesce(F.col("n_other"), F.lit(0)).cast("bigint").alias("n_other"),
    )


def trip_video_coverage(settled: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of each settled trip covered by the union of its video / bag files."""
    clipped = matches.filter(F.col("log_type").isin("bag", "video")).select(
        "trip_id", "log_type",
        F.greatest("log_start_ts", "trip_start_ts").alias("s"),
        F.least("log_end_ts", "trip_end_ts").alias("e"),
    ).filter(F.col("s") < F.col("e"))
    merged = merge_intervals(clipped, ["trip_id", "log_type"], "s", "e")
    per = merged.groupBy("trip_id").agg(
        F.sum(F.when(F.col("log_type") == "video", seconds_between("s", "e"))).alias("_v"),
        F.sum(F.when(F.col("log_type") == "bag", seconds_between("s", "e"))).alias("_b"),
    )
    trips = settled.select("trip_id", seconds_between("start_ts", "end_ts").alias("trip_seconds"))
    out = trips.join(per, "trip_id", "left").select(
        "trip_id", "trip_seconds",
        F.coalesce(F.col("_v"), F.lit(0.0)).alias("video_seconds"),
        F.coalesce(F.col("_b"), F.lit(0.0)).alias("bag_seconds"),
    )
    return out.withColumn("video_share", F.col("video_seconds") / F.col("trip_seconds")).withColumn(
        "bag_share", F.col("bag_seconds") / F.col("trip_seconds")
    )


def device_first_last_seen(logs: DataFrame, current: DataFrame) -> DataFrame:
    """First and last log start and trip start of every device seen in either."""
    from_logs = logs.filter(F.col("device_id") != "").groupBy("device_id").agg(
        F.min("start_ts").alias("first_log"), F.max("start_ts").alias("last_log"),
        F.count(F.lit(1)).alias("n_logs"),
    )
    from_trips = current.groupBy(normalise_serial("robot_serial").alias("device_id")).agg(
        F.min("trip_started_at").alias("first_trip"), F.max("trip_started_at").alias("last_trip"),
        F.count(F.lit(1)).alias("n_trips"),
    )
    both = from_logs.join(from_trips, "device_id", "full_outer")
    return both.select(
        "device_id", "first_log", "last_log", "first_trip", "last_trip",
        F.coalesce("n_logs", F.lit(0)).cast("bigint").alias("n_logs"),
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
    )





GAP_KINDS = ("whole_trip", "before_first_bag", "between_bags", "after_last_bag")


def trip_log_gaps(settled: DataFrame, matches: DataFrame, min_gap_seconds: float = 0.0) -> DataFrame:
    """Stretches of each settled trip's span that no bag covers.

    Bags matched to the trip are clipped to its span and merged into covered
    stretches numbered in time order. The uncovered rest of the span is
    reported as gaps longer than ``min_gap_seconds``: the whole trip when it
    has no bag, the stretch before the first and after the last covered
    stretch, and each stretch between two covered ones. Neighbouring
    stretches are paired with an equi-join on (trip, number), so no trip's
    timeline is handled by one task.
    """
    clipped = matches.filter(F.col("log_type") == "bag").select(
        "trip_id",
        F.greatest("log_start_ts", "trip_start_ts").alias("s"),
        F.least("log_end_ts", "trip_end_ts").alias("e"),
    ).filter(F.col("s") < F.col("e"))
    covered = merge_intervals(clipped, ["trip_id"], "s", "e")
    trips = settled.select("trip_id", "device_id", "start_ts", "end_ts")
    extent = covered.groupBy("trip_id").agg(F.min("s").alias("_first"), F.max("e").alias("_last"))
    with_extent = trips.join(extent, "trip_id", "left")
    edges = with_extent.select(
        "trip_id", "device_id",
        F.explode(
            F.array(
                F.struct(
                    F.lit("whole_trip").alias("kind"), F.col("start_ts").alias("gs"),
                    F.when(F.col("_first").isNull(), F.col("end_ts")).alias("ge"),
                ),
                F.struct(
                    F.lit("before_first_bag").alias("kind"), F.col("start_ts").alias("gs"),
                    F.col("_first").alias("ge"),
                ),
                F.struct(
                    F.lit("after_last_bag").alias("kind"), F.col("_last").alias("gs"),
                    F.col("end_ts").alias("ge"),
                ),
            )
        ).alias("g"),
    ).select("trip_id", "device_id", "g.kind", F.col("g.gs").alias("gap_start"), F.col("g.ge").alias("gap_end"))
    before = covered.select("trip_id", (F.col("chain") + 1).alias("chain"), F.col("e").alias("gap_start"))
    between = (
        covered.join(before, ["trip_id", "chain"])
        .join(trips.select("trip_id", "device_id"), "trip_id")
        .select(
            "trip_id", "device_id", F.lit("between_bags").alias("kind"), "gap_start",
            F.col("s").alias("gap_end"),
        )
    )
    gaps = edges.unionByName(between).withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return gaps.filter(
        F.col("gap_end").isNotNull() & (F.col("gap_seconds") > F.lit(max(float(min_gap_seconds), 0.0)))
    ).select("trip_id", "device_id", "kind", "gap_start", "gap_end", "gap_seconds")

# Reference SQL (DuckDB dialect) for matching and its products.


MATCHES_CTE = LOG_INDEX_CTE + "," + SETTLED_CTE + "," + SIZED_INVENTORY_CTE + """,
files AS (SELECT DISTINCT * FROM logs WHERE end_ts IS NOT NULL AND device_id <> ''),
matches AS (
  SELECT s.trip_id, s.start_ts AS trip_start_ts, s.end_ts AS trip_end_ts, f.device_id, f.key,
         f.log_type, f.log_duration_min, f.start_ts AS log_start_ts, f.end_ts AS log_end_ts
  FROM settled s JOIN files f
    ON f.device_id = s.device_id AND f.start_ts < s.end_ts AND f.end_ts > s.start_ts
),
metadata AS (
  SELECT m.trip_id, CAST(count(*) AS BIGINT) AS n_files,
         CAST(count(*) FILTER (WHERE log_type = 'bag') AS BIGINT) AS n_bag,
         CAST(count(*) FILTER (WHERE log_type = 'video') AS BIGINT) AS n_video,
         CAST(count(*) FILTER (WHERE log_type = 'driveu_session') AS BIGINT) AS n_session,
         CAST(count(*) FILTER (WHERE log_type = 'unknown') AS BIGINT) AS n_unknown,
         CAST(coalesce(sum(log_duration_min) FILTER (WHERE log_type = 'bag'), 0) AS BIGINT) AS bag_minutes,
         CAST(coalesce(sum(log_duration_min) FILTER (WHERE log_type = 'video'), 0) AS BIGINT) AS video_minutes,
         CAST(coalesce(sum(z.size_bytes), 0) AS BIGINT) AS total_bytes,
         min(log_start_ts) AS first_log_start, max(log_end_ts) AS last_log_end
  FROM matches m LEFT JOIN sized z USING (key) GROUP BY m.trip_id
),
unified AS (
  SELECT s.trip_id, s.device_id, s.pilot_name, s.start_ts, s.end_ts, s.length_seconds,
         coalesce(n_files, 0) AS n_files, coalesce(n_bag, 0) AS n_bag, coalesce(n_video, 0) AS n_video,
         coalesce(n_session, 0) AS n_session, coalesce(n_unknown, 0) AS n_unknown,
         coalesce(bag_minutes, 0) AS bag_minutes, coalesce(video_minutes, 0) AS video_minutes,
         coalesce(total_bytes, 0) AS total_bytes, first_log_start, last_log_end
  FROM settled s LEFT JOIN metadata USING (trip_id)
),
kept AS (
  SELECT trip_id, device_id, pilot_name, start_ts, end_ts, length_seconds, n_files, total_bytes
  FROM unified WHERE trip_id NOT IN (SELECT trip_id FROM incidents WHERE trip_id IS NOT NULL)
),
manifest AS (
  SELECT DISTINCT key FROM matches WHERE trip_id IN (SELECT trip_id FROM kept)
)
"""

MATCH_TRIP_LOGS_SQL = "WITH " + MATCHES_CTE + "SELECT * FROM matches"
TRIP_METADATA_SQL = "WITH " + MATCHES_CTE + "SELECT * FROM metadata"
UNIFIED_TRIPS_SQL = "WITH " + MATCHES_CTE + "SELECT * FROM unified"
DROP_INCIDENT_TRIPS_SQL = "WITH " + MATCHES_CTE + "SELECT * FROM kept"

RESTORE_MANIFEST_SQL = "WITH " + MATCHES_CTE + """
SELECT 'fleet-log-archive' AS bucket, key,
       replace(replace(url_encode(key), '~', '%7E'), '%2A', '*') AS encoded_key
FROM manifest
"""

SHARED_FILES_SQL = "WITH " + MATCHES_CTE + """,
inc AS (SELECT DISTINCT trip_id FROM incidents WHERE trip_id IS NOT NULL),
per AS (
  SELECT key, CAST(count(*) AS BIGINT) AS n_trips,
         CAST(count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM inc)) AS BIGINT) AS n_incident_trips
  FROM (SELECT DISTINCT trip_id, key FROM matches) GROUP BY key
)
SELECT key, n_trips, n_incident_trips, n_incident_trips > 0 AND n_incident_trips < n_trips AS mixed
FROM per WHERE n_trips >= 2
"""

UNMATCHED_LOGS_SQL = "WITH " + MATCHES_CTE + """
SELECT DISTINCT key, device_id, log_type, start_ts, end_ts FROM logs
WHERE log_type IN ('bag', 'video') AND key NOT IN (SELECT key FROM matches)
"""

TRIPS_WITHOUT_LOGS_SQL = "WITH " + MATCHES_CTE + """
SELECT s.trip_id, s.device_id, s.start_ts, s.end_ts,
       CAST((SELECT count(*) FROM matches m WHERE m.trip_id = s.trip_id
             AND m.log_type NOT IN ('bag', 'video')) AS BIGINT) AS n_other
FROM settled s
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.trip_id = s.trip_id AND m.log_type IN ('bag', 'video'))
"""

DEVICE_FIRST_LAST_SEEN_SQL = "WITH " + MATCHES_CTE + """,
l AS (SELECT device_id, min(start_ts) AS first_log, max(start_ts) AS last_log, count(*) AS n_logs
      FROM logs WHERE device_id <> '' GROUP BY device_id),
t AS (SELECT upper(trim(robot_serial)) AS device_id, min(trip_started_at) AS first_trip,
             max(trip_started_at) AS last_trip, count(*) AS n_trips
      FROM current GROUP BY 1)
SELECT coalesce(l.device_id, t.device_id) AS device_id, first_log, last_log, first_trip, last_trip,
       CAST(coalesce(n_logs, 0) AS BIGINT) AS n_logs, CAST(coalesce(n_trips, 0) AS BIGINT) AS n_trips
FROM l FULL OUTER JOIN t ON l.device_id = t.device_id
"""

TRIP_VIDEO_COVERAGE_SQL = "WITH " + MATCHES_CTE + """,
c AS (SELECT trip_id, log_type, greatest(log_start_ts, trip_start_ts) AS s, least(log_end_ts, trip_end_ts) AS e
      FROM matches WHERE log_type IN ('bag', 'video')),
p AS (SELECT *, max(e) OVER (PARTITION BY trip_id, log_type ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM c WHERE s < e),
q AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY trip_id, log_type ORDER BY s, e, CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid FROM p),
isl AS (SELECT trip_id, log_type, (epoch_us(max(e)) - epoch_us(min(s))) / 1e6 AS secs
        FROM q GROUP BY trip_id, log_type, sid),
per AS (SELECT trip_id, sum(secs) FILTER (WHERE log_type = 'video') AS v,
               sum(secs) FILTER (WHERE log_type = 'bag') AS b FROM isl GROUP BY trip_id),
t AS (SELECT trip_id, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS trip_seconds FROM settled)
SELECT t.trip_id, trip_seconds, coalesce(v, 0.0) AS video_seconds, coalesce(b, 0.0) AS bag_seconds,
       coalesce(v, 0.0) / trip_seconds AS video_share, coalesce(b, 0.0) / trip_seconds AS bag_share
FROM t LEFT JOIN per USING (trip_id)
"""

TRIP_LOG_GAPS_SQL = "WITH " + MATCHES_CTE + """,
c AS (SELECT trip_id, greatest(log_start_ts, trip_start_ts) AS s, least(log_end_ts, trip_end_ts) AS e
      FROM matches WHERE log_type = 'bag'),
p AS (SELECT *, max(e) OVER (PARTITION BY trip_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM c WHERE s < e),
q AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY trip_id ORDER BY s, e, CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid FROM p),
isl AS (SELECT trip_id, min(s) AS s, max(e) AS e FROM q GROUP BY trip_id, sid),
ordered AS (SELECT *, lag(e) OVER (PARTITION BY trip_id ORDER BY s) AS prev_e FROM isl),
ext AS (SELECT trip_id, min(s) AS first_s, max(e) AS last_e FROM isl GROUP BY trip_id),
gaps AS (
  SELECT t.trip_id, t.device_id, 'whole_trip' AS kind, t.start_ts AS gap_start, t.end_ts AS gap_end
  FROM settled t LEFT JOIN ext USING (trip_id) WHERE ext.trip_id IS NULL
  UNION ALL
  SELECT t.trip_id, t.device_id, 'before_first_bag', t.start_ts, ext.first_s
  FROM settled t JOIN ext USING (trip_id)
  UNION ALL
  SELECT t.trip_id, t.device_id, 'after_last_bag', ext.last_e, t.end_ts
  FROM settled t JOIN ext USING (trip_id)
  UNION ALL
  SELECT o.trip_id, t.device_id, 'between_bags', o.prev_e, o.s
  FROM ordered o JOIN settled t USING (trip_id) WHERE o.prev_e IS NOT NULL
)
SELECT trip_id, device_id, kind, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps WHERE gap_end > gap_start
"""

RESOLVE_SHARED_SERIALS_SQL = "WITH " + MATCHES_CTE + """,
units AS (
  SELECT trip_id, split_part(key, '/', 2) AS unit, abs(epoch_us(log_start_ts) - epoch_us(trip_start_ts)) / 1e6 AS gap, size_bytes
  FROM matches JOIN sized USING (key) WHERE key LIKE '%/unit-%/%' AND split_part(key, '/', 2) LIKE 'unit-%'
),
own AS (SELECT trip_id, unit, gap FROM units QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY gap, unit) = 1)
SELECT o.trip_id, o.unit, o.gap AS start_gap_seconds, count(*) FILTER (WHERE u.unit = o.unit) AS n_own,
       count(*) FILTER (WHERE u.unit <> o.unit) AS n_foreign,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE u.unit <> o.unit), 0) AS BIGINT) AS foreign_bytes
FROM own o JOIN units u USING (trip_id) GROUP BY ALL
"""
