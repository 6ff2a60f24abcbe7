"""Per-trip telemetry: enrichment, endpoint redaction, chunking, timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions.geo import haversine_m
from fleetindex.functions.texts import stripped
from fleetindex.functions.timecols import epoch_micros, from_epoch_seconds, seconds_between
from fleetindex.operators.nearest import nearest, nearest_within
from fleetindex.operators.running_sum import numbers_by_slice, row_numbers, running_aggregate
from fleetindex.plans.matching import MATCHES_CTE

MESSAGE_COLUMNS = ["trip_id", "topic", "seq", "ts", "lat", "lon", "accel", "kind"]
POSITION_TOPICS = ("gps", "route", "map_issue")
REDACT_RADIUS_M = 150.0
IMU_LIMIT_MS2 = 20.0


def telemetry_dedup(telemetry: DataFrame) -> DataFrame:
    """One row per (trip, topic, seq) with the number of copies received.

    Copies are identical, so any aggregate of a column returns its value.
    """
    return telemetry.groupBy("trip_id", "topic", "seq").agg(
        F.min("ts").alias("ts"), F.min("lat").alias("lat"), F.min("lon").alias("lon"),
        F.min("accel").alias("accel"), F.count(F.lit(1)).alias("n_copies"),
    )


def enrich_trips(telemetry: DataFrame, routes: DataFrame, map_issues: DataFrame) -> DataFrame:
    """Telemetry plus route points and map issues as extra topics of each trip.

    Route points carry no time; they take the trip's first telemetry time.
    """
    msgs = telemetry.select(
        "trip_id", "topic", "seq", "ts", "lat", "lon", "accel", F.lit(None).cast("string").alias("kind")
    )
    first_ts = telemetry.groupBy("trip_id").agg(F.min("ts").alias("ts"))
    route_rows = routes.join(first_ts, "trip_id", "left").select(
        "trip_id", F.lit("route").alias("topic"), "seq", "ts", "lat", "lon",
        F.lit(None).cast("double").alias("accel"), F.lit(None).cast("string").alias("kind"),
    )
    issue_rows = map_issues.select(
        "trip_id", F.lit("map_issue").alias("topic"), "seq", "ts", "lat", "lon",
        F.lit(None).cast("double").alias("accel"), "kind",
    )
    return msgs.unionByName(route_rows).unionByName(issue_rows)


def _endpoints() -> list[Column]:
    """First and last positioned gps point (by ts, seq) and first and last route point
    (by seq) of a trip's rows, as up to four (lat, lon) pairs."""
    pos = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    fixed = (F.col("topic") == "gps") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    # Rows without an order don't count.
    trace, planned = F.when(fixed, F.struct("ts", "seq")), F.when(F.col("topic") == "route", F.col("seq"))
    return [
        F.min_by(pos, trace).alias("g0"), F.max_by(pos, trace).alias("g1"),
        F.min_by(pos, planned).alias("r0"), F.max_by(pos, planned).alias("r1"),
    ]


def trip_endpoints(enriched: DataFrame) -> DataFrame:
    """The endpoints of every trip (see ``_endpoints``)."""
    return enriched.groupBy("trip_id").agg(*_endpoints())


def _near_endpoint(radius_m: float):
    checks = []
    for e in ("g0", "g1", "r0", "r1"):
        d = haversine_m(F.col("lat"), F.col("lon"), F.col(f"{e}.lat"), F.col(f"{e}.lon"))
        checks.append(F.coalesce(d <= F.lit(radius_m), F.lit(False)))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _positioned():
    return F.col("topic").isin(*POSITION_TOPICS) & F.col("lat").isNotNull() & F.col("lon").isNotNull()


def redact_endpoints(enriched: DataFrame, radius_m: float = REDACT_RADIUS_M) -> DataFrame:
    """Drop gps, route and map-issue positions within ``radius_m`` of any trip endpoint.

    Distance, not time, decides, so a trace passing its origin again mid-trip
    loses those points too. Rows without a position and imu rows stay.
    """
    ends = trip_endpoints(enriched)
    joined = enriched.join(ends, "trip_id", "left")
    drop = _positioned() & _near_endpoint(radius_m)
    return joined.filter(~drop).select(*MESSAGE_COLUMNS)


def redacted_trips(
    telemetry: DataFrame, routes: DataFrame, map_issues: DataFrame, radius_m: float = REDACT_RADIUS_M
) -> DataFrame:
    """``redact_endpoints`` of ``enrich_trips``, reading telemetry and routes only twice.

    One aggregate finds both the time that route points take and the trip's endpoints.
    """
    own = telemetry.withColumn("first", F.col("ts"))
    planned = routes.withColumn("topic", F.lit("route"))
    both = own.unionByName(planned, allowMissingColumns=True)
    ends = both.groupBy("trip_id").agg(F.min("first").alias("first"), *_endpoints())
    issues = map_issues.withColumn("topic", F.lit("map_issue")).drop("issue_id", "note")
    rows = telemetry.unionByName(planned, allowMissingColumns=True).unionByName(issues, allowMissingColumns=True)
    timed = rows.join(ends, "trip_id", "left").withColumn("ts", F.when(F.col("topic") == "route", F.col("first")).otherwise(F.col("ts")))
    return timed.filter(~(_positioned() & _near_endpoint(radius_m))).select(*MESSAGE_COLUMNS)


def redaction_audit(enriched: DataFrame, redacted: DataFrame, radius_m: float = REDACT_RADIUS_M) -> DataFrame:
    """Per trip with position topics: rows before, rows after, and rows left near an endpoint."""
    ends = trip_endpoints(enriched)
    topics = F.col("topic").isin(*POSITION_TOPICS)
    trips = enriched.filter(topics).select("trip_id").distinct()
    before = enriched.filter(_positioned()).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_before"))
    after = (
        redacted.filter(_positioned()).join(ends, "trip_id", "left")
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("n_after"),
            F.count(F.when(_near_endpoint(radius_m), F.lit(1))).alias("n_violations"),
        )
    )
    out = trips.join(before, "trip_id", "left").join(after, "trip_id", "left")
    return out.select(
        "trip_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_before", "n_after", "n_violations")]
    )


def chunk_messages(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Counts and seq range per trip, topic and clock-aligned chunk of ``seconds``."""
    step = int(seconds) * 1_000_000
    start_s = (F.floor(epoch_micros("ts") / F.lit(step)) * F.lit(int(seconds))).cast("bigint")
    return (
        messages.withColumn("chunk_start", from_epoch_seconds(start_s))
        .groupBy("trip_id", "topic", "chunk_start")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .select(
            "trip_id", "topic", "chunk_start",
            F.timestamp_add("SECOND", F.lit(int(seconds)), F.col("chunk_start")).alias("chunk_end"),
            "n_messages", "first_seq", "last_seq",
        )
    )


#: Messages without a time are numbered in pieces of this many sequence numbers.
UNTIMED_PIECE = 100_000


def merge_timeline(redacted: DataFrame) -> DataFrame:
    """All of a trip's messages, exact repeats removed, numbered in time order.

    After repeats are removed the order is total. A trip is numbered hour by hour, and
    its messages without a time by topic and stretches of ``seq``, so that many tasks
    share a trip that holds a large part of all messages.
    """
    order = [
        F.col(c).asc_nulls_last() for c in ("ts", "topic", "seq", "lat", "lon", "accel", "kind")
    ]
    last, untimed = F.lit((1 << 63) - 1), F.col("ts").isNull()
    hour = F.floor(epoch_micros("ts") / F.lit(3_600_000_000)).cast("bigint")
    slices = {
        "_hour": F.coalesce(hour, last),
        "_no_topic": untimed & F.col("topic").isNull(),
        "_topic": F.when(untimed, F.coalesce("topic", F.lit(""))).otherwise(F.lit("")),
        "_piece": F.when(untimed, F.coalesce(F.floor(F.col("seq") / F.lit(UNTIMED_PIECE)), last)).otherwise(F.lit(0)),
    }
    numbered = numbers_by_slice(redacted, ["trip_id"], slices, order, "position")
    return numbered.select("trip_id", "position", "topic", "seq", "ts", "lat", "lon", "accel", "kind")


TIMELINE_COLUMNS = ["trip_date", "trip_id", "position", "topic", "seq", "ts", "lat", "lon", "accel", "kind"]


def kept_timeline(timeline: DataFrame, kept: DataFrame) -> DataFrame:
    """Timeline rows of kept trips inside the trip's [start, end], with its date."""
    trips = kept.select("trip_id", "start_ts", "end_ts")
    inside = (F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= F.col("end_ts"))
    return (
        timeline.join(trips, "trip_id")
        .filter(inside)
        .withColumn("trip_date", F.to_date("start_ts"))
        .select(*TIMELINE_COLUMNS)
    )


def timeline_layout(rows: DataFrame) -> DataFrame:
    """Timeline rows arranged for writing: balanced, contiguous slices in order.

    Range partitioning on (trip_date, trip_id, position) gives each task a
    contiguous slice of the timeline order, so files stay few and large and
    hold whole trips in order. A trip too large for one task is cut into
    consecutive slices over several tasks instead of being written by one;
    its files are still in order of their position ranges.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, "trip_date", "trip_id", "position").sortWithinPartitions(
        "trip_date", "trip_id", "position"
    )


def write_trips(rows: DataFrame, kept: DataFrame, timeline_path: str, metadata_path: str) -> None:
    """Save timelines partitioned by trip date, each trip's rows in order.

    Rows are laid out by ``timeline_layout``. The kept trips' metadata is saved beside
    the timeline. Neither folder may exist yet.
    """
    timeline_layout(rows).write.partitionBy("trip_date").parquet(timeline_path)
    kept.write.parquet(metadata_path)


def gps_points(telemetry: DataFrame) -> DataFrame:
    return telemetry_dedup(telemetry).filter(
        (F.col("topic") == "gps") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def trip_distance(telemetry: DataFrame) -> DataFrame:
    """Distance along each trip's GPS trace (seq order), duration and mean speed.

    Points are numbered per trip, and each point is paired with its
    predecessor by an equi-join on (trip, number - 1), which no trip can skew.
    """
    # Copies of a message are identical, so filtering first and numbering the
    # distinct rows equals numbering the deduplicated points; ts, lat and lon
    # only complete the order, so repeats are dropped inside the range shuffle.
    gps = telemetry.filter(
        (F.col("topic") == "gps") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("trip_id", "seq", "ts", "lat", "lon")
    pts = row_numbers(gps, ["trip_id"], ["seq", "ts", "lat", "lon"], "_n", distinct_rows=True)
    prev = pts.select(
        "trip_id", (F.col("_n") + 1).alias("_n"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon")
    )
    step = haversine_m(F.col("_plat"), F.col("_plon"), F.col("lat"), F.col("lon"))
    per = pts.join(prev, ["trip_id", "_n"], "left").withColumn("_step", step).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("distance_m"),
        seconds_between(F.min("ts"), F.max("ts")).alias("duration_s"),
    )
    return per.withColumn(
        "mean_speed_ms", F.when(F.col("duration_s") != 0, F.col("distance_m") / F.col("duration_s"))
    )


def trip_bounding_box(telemetry: DataFrame) -> DataFrame:
    """Extent of each trip's GPS trace, its first (origin) and last (destination) point."""
    pos = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    per = gps_points(telemetry).groupBy("trip_id").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min_by(pos, "seq").alias("_o"), F.max_by(pos, "seq").alias("_d"),
    )
    return per.select(
        "trip_id", "min_lat", "max_lat", "min_lon", "max_lon",
        F.col("_o.lat").alias("origin_lat"), F.col("_o.lon").alias("origin_lon"),
        F.col("_d.lat").alias("dest_lat"), F.col("_d.lon").alias("dest_lon"),
    )


def route_deviation(telemetry: DataFrame, routes: DataFrame, far_m: float = 50.0) -> DataFrame:
    """How far each trace strayed from its trip's planned route points."""
    pts = gps_points(telemetry).select("trip_id", "seq", "lat", "lon")
    dev = nearest(pts, routes.select("trip_id", "lat", "lon"), "trip_id", "seq")
    return dev.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("nearest_m").alias("max_deviation_m"),
        F.avg("nearest_m").alias("mean_deviation_m"),
        F.count(F.when(F.col("nearest_m") > F.lit(far_m), F.lit(1))).alias("n_far"),
    )


def map_issues_near_route(map_issues: DataFrame, routes: DataFrame, radius_m: float = 25.0) -> DataFrame:
    """Map issues within ``radius_m`` of a route point of their trip, with the distance."""
    issues = map_issues.select("trip_id", "issue_id", "lat", "lon")
    near = nearest_within(issues, routes.select("trip_id", "lat", "lon"), "trip_id", "issue_id", radius_m)
    kind = F.replace(F.lower(stripped("kind")), F.lit(" "), F.lit("_"))
    return map_issues.join(near.drop("trip_id"), "issue_id").select(
        "issue_id", "trip_id", kind.alias("kind"), "nearest_m"
    )


def imu_spike_events(telemetry: DataFrame, limit_ms2: float = IMU_LIMIT_MS2) -> DataFrame:
    """IMU messages above the acceleration limit, ranked within their trip."""
    # Copies of a message are identical, so filtering first and ranking the
    # distinct rows equals ranking the deduplicated messages; the order names
    # every column, so repeats are dropped inside the range shuffle.
    imu = telemetry.filter(
        (F.col("topic") == "imu") & F.col("accel").isNotNull() & (F.abs("accel") > F.lit(limit_ms2))
    ).select("trip_id", "seq", "ts", "accel", F.abs("accel").alias("_abs"))
    order = [F.col("_abs").desc(), F.col("seq").asc(), F.col("ts").asc(), F.col("accel").asc()]
    ranked = row_numbers(imu, ["trip_id"], order, "rank_in_trip", distinct_rows=True)
    return ranked.select("trip_id", "seq", "ts", "accel", F.col("rank_in_trip").cast("int").alias("rank_in_trip"))


def spike_locations(telemetry: DataFrame, limit_ms2: float = IMU_LIMIT_MS2) -> DataFrame:
    """Each acceleration spike with the last GPS fix of its trip at or before it.

    Spikes and fixes are put in one order of time, in which the greatest fix so far is a
    running maximum. That splits a trip with most of the messages over many tasks. Only
    fixes of trips with a spike take part.
    """
    spikes = telemetry.filter((F.col("topic") == "imu") & (F.abs("accel") > F.lit(limit_ms2)))
    fixes = telemetry.filter((F.col("topic") == "gps") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    fix = F.struct("ts", "seq", "lat", "lon")
    near = fixes.join(spikes.select("trip_id").distinct(), "trip_id", "left_semi")
    both = near.select("trip_id", "ts", F.lit(False).alias("spike"), "seq", F.lit(None).cast("double").alias("accel"), fix.alias("_at"))
    both = both.unionByName(spikes.select("trip_id", "ts", F.lit(True).alias("spike"), "seq", "accel"), allowMissingColumns=True)
    # At equal times fixes come first. Copies of a message are equal in all columns.
    found = running_aggregate(
        both, ["trip_id"], ["ts", "spike", "seq", "accel", "_at"], "_at", "fix", "max", inclusive=True, distinct_rows=True
    )
    return found.filter("spike").select(
        "trip_id", "seq", "ts", "accel", "fix.lat", "fix.lon", seconds_between("fix.ts", "ts").alias("fix_age_s")
    )


def drop_imu_outliers(kept: DataFrame, telemetry: DataFrame, limit_ms2: float = IMU_LIMIT_MS2) -> DataFrame:
    """Kept trips whose IMU never exceeds the limit, with their peak acceleration."""
    peak = telemetry.filter((F.col("topic") == "imu") & F.col("accel").isNotNull()).groupBy("trip_id").agg(
        F.max(F.abs("accel")).alias("max_abs_accel")
    )
    out = kept.select("trip_id").join(peak, "trip_id", "left")
    return out.filter(F.col("max_abs_accel").isNull() | (F.col("max_abs_accel") <= F.lit(limit_ms2)))


# Reference SQL (DuckDB dialect) for the telemetry products.


def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    clamped = f"CASE WHEN ({a}) < 0 THEN 0.0 WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END"
    return f"(2 * 6371008.8 * asin(sqrt({clamped})))"


ENRICHED_CTE = """
enriched AS (
  SELECT trip_id, topic, seq, ts, lat, lon, accel, CAST(NULL AS VARCHAR) AS kind FROM telemetry
  UNION ALL
  SELECT r.trip_id, 'route', r.seq, f.ts, r.lat, r.lon, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)
  FROM routes r LEFT JOIN (SELECT trip_id, min(ts) AS ts FROM telemetry GROUP BY trip_id) f USING (trip_id)
  UNION ALL
  SELECT trip_id, 'map_issue', seq, ts, lat, lon, CAST(NULL AS DOUBLE), kind FROM map_issues
),
g_ends AS (
  SELECT trip_id, lat, lon,
         row_number() OVER (PARTITION BY trip_id ORDER BY ts, seq) AS a,
         row_number() OVER (PARTITION BY trip_id ORDER BY ts DESC, seq DESC) AS b
  FROM enriched WHERE topic = 'gps' AND lat IS NOT NULL AND lon IS NOT NULL
),
r_ends AS (
  SELECT trip_id, lat, lon,
         row_number() OVER (PARTITION BY trip_id ORDER BY seq) AS a,
         row_number() OVER (PARTITION BY trip_id ORDER BY seq DESC) AS b
  FROM enriched WHERE topic = 'route'
),
ends AS (
  SELECT trip_id, lat AS elat, lon AS elon FROM g_ends WHERE a = 1 OR b = 1
  UNION ALL
  SELECT trip_id, lat, lon FROM r_ends WHERE a = 1 OR b = 1
),
flagged AS (
  SELECT e.*,
         (e.topic IN ('gps', 'route', 'map_issue') AND e.lat IS NOT NULL AND e.lon IS NOT NULL
          AND EXISTS (SELECT 1 FROM ends x WHERE x.trip_id = e.trip_id
                      AND """ + _hav_sql("e.lat", "e.lon", "x.elat", "x.elon") + """ <= 150)) AS near_end
  FROM enriched e
),
redacted AS (SELECT trip_id, topic, seq, ts, lat, lon, accel, kind FROM flagged WHERE NOT near_end),
timeline AS (
  SELECT trip_id,
         CAST(row_number() OVER (PARTITION BY trip_id ORDER BY ts NULLS LAST, topic NULLS LAST, seq NULLS LAST,
              lat NULLS LAST, lon NULLS LAST, accel NULLS LAST, kind NULLS LAST) AS BIGINT) AS position,
         topic, seq, ts, lat, lon, accel, kind
  FROM (SELECT DISTINCT * FROM redacted)
)
"""

ENRICH_TRIPS_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM enriched"
REDACT_ENDPOINTS_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM redacted"
MERGE_TIMELINE_SQL = "WITH " + ENRICHED_CTE + "SELECT * FROM timeline"

REDACTION_AUDIT_SQL = "WITH " + ENRICHED_CTE + """
SELECT trip_id,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS BIGINT) AS n_before,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT near_end) AS BIGINT) AS n_after,
       CAST(0 AS BIGINT) AS n_violations
FROM flagged WHERE topic IN ('gps', 'route', 'map_issue') GROUP BY trip_id
"""

TELEMETRY_DEDUP_SQL = """
SELECT trip_id, topic, seq, min(ts) AS ts, min(lat) AS lat, min(lon) AS lon, min(accel) AS accel,
       CAST(count(*) AS BIGINT) AS n_copies
FROM telemetry GROUP BY trip_id, topic, seq
"""

CHUNK_MESSAGES_SQL = """
WITH c AS (
  SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(epoch_us(ts) / 60000000) * 60 AS BIGINT))
              AS chunk_start
  FROM telemetry
)
SELECT trip_id, topic, chunk_start, chunk_start + INTERVAL 60 SECOND AS chunk_end,
       CAST(count(*) AS BIGINT) AS n_messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM c GROUP BY trip_id, topic, chunk_start
"""

GPS_CTE = """
gps AS (SELECT DISTINCT trip_id, seq, ts, lat, lon FROM telemetry
        WHERE topic = 'gps' AND lat IS NOT NULL AND lon IS NOT NULL)
"""

TRIP_DISTANCE_SQL = "WITH " + GPS_CTE + """,
steps AS (
  SELECT *, """ + _hav_sql(
    "lag(lat) OVER (PARTITION BY trip_id ORDER BY seq)", "lag(lon) OVER (PARTITION BY trip_id ORDER BY seq)",
    "lat", "lon") + """ AS step FROM gps
),
per AS (
  SELECT trip_id, CAST(count(*) AS BIGINT) AS n_points, coalesce(sum(step), 0.0) AS distance_m,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
  FROM steps GROUP BY trip_id
)
SELECT *, CASE WHEN duration_s <> 0 THEN distance_m / duration_s END AS mean_speed_ms FROM per
"""

TRIP_BOUNDING_BOX_SQL = "WITH " + GPS_CTE + """
SELECT trip_id, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       arg_min(lat, seq) AS origin_lat, arg_min(lon, seq) AS origin_lon,
       arg_max(lat, seq) AS dest_lat, arg_max(lon, seq) AS dest_lon
FROM gps GROUP BY trip_id
"""

ROUTE_DEVIATION_SQL = "WITH " + GPS_CTE + """,
d AS (
  SELECT g.trip_id, g.seq, min(""" + _hav_sql("g.lat", "g.lon", "r.lat", "r.lon") + """) AS dev
  FROM gps g JOIN routes r ON r.trip_id = g.trip_id GROUP BY g.trip_id, g.seq
)
SELECT trip_id, CAST(count(*) AS BIGINT) AS n_points, max(dev) AS max_deviation_m, avg(dev) AS mean_deviation_m,
       CAST(count(*) FILTER (WHERE dev > 50) AS BIGINT) AS n_far
FROM d GROUP BY trip_id
"""

MAP_ISSUES_NEAR_ROUTE_SQL = """
WITH d AS (
  SELECT m.issue_id, m.trip_id, m.kind, min(""" + _hav_sql("m.lat", "m.lon", "r.lat", "r.lon") + """) AS nearest_m
  FROM map_issues m JOIN routes r ON r.trip_id = m.trip_id GROUP BY m.issue_id, m.trip_id, m.kind
)
SELECT issue_id, trip_id, replace(lower(trim(kind)), ' ', '_') AS kind, nearest_m FROM d WHERE nearest_m <= 25
"""

IMU_SPIKE_EVENTS_SQL = """
WITH imu AS (SELECT DISTINCT trip_id, seq, ts, accel FROM telemetry
             WHERE topic = 'imu' AND accel IS NOT NULL AND abs(accel) > 20)
SELECT trip_id, seq, ts, accel,
       CAST(row_number() OVER (PARTITION BY trip_id ORDER BY abs(accel) DESC, seq) AS INTEGER) AS rank_in_trip
FROM imu
"""

SPIKE_LOCATIONS_SQL = """
WITH messages AS (SELECT DISTINCT trip_id, topic, seq, ts, lat, lon, accel FROM telemetry),
spikes AS (SELECT * FROM messages WHERE topic = 'imu' AND abs(accel) > 20),
fixes AS (
  SELECT s.trip_id, s.seq, max({'ts': g.ts, 'seq': g.seq, 'lat': g.lat, 'lon': g.lon}) AS fix
  FROM spikes s JOIN messages g ON g.trip_id = s.trip_id AND g.ts <= s.ts
  WHERE g.topic = 'gps' AND g.lat IS NOT NULL AND g.lon IS NOT NULL GROUP BY ALL
)
SELECT s.trip_id, s.seq, s.ts, s.accel, fix.lat AS lat, fix.lon AS lon,
       (epoch_us(s.ts) - epoch_us(fix.ts)) / 1e6 AS fix_age_s
FROM spikes s LEFT JOIN fixes f ON f.trip_id = s.trip_id AND f.seq = s.seq
"""

DROP_IMU_OUTLIERS_SQL = "WITH " + MATCHES_CTE + """,
peak AS (SELECT trip_id, max(abs(accel)) AS max_abs_accel FROM telemetry
         WHERE topic = 'imu' AND accel IS NOT NULL GROUP BY trip_id)
SELECT k.trip_id, p.max_abs_accel FROM kept k LEFT JOIN peak p USING (trip_id)
WHERE p.max_abs_accel IS NULL OR p.max_abs_accel <= 20
"""

WRITE_TRIPS_SQL = "WITH " + MATCHES_CTE + "," + ENRICHED_CTE + """
SELECT CAST(k.start_ts AS DATE) AS trip_date, t.trip_id, t.position, t.topic, t.seq, t.ts, t.lat, t.lon,
       t.accel, t.kind
FROM timeline t JOIN kept k ON k.trip_id = t.trip_id
WHERE t.ts >= k.start_ts AND t.ts <= k.end_ts
"""
