"""Trips: current versions, settled trips, the export page and trip reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions.timecols import epoch_micros, seconds_between, whole_seconds_between
from fleetindex.operators.intervals import overlap_join
from fleetindex.operators.latest import latest_by_key
from fleetindex.operators.running_sum import running_aggregate

TRIP_COLUMNS = [
    "trip_id", "robot_serial", "pilot_name", "trip_started_at", "trip_ended_at", "updated_at",
]
SETTLE_HOURS = 12
MIN_LENGTH_SECONDS = 120
PAGE_OFFSET = 500
PAGE_LIMIT = 5000


def as_of_value(as_of: str | _dt.datetime | None) -> Column:
    """The reference clock as a zone-less timestamp; now (to the second) if None."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalise_serial(serial: Column | str) -> Column:
    """Device id of a warehouse serial: surrounding white space removed, upper case."""
    c = F.col(serial) if isinstance(serial, str) else serial
    return F.upper(_stripped(c))


def normalise_pilot(name: Column | str) -> Column:
    """Pilot key: surrounding white space removed, lower case (NULL stays NULL)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(_stripped(c))


def current_trips(versions: DataFrame) -> DataFrame:
    """One row per trip id: the version with the greatest ``updated_at``.

    Ties prefer an ended version, then the later end; the remaining columns
    break any further tie so the result never depends on input order. The
    rule is a maximum, so merging batches in any order, or again, gives the
    same table.
    """
    order = [
        F.col("updated_at"),
        F.col("trip_ended_at").isNotNull(),
        F.col("trip_ended_at"),
        F.col("trip_started_at"),
        F.col("robot_serial"),
        F.col("pilot_name"),
    ]
    values = [c for c in TRIP_COLUMNS if c != "trip_id"]
    return latest_by_key(versions, ["trip_id"], order, values).select(*TRIP_COLUMNS)


def with_length(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "length_seconds", whole_seconds_between("trip_started_at", "trip_ended_at")
    )


def settled_filter(as_of=None, settle_hours: int = SETTLE_HOURS) -> Column:
    cutoff = F.timestamp_add("HOUR", F.lit(-settle_hours), as_of_value(as_of))
    return F.col("trip_started_at") < cutoff


def settled_long_trips(
    current: DataFrame,
    as_of=None,
    settle_hours: int = SETTLE_HOURS,
    min_seconds: int = MIN_LENGTH_SECONDS,
) -> DataFrame:
    """Trips that started over ``settle_hours`` before ``as_of`` and last over
    ``min_seconds`` whole seconds; the input to log matching."""
    kept = with_length(current).filter(
        settled_filter(as_of, settle_hours) & (F.col("length_seconds") > min_seconds)
    )
    return kept.select(
        "trip_id",
        normalise_serial("robot_serial").alias("device_id"),
        "pilot_name",
        F.col("trip_started_at").alias("start_ts"),
        F.col("trip_ended_at").alias("end_ts"),
        "length_seconds",
    )


def select_trips(
    current: DataFrame,
    as_of=None,
    offset: int = PAGE_OFFSET,
    limit: int | None = PAGE_LIMIT,
    settle_hours: int = SETTLE_HOURS,
    min_seconds: int = MIN_LENGTH_SECONDS,
) -> DataFrame:
    """A page of settled long trips, newest first, in the export's five columns.

    Ties on the start are broken by device, pilot and end (NULLs last), so
    pages are stable. With a limit this plans as a bounded top-k
    (offset + limit rows per partition), not a full sort.
    """
    kept = with_length(current).filter(
        settled_filter(as_of, settle_hours) & (F.col("length_seconds") > min_seconds)
    ).select(
        F.col("robot_serial").alias("device_name"),
        "pilot_name",
        F.col("trip_started_at").alias("start_ts"),
        F.col("trip_ended_at").alias("end_ts"),
        "length_seconds",
    )
    ordered = kept.orderBy(
        F.col("start_ts").desc_nulls_last(),
        F.col("device_name").asc_nulls_last(),
        F.col("pilot_name").asc_nulls_last(),
        F.col("end_ts").asc_nulls_last(),
    )
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


QUARANTINE_REASONS = ("unfinished", "reversed", "unsettled", "too_short")


def trip_quarantine(
    current: DataFrame,
    as_of=None,
    settle_hours: int = SETTLE_HOURS,
    min_seconds: int = MIN_LENGTH_SECONDS,
) -> DataFrame:
    """Current trips not usable for matching, with the first reason that holds."""
    t = with_length(current)
    reason = (
        F.when(F.col("trip_ended_at").isNull(), F.lit("unfinished"))
        .when(F.col("trip_ended_at") < F.col("trip_started_at"), F.lit("reversed"))
        .when(~settled_filter(as_of, settle_hours), F.lit("unsettled"))
        .when(F.col("length_seconds") <= min_seconds, F.lit("too_short"))
    )
    return t.select("trip_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def pilot_hours(settled: DataFrame) -> DataFrame:
    """Trips, hours, devices and first/last start per normalised pilot name."""
    return settled.groupBy(normalise_pilot("pilot_name").alias("pilot")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        (F.sum("length_seconds").cast("double") / F.lit(3600.0)).alias("hours"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )


def proper_trips(current: DataFrame) -> DataFrame:
    """Current trips with an end after the start, keyed by normalised device."""
    return current.filter(F.col("trip_ended_at") > F.col("trip_started_at")).select(
        "trip_id",
        normalise_serial("robot_serial").alias("device_id"),
        "pilot_name",
        F.col("trip_started_at").alias("start_ts"),
        F.col("trip_ended_at").alias("end_ts"),
    )


def device_daily_trips(current: DataFrame) -> DataFrame:
    """Trips, hours and distinct pilots per device and day of trip start."""
    t = proper_trips(current)
    return t.groupBy("device_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        (F.sum(seconds_between("start_ts", "end_ts")) / F.lit(3600.0)).alias("hours"),
        F.count_distinct(normalise_pilot("pilot_name")).alias("n_pilots"),
    )


def concurrent_robots(current: DataFrame) -> DataFrame:
    """How many trips ran at once under each serial, and for how long more than one did.

    Starts and ends are swept in order of time. Those at the same moment are netted first,
    so trips that only touch don't run at once. The running count is computed by ranges
    of time, which splits a serial that many robots share.
    """
    t = proper_trips(current)
    starts = t.select("device_id", F.col("start_ts").alias("ts"), F.lit(1).alias("step"))
    moments = (
        starts.union(t.select("device_id", "end_ts", F.lit(-1)))
        .groupBy("device_id", "ts")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    swept = running_aggregate(moments, ["device_id"], ["ts"], "step", "running", inclusive=True)
    # Time spent above one trip: each entry counts against its moment, each exit for it.
    shared, before = F.col("running") > 1, F.col("running") - F.col("step") > 1
    turn = before.cast("int") - shared.cast("int")
    return swept.groupBy("device_id").agg(
        F.sum("starts").alias("n_trips"),
        F.max("running").alias("max_concurrent"),
        F.min_by("ts", F.struct(-F.col("running"), "ts")).alias("first_reached"),
        (F.sum(epoch_micros("ts").cast("decimal(20,0)") * turn).cast("double") / F.lit(3.6e9)).alias("shared_hours"),
    )


def trip_overlaps(current: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """Pairs of trips on one device whose spans overlap (trip_a < trip_b).

    A self overlap join on (device, time bin): only trips sharing a bin are
    compared, so a hot device is spread over its bins.
    """
    t = proper_trips(current)
    a = t.select(
        F.col("trip_id").alias("trip_a"), F.col("device_id").alias("dev_a"),
        F.col("start_ts").alias("start_a"), F.col("end_ts").alias("end_a"),
    )
    b = t.select(
        F.col("trip_id").alias("trip_b"), F.col("device_id").alias("dev_b"),
        F.col("start_ts").alias("start_b"), F.col("end_ts").alias("end_b"),
    )
    pairs = overlap_join(
        a, b, [("dev_a", "dev_b")], ("start_a", "end_a"), ("start_b", "end_b"), bin_seconds
    ).filter(F.col("trip_a") < F.col("trip_b"))
    overlap = seconds_between(
        F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    )
    return pairs.select(
        F.col("dev_a").alias("device_id"), "trip_a", "trip_b", overlap.alias("overlap_seconds")
    )


def approx_trip_length_quantiles(settled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: trips and approximate p25, p50, p75 and p99 of trip length."""
    q = F.percentile_approx("length_seconds", [0.25, 0.5, 0.75, 0.99], accuracy)
    return settled.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q")).select(
        "device_id",
        "n_trips",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])],
    )


# Reference SQL (DuckDB dialect) for the trip products, with the clock fixed
# at the snapshot time 2025-12-16 00:00:00.

CURRENT_TRIPS_CTE = """
current AS (
  SELECT trip_id, robot_serial, pilot_name, trip_started_at, trip_ended_at, updated_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id
      ORDER BY updated_at DESC NULLS LAST, (trip_ended_at IS NOT NULL) DESC,
               trip_ended_at DESC NULLS LAST, trip_started_at DESC NULLS LAST,
               robot_serial DESC NULLS LAST, pilot_name DESC NULLS LAST) AS rn
    FROM pilot_trips) WHERE rn = 1
),
lengths AS (
  SELECT *, CAST(epoch(date_trunc('second', trip_ended_at)) - epoch(date_trunc('second', trip_started_at)) AS BIGINT)
              AS length_seconds
  FROM current
)
"""

SETTLED_CTE = CURRENT_TRIPS_CTE + """,
settled AS (
  SELECT trip_id, upper(trim(robot_serial)) AS device_id, pilot_name,
         trip_started_at AS start_ts, trip_ended_at AS end_ts, length_seconds
  FROM lengths
  WHERE trip_started_at < TIMESTAMP '2025-12-16 00:00:00' - INTERVAL 12 HOUR AND length_seconds > 120
)
"""

CURRENT_TRIPS_SQL = "WITH " + CURRENT_TRIPS_CTE + "SELECT * FROM current"

SETTLED_LONG_TRIPS_SQL = "WITH " + SETTLED_CTE + "SELECT * FROM settled"

SELECT_TRIPS_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT robot_serial AS device_name, pilot_name, trip_started_at AS start_ts,
       trip_ended_at AS end_ts, length_seconds
FROM lengths
WHERE trip_started_at < TIMESTAMP '2025-12-16 00:00:00' - INTERVAL 12 HOUR AND length_seconds > 120
ORDER BY start_ts DESC, device_name ASC NULLS LAST, pilot_name ASC NULLS LAST, end_ts ASC NULLS LAST
LIMIT 5000 OFFSET 500
"""

TRIP_QUARANTINE_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT trip_id,
       CASE WHEN trip_ended_at IS NULL THEN 'unfinished'
            WHEN trip_ended_at < trip_started_at THEN 'reversed'
            WHEN NOT (trip_started_at < TIMESTAMP '2025-12-16 00:00:00' - INTERVAL 12 HOUR) THEN 'unsettled'
            ELSE 'too_short' END AS reason
FROM lengths
WHERE NOT coalesce(trip_started_at < TIMESTAMP '2025-12-16 00:00:00' - INTERVAL 12 HOUR
                   AND length_seconds > 120, false)
"""

PILOT_HOURS_SQL = "WITH " + SETTLED_CTE + """
SELECT lower(trim(pilot_name)) AS pilot, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(sum(length_seconds) AS DOUBLE) / 3600 AS hours,
       CAST(count(DISTINCT device_id) AS BIGINT) AS n_devices,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM settled GROUP BY lower(trim(pilot_name))
"""

DEVICE_DAILY_TRIPS_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT upper(trim(robot_serial)) AS device_id, CAST(trip_started_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_trips,
       sum(epoch_us(trip_ended_at) - epoch_us(trip_started_at)) / 3.6e9 AS hours,
       CAST(count(DISTINCT lower(trim(pilot_name))) AS BIGINT) AS n_pilots
FROM current WHERE trip_ended_at > trip_started_at
GROUP BY 1, 2
"""

CONCURRENT_ROBOTS_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
p AS (SELECT upper(trim(robot_serial)) AS device_id, trip_started_at AS s, trip_ended_at AS e
      FROM current WHERE trip_ended_at > trip_started_at),
moments AS (SELECT device_id, s AS ts FROM p UNION SELECT device_id, e FROM p),
counted AS (
  SELECT m.device_id, m.ts, count(p.s) AS running, lead(m.ts) OVER (PARTITION BY m.device_id ORDER BY m.ts) AS next_ts
  FROM moments m LEFT JOIN p ON p.device_id = m.device_id AND p.s <= m.ts AND m.ts < p.e GROUP BY m.device_id, m.ts
)
SELECT device_id, (SELECT count(*) FROM p WHERE p.device_id = c.device_id) AS n_trips, max(running) AS max_concurrent,
       arg_min(ts, {'r': -running, 'ts': ts}) AS first_reached,
       coalesce(sum(epoch_us(next_ts) - epoch_us(ts)) FILTER (WHERE running > 1), 0) / 3.6e9 AS shared_hours
FROM counted c GROUP BY device_id
"""

TRIP_OVERLAPS_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
p AS (SELECT trip_id, upper(trim(robot_serial)) AS device_id, trip_started_at AS s, trip_ended_at AS e
      FROM current WHERE trip_ended_at > trip_started_at)
SELECT a.device_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_seconds
FROM p a JOIN p b ON a.device_id = b.device_id AND a.trip_id < b.trip_id AND a.s < b.e AND b.s < a.e
"""
