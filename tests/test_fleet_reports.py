"""Concurrent robots, spike locations and device sketches on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetindex import jobs, schemas
from fleetindex.plans import device_sketches as ds
from fleetindex.plans import telemetry as tm
from fleetindex.plans import trips as tr

T = dt.datetime(2025, 3, 1, 10)
at = lambda minutes: T + dt.timedelta(minutes=minutes)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_robots_that_touch_do_not_run_at_once(spark):
    spans = [("C10001", 0, 10), ("C10001", 10, 20), ("C10001", 20, 30),
             ("c10002 ", 0, 10), ("C10002", 5, 30), ("C10002", 8, 9), ("C10002", 25, 40), ("C10002", 9, 12),
             ("C10003", 0, 5), ("C10004", 5, 5), ("C10004", 9, 5)]
    trips = spark.createDataFrame([(i, s, None, at(a), at(b), T) for i, (s, a, b) in enumerate(spans)], schemas.PILOT_TRIPS)
    want = [("C10001", 3, 1, at(0), 0.0), ("C10002", 5, 3, at(8), (7 + 5) / 60), ("C10003", 1, 1, at(0), 0.0)]
    assert [r[:4] for r in rows_of(tr.concurrent_robots(trips))] == [r[:4] for r in want]
    assert [r[4] for r in rows_of(tr.concurrent_robots(trips))] == pytest.approx([r[4] for r in want])


def test_spikes_take_the_last_fix_before_them(spark):
    """Trip 1 holds most messages, so that its spikes and fixes fall into several ranges."""
    rng, messages = random.Random(2), []
    for trip, n in ((1, 3000), (2, 40), (3, 5)):
        for seq in range(n):
            ts = at(rng.randrange(n))
            fix = (rng.random(), rng.random()) if rng.random() < 0.3 and trip != 3 else (None, 1.0)
            messages.append((trip, "gps", seq, ts, *fix, None))
            messages.append((trip, "imu", seq, at(rng.randrange(n)), None, None, rng.choice([1.0, None, -30.0, 25.0])))
    df = spark.createDataFrame(messages + messages[::3], schemas.TELEMETRY)
    want = []
    for trip, topic, seq, ts, _, _, accel in messages:
        if topic == "imu" and accel and abs(accel) > 20:
            fixes = [(m[3], m[2], m[4], m[5]) for m in messages if m[:2] == (trip, "gps") and m[3] <= ts and m[4]]
            fix = max(fixes, default=None)
            want.append((trip, seq, ts, accel, *(fix[2:] if fix else (None, None)), (ts - fix[0]).total_seconds() if fix else None))
    assert rows_of(tm.spike_locations(df)) == sorted(want)


def test_sketches_count_devices_within_their_error(spark, scratch_dir):
    logs = spark.range(60_000).select(
        F.concat(F.lit("C1"), F.pmod(F.xxhash64("id"), F.lit(9000)).cast("string")).alias("device_id"),
        F.expr("TIMESTAMP_NTZ'2025-01-01 10:00:00' + make_dt_interval(cast(id % 90 as int))").alias("start_ts"),
    ).union(spark.createDataFrame([("", T)], "device_id string, start_ts timestamp_ntz"))
    # Kept in parts, one of which comes twice.
    for part in (F.col("start_ts") < at(0), F.col("start_ts") >= at(-9999), F.col("start_ts") < at(0)):
        kept = ds.keep_sketches(spark, logs.filter(part), scratch_dir)
    days = [("2025-01-01", "2025-01-01"), ("2025-01-05", "2025-02-03"), ("2025-01-01", "2025-12-31"), ("2024-01-01", "2024-01-09")]
    ranges = spark.createDataFrame(days, "first_day string, last_day string").select(*[F.to_date(c).alias(c) for c in ("first_day", "last_day")])
    for r in ds.devices_between(kept, ranges).collect():
        inside = logs.filter(F.to_date("start_ts").between(r["first_day"], r["last_day"]) & (F.col("device_id") != ""))
        exact = inside.select("device_id").distinct().count()
        assert r["n_devices"] == pytest.approx(exact, rel=0.03)


def test_active_devices_of_the_table(spark, sf001):
    got = jobs.active_devices(spark, sf001).filter("days = 7").orderBy("day").collect()
    logs = jobs.log_index(spark, sf001).filter("device_id <> ''")
    for r in got[:: len(got) // 4]:
        first = r["day"] - dt.timedelta(days=6)
        exact = logs.filter(F.to_date("start_ts").between(first, r["day"])).select("device_id").distinct().count()
        assert r["n_devices"] == pytest.approx(exact, rel=0.03)
