"""Inventory, matching and telemetry reports against values worked out by hand."""

import datetime as dt

from fleetindex import schemas
from fleetindex.plans import inventory as inv
from fleetindex.plans import log_index as li
from fleetindex.plans import matching as mt
from fleetindex.plans import telemetry as tm

T = dt.datetime(2025, 7, 1, 12)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_current_objects_and_repeats(spark):
    rows = [
        ("a", 5, T, "STANDARD", "x"), ("a", 5, T, "STANDARD", "x"),  # listed again
        ("b", 9, T, "GLACIER", "x"), ("b", 2, T + HOUR, "STANDARD", "y"),  # overwritten
        ("c", 1, T, "GLACIER", "p"), ("c", 7, T, "GLACIER", "a"),  # same time: the larger
        ("d", 3, T, "STANDARD", "x"),
    ]
    objects = spark.createDataFrame(rows, schemas.BUCKET_OBJECTS)
    assert tuples(inv.sized_inventory(objects)) == [
        ("a", 5, T, "STANDARD", "x", 2), ("b", 2, T + HOUR, "STANDARD", "y", 2),
        ("c", 7, T, "GLACIER", "a", 2), ("d", 3, T, "STANDARD", "x", 1),
    ]
    assert tuples(inv.duplicate_objects(objects)) == [
        ("a", 2, 1, False, T, T), ("b", 2, 2, True, T, T + HOUR), ("c", 2, 2, True, T, T),
    ]


def test_late_uploads_are_those_after_more_than_the_limit(spark):
    rows = [("on time", T, T + 7 * DAY), ("late", T, T + 7 * DAY + HOUR), ("early", T, T - DAY)]
    indexed = spark.createDataFrame(rows, "key string, start_ts timestamp_ntz, last_modified timestamp_ntz")
    assert tuples(inv.late_uploads(indexed)) == [("late", T, T + 7 * DAY + HOUR, 169.0)]


def test_month_report_counts_listings_for_hours_and_keys_for_bytes(spark):
    rows = [("bag", 5, 3, T, "C10001", 10**12), ("video", 10, 1, T, "", 10**12), ("bag", 5, 1, T + 31 * DAY, "C10001", None)]
    schema = "log_type string, log_duration_min int, n_listed bigint, start_ts timestamp_ntz, device_id string, size_bytes bigint"
    got = tuples(li.coverage_by_month(spark.createDataFrame(rows, schema)))
    assert [r[1:] for r in got] == [(15 / 60, 10 / 60, 1, 2.0), (5 / 60, 0.0, 1, 0.0)]


def test_trip_catalog_and_shared_files(spark):
    settled = spark.createDataFrame(
        [(1, "C10001", "ann", T, T + HOUR, 3600), (2, "C10001", None, T + 50 * MINUTE, T + 2 * HOUR, 4200), (3, "C10002", "bo", T, T + HOUR, 3600)],
        "trip_id bigint, device_id string, pilot_name string, start_ts timestamp_ntz, end_ts timestamp_ntz, length_seconds bigint",
    )
    log = "device_id string, key string, log_type string, log_duration_min int, start_ts timestamp_ntz, end_ts timestamp_ntz"
    logs = spark.createDataFrame(
        [
            ("C10001", "x.bag", "bag", 5, T + 55 * MINUTE, T + HOUR),  # in trips 1 and 2
            ("C10001", "x.bag", "bag", 5, T + 55 * MINUTE, T + HOUR),  # listed again
            ("C10001", "y.mp4", "video", 10, T - 10 * MINUTE, T),  # touches trip 1 only
            ("C10001", "z.mp4", "video", 10, T - 5 * MINUTE, T + 5 * MINUTE),
        ],
        log,
    )
    sized = spark.createDataFrame([("x.bag", 100), ("z.mp4", 11)], "key string, size_bytes bigint")
    matches = mt.match_trip_logs(settled, logs)
    assert sorted((r["trip_id"], r["key"]) for r in matches.collect()) == [(1, "x.bag"), (1, "z.mp4"), (2, "x.bag")]
    metadata = mt.trip_metadata(matches, sized)
    unified = {r["trip_id"]: r for r in mt.unified_trips(settled, metadata).collect()}
    # Files, bags, videos, sessions, unknown, bag minutes, video minutes, bytes, first start, last end.
    assert tuple(unified[1])[6:] == (2, 1, 1, 0, 0, 5, 10, 111, T - 5 * MINUTE, T + HOUR)
    assert tuple(unified[2])[6:] == (1, 1, 0, 0, 0, 5, 0, 100, T + 55 * MINUTE, T + HOUR)
    assert tuple(unified[3])[6:] == (0, 0, 0, 0, 0, 0, 0, 0, None, None)
    incidents = spark.createDataFrame([(2,), (2,), (None,)], "trip_id bigint")
    assert tuples(mt.shared_files(matches, incidents)) == [("x.bag", 2, 1, True)]


def test_messages_are_enriched_chunked_and_numbered(spark):
    telemetry = spark.createDataFrame(
        [(1, "gps", 2, T + MINUTE, 1.0, 2.0, None), (1, "gps", 1, T + 59 * MINUTE / 60, 1.0, 2.0, None), (1, "imu", 1, T + HOUR, None, None, 9.8)],
        schemas.TELEMETRY,
    )
    routes = spark.createDataFrame([(1, 1, 3.0, 4.0), (2, 1, 5.0, 6.0), (2, 0, 5.0, 6.0)], "trip_id bigint, seq bigint, lat double, lon double")
    issues = spark.createDataFrame(
        [(1, 1, T + HOUR, 7.0, 8.0, "hole")], "trip_id bigint, seq bigint, ts timestamp_ntz, lat double, lon double, kind string"
    )
    enriched = tm.enrich_trips(telemetry, routes, issues)
    timeline = tm.merge_timeline(enriched.union(enriched)).select("trip_id", "position", "topic", "seq", "ts", "kind")
    first = T + 59 * MINUTE / 60
    assert tuples(timeline) == [
        (1, 1, "gps", 1, first, None), (1, 2, "route", 1, first, None), (1, 3, "gps", 2, T + MINUTE, None),
        (1, 4, "imu", 1, T + HOUR, None), (1, 5, "map_issue", 1, T + HOUR, "hole"),
        # Trip 2 has a route but no telemetry, so no times.
        (2, 1, "route", 0, None, None), (2, 2, "route", 1, None, None),
    ]
    assert tuples(tm.chunk_messages(telemetry)) == [
        (1, "gps", T, T + MINUTE, 1, 1, 1), (1, "gps", T + MINUTE, T + 2 * MINUTE, 1, 2, 2),
        (1, "imu", T + HOUR, T + HOUR + MINUTE, 1, 1, 1),
    ]
