"""Bag gaps within trips and the per-day recording calendar on built rows."""

import datetime as dt

import pytest

from fleetindex.plans.matching import trip_log_gaps
from fleetindex.plans.recording_calendar import device_recording_calendar

D = dt.date(2025, 6, 1)


def at(hhmm: str, day: int = 0) -> dt.datetime:
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(D.year, D.month, D.day, h, m) + dt.timedelta(days=day)


TRIPS = [
    (1, "C10001", at("10:00"), at("11:00")),
    (2, "C10001", at("12:00"), at("12:30")),
    (3, "C10002", at("13:00"), at("13:20")),
    (4, "C10002", at("14:00"), at("14:10")),
    (5, "C10003", at("15:00"), at("15:20")),
]
# (trip, type, log start, log end); bags overlap, touch, repeat and stick out of trips.
LOGS = [
    (1, "bag", at("09:55"), at("10:05")),
    (1, "bag", at("10:03"), at("10:10")),
    (1, "video", at("10:10"), at("10:20")),
    (1, "bag", at("10:20"), at("10:30")),
    (1, "bag", at("10:30"), at("10:40")),
    (1, "bag", at("10:50"), at("11:05")),
    (2, "bag", at("12:05"), at("12:15")),
    (4, "video", at("14:00"), at("14:01")),
    (5, "bag", at("15:00"), at("15:10")),
    (5, "bag", at("15:00"), at("15:10")),
]


@pytest.fixture()
def trips_and_matches(spark):
    trips = spark.createDataFrame(TRIPS, "trip_id bigint, device_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    spans = {t[0]: (t[2], t[3]) for t in TRIPS}
    matches = spark.createDataFrame(
        [(t, *spans[t], k, s, e) for t, k, s, e in LOGS],
        "trip_id bigint, trip_start_ts timestamp_ntz, trip_end_ts timestamp_ntz, "
        "log_type string, log_start_ts timestamp_ntz, log_end_ts timestamp_ntz",
    )
    return trips, matches


def test_trip_log_gaps_finds_every_uncovered_stretch(trips_and_matches):
    trips, matches = trips_and_matches
    got = sorted(
        (r["trip_id"], r["kind"], r["gap_start"], r["gap_end"], r["gap_seconds"])
        for r in trip_log_gaps(trips, matches).collect()
    )
    assert got == [
        (1, "between_bags", at("10:10"), at("10:20"), 600.0),
        (1, "between_bags", at("10:40"), at("10:50"), 600.0),
        (2, "after_last_bag", at("12:15"), at("12:30"), 900.0),
        (2, "before_first_bag", at("12:00"), at("12:05"), 300.0),
        (3, "whole_trip", at("13:00"), at("13:20"), 1200.0),
        (4, "whole_trip", at("14:00"), at("14:10"), 600.0),
        (5, "after_last_bag", at("15:10"), at("15:20"), 600.0),
    ]


def test_trip_log_gaps_minimum_length(trips_and_matches):
    trips, matches = trips_and_matches
    got = {(r["trip_id"], r["kind"]) for r in trip_log_gaps(trips, matches, 400).collect()}
    assert (2, "before_first_bag") not in got
    assert (2, "after_last_bag") in got


def test_device_recording_calendar(spark):
    logs = spark.createDataFrame(
        [
            # A bag across midnight, repeated under another key, and a video inside it.
            ("a.bag", "C10001", "bag", at("23:55"), at("00:05", 1)),
            ("b.bag", "C10001", "bag", at("23:55"), at("00:05", 1)),
            ("c.mcap", "C10001", "video", at("23:58"), at("23:59")),
            # No device, no end, other types: not recordings.
            ("d.bag", "", "bag", at("10:00"), at("10:10")),
            ("e.bag", "C10001", "bag", at("11:00"), None),
            ("f.sess", "C10001", "driveu_session", at("12:00"), None),
        ],
        "key string, device_id string, log_type string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    trips = spark.createDataFrame(
        [
            # Two overlapping trips, one running past midnight.
            (1, "C10001", at("23:00"), at("00:30", 1)),
            (2, "C10001", at("23:30"), at("23:45")),
            # A day with a trip and no recording.
            (3, "C10002", at("08:00"), at("09:30", 2)),
            # Outside the calendar range.
            (4, "C10002", at("08:00", 300), at("09:00", 300)),
        ],
        "trip_id bigint, device_id string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    cal = device_recording_calendar(logs, trips, "2025-06-01 00:00:00", "2025-06-05 00:00:00")
    got = {
        (r["device_id"], r["day"]): (
            round(r["bag_hours"], 6), round(r["video_hours"], 6), round(r["trip_hours"], 6),
            r["n_trips"], r["trips_without_recording"],
        )
        for r in cal.collect()
    }
    d1 = D + dt.timedelta(days=1)
    d2 = D + dt.timedelta(days=2)
    assert got == {
        ("C10001", D): (round(5 / 60, 6), round(1 / 60, 6), 1.0, 2, False),
        ("C10001", d1): (round(5 / 60, 6), 0.0, 0.5, 1, False),
        ("C10002", D): (0.0, 0.0, 16.0, 1, True),
        ("C10002", d1): (0.0, 0.0, 24.0, 1, True),
        ("C10002", d2): (0.0, 0.0, 9.5, 1, True),
    }
