"""Literal keys through the log index and the coverage report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetindex.functions import keys as K
from fleetindex.plans import log_index as li

KEPT = [
    ("C10001/2025-03-01-10-00-00.bag", "C10001", "bag", 10, "2025-03-01 10:00:00"),
    ("C10001/2025-03-01_10_05_00_front_h264.mcap", "C10001", "video", 1, "2025-03-01 10:05:00"),
    ("C10001/a_sess_2025-03-01-10-00-00.log", "C10001", "driveu_session", None, "2025-03-01 10:00:00"),
    ("C10001/2025-03-01-10-00-00.bag.active", "C10001", "unknown", None, "2025-03-01 10:00:00"),
    ("misc/2025-03-01-10-00-00.bag", "", "bag", 10, "2025-03-01 10:00:00"),
    ("C123456/2025-03-01-10-00-00.bag", "C12345", "bag", 10, "2025-03-01 10:00:00"),
    ("C10002/2025-03-01-10-00-00/2025-04-02_11_00_00.bag", "C10002", "bag", 10, "2025-04-02 11:00:00"),
    ("C10002/sessions/2025-03-01-10-00-00_h264.mcap", "C10002", "driveu_session", None, "2025-03-01 10:00:00"),
    ("C10002/2025-03-01-10-00-00-h264.mcap", "C10002", "video", 1, "2025-03-01 10:00:00"),
    ("C10002/a_sess_2025-03-01-10-00-00.bag", "C10002", "bag", 10, "2025-03-01 10:00:00"),
    ("C10003/2025-01-01-00-00-00.bag", "C10003", "bag", 10, "2025-01-01 00:00:00"),
    ("C10003/2025-12-15-00-00-00.bag", "C10003", "bag", 10, "2025-12-15 00:00:00"),
    ("C10003/2025-03-09-02-30-00.bag", "C10003", "bag", 10, "2025-03-09 02:30:00"),
]

DROPPED = {
    "C10002/2025-03-01-10-00-00/2025-02-30_11_00_00.bag": "bad_stamp",
    "C10003/2024-12-31-23-59-59.bag": "out_of_range",
    "C10003/2025-12-15-00-00-01.bag": "out_of_range",
    "C10003/2025-03-01_10-00-00.bag": "no_stamp",
    "C10003/2025-03-01-24-00-00.bag": "bad_stamp",
    "C10003/": "folder_marker",
}


def ts(text):
    return dt.datetime.fromisoformat(text)


def inventory(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def test_index_rows_for_literal_keys(spark):
    keys = [k for k, *_ in KEPT] + list(DROPPED)
    got = {r["key"]: r for r in li.build_log_index(inventory(spark, keys)).collect()}
    assert set(got) == {k for k, *_ in KEPT}
    for key, device, typ, minutes, start in KEPT:
        row = got[key]
        assert (row["device_id"], row["log_type"], row["log_duration_min"]) == (device, typ, minutes), key
        assert row["start_ts"] == ts(start)
        expected_end = ts(start) + dt.timedelta(minutes=minutes) if minutes else None
        assert row["end_ts"] == expected_end


def test_types_equal_their_patterns(spark):
    """Also where a wildcard's character is missing, and for the last of several texts."""
    keys = [".bag", "h264.mcap", "_h264.mcap", "sess", "_sess", "sess_", "asessb", "sess/a_sess_b", "a.bag/b_h264.mcap", "\u00e9h264.mcap"]
    types = inventory(spark, keys).select("key", K.log_type("key").alias("got"), *[F.col("key").like(p) for p, _ in K.LOG_TYPE_RULES])
    for key, got, *fits in types.collect():
        assert got == next((label for ok, (_, label) in zip(fits, K.LOG_TYPE_RULES) if ok), K.UNKNOWN_TYPE), key


def test_dropped_keys_have_reasons(spark):
    keys = [k for k, *_ in KEPT] + list(DROPPED)
    got = {r["key"]: r["reason"] for r in li.unparsed_keys(inventory(spark, keys)).collect()}
    assert got == DROPPED


def test_coverage_of_literal_keys(spark):
    keys = [k for k, *_ in KEPT] + list(DROPPED)
    row = li.coverage_report(li.build_log_index(inventory(spark, keys))).collect()[0]
    assert row["bag_duration"] == pytest.approx(80 / 60)
    assert row["video_duration"] == pytest.approx(2 / 60)
    assert row["video_bag_ratio"] == pytest.approx(0.025)


def test_repeated_key_counts_twice(spark):
    key = "C10001/2025-03-01-10-00-00.bag"
    row = li.coverage_report(li.build_log_index(inventory(spark, [key, key]))).collect()[0]
    assert row["bag_duration"] == pytest.approx(20 / 60)


def test_empty_index_gives_one_row_of_nulls(spark):
    rows = li.coverage_report(li.build_log_index(inventory(spark, []))).collect()
    assert [tuple(r) for r in rows] == [(None, None, None)]


def test_video_only_index_has_null_ratio(spark):
    key = "C10001/2025-03-01_10_05_00_front_h264.mcap"
    row = li.coverage_report(li.build_log_index(inventory(spark, [key]))).collect()[0]
    assert row["bag_duration"] == 0.0
    assert row["video_bag_ratio"] is None
