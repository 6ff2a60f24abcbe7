"""Redaction, costs and bundle archives against values worked out by hand."""

import hashlib
import os
import tarfile

import pytest
from fleetindex.plans import telemetry as tm

MESSAGE = "trip_id bigint, topic string, seq bigint, ts timestamp_ntz, lat double, lon double, accel double, kind string"


def messages(spark):
    """One trip along a meridian, where 0.001 degrees are 111.2 m; it starts at 0 and ends at 0.010."""
    gps = [(1, "gps", i, None, i / 1000, 0.0, None, None) for i in range(11)]
    route = [(1, "route", i, None, lat, 0.0, None, None) for i, lat in enumerate((0.0, 0.005, 0.010))]
    other = [(1, "imu", 0, None, None, None, 1.0, None), (1, "map_issue", 1, None, 0.0095, 0.0, None, "hole")]
    return spark.createDataFrame(gps + route + other, MESSAGE)


def test_redaction_drops_positions_near_both_ends(spark):
    left = tm.redact_endpoints(messages(spark), radius_m=250.0).collect()
    got = sorted((r["topic"], r["seq"]) for r in left)
    assert got == [*(("gps", i) for i in range(3, 8)), ("imu", 0), ("route", 1)]


def test_audit_counts_what_a_wrong_redaction_leaves(spark):
    enriched = messages(spark)
    right = tm.redaction_audit(enriched, tm.redact_endpoints(enriched, 250.0), 250.0).collect()
    assert [tuple(r) for r in right] == [(1, 15, 6, 0)]
    # Redacting 150 m only leaves the points at 222 m from either end.
    wrong = tm.redaction_audit(enriched, tm.redact_endpoints(enriched, 150.0), 250.0).collect()
    assert [tuple(r) for r in wrong] == [(1, 15, 8, 2)]
