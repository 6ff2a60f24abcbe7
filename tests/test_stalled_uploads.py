"""Stalls of upload bundles: silence, late receipts and finished bundles, over several runs."""

import datetime as dt
import os

from fleetindex import schemas
from fleetindex.streaming.uploads import bundle_progress, streaming_stalled_uploads

T = dt.datetime(2025, 7, 1)
at = lambda hours: T + dt.timedelta(hours=hours)

# What arrives before each run: (key, bundle_id, status, recorded_at).
ARRIVALS = [
    [("a", 1, "uploaded", at(0)), ("b", 1, "failed", at(1)), ("c", 2, "failed", at(0)), ("d", 3, " Uploaded\n", at(2)), ("e", 9, "x", at(30))],
    # Late receipts: one splits the stall of bundle 1, one ends that of bundle 2.
    [("a", 1, "uploaded", at(15)), ("c", 2, "failed", at(12)), ("c", 2, "failed", at(24)), ("e", 9, "x", at(40))],
    [("b", 1, "uploaded", at(41)), ("b", 1, "uploaded", at(41)), ("c", 2, "failed", at(36))],
]
EXPECTED = [
    [(1, at(1), None), (2, at(0), None)],
    [(1, at(1), at(15)), (1, at(15), None), (2, at(24), None)],
    [(1, at(1), at(15)), (1, at(15), at(41))],
]


def arrive(spark, folder, rows):
    df = spark.createDataFrame(rows, schemas.UPLOAD_RECEIPTS)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stalls_are_raised_and_corrected_over_runs(spark, scratch_dir):
    source, out, ck = (os.path.join(scratch_dir, d) for d in ("source", "out", "ck"))
    for rows, want in zip(ARRIVALS, EXPECTED):
        arrive(spark, source, rows)
        got = streaming_stalled_uploads(spark, source, out, ck).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_progress_counts_a_shared_file_in_each_bundle(spark):
    files = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c")], "bundle_id bigint, key string")
    status = spark.createDataFrame([("b", at(1), True), ("c", at(2), False), ("z", at(3), True)], "key string, recorded_at timestamp_ntz, uploaded boolean")
    got = sorted(map(tuple, bundle_progress(files, status).collect()))
    assert got == [(1, 2, 1, 0.5, at(1)), (2, 1, 1, 1.0, at(1)), (3, 1, 0, 0.0, None)]
