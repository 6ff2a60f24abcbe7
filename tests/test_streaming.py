"""Streaming upload status on receipts built here, arriving over several files."""

import datetime as dt
import os

from fleetindex import schemas
from fleetindex.streaming.jobs import streaming_upload_status

T = dt.datetime(2025, 7, 1, 12, 0, 0)

# Each inner list is one arriving file: (key, bundle_id, status, recorded_at).
FILES = [
    [
        ("a.bag", 1, "uploaded", T + dt.timedelta(hours=2)),
        ("b.bag", 3, "failed", T),
        ("c.bag", 5, " Failed ", T),
    ],
    [
        # Late and older than what a.bag already has: must not win.
        ("a.bag", 2, "failed", T + dt.timedelta(hours=1)),
        # Same time as b.bag's failure: 'uploaded' wins.
        ("b.bag", 4, "uploaded", T),
        # Same key, status and time under two bundles: one attempt, greater bundle kept.
        ("c.bag", 9, "failed", T),
    ],
    [
        # Exact repeat and a case/space variant of an earlier receipt.
        ("a.bag", 1, "uploaded", T + dt.timedelta(hours=2)),
        ("a.bag", 1, "UPLOADED", T + dt.timedelta(hours=2)),
        ("d.bag", 6, "pending", T - dt.timedelta(days=1)),
    ],
]

EXPECTED = {
    "a.bag": ("uploaded", 1, T + dt.timedelta(hours=2), 2, True),
    "b.bag": ("uploaded", 4, T, 2, True),
    "c.bag": ("failed", 9, T, 1, False),
    "d.bag": ("pending", 6, T - dt.timedelta(days=1), 1, False),
}


def write_source(spark, scratch, folder):
    """One flat folder of Parquet files, one per arrival, with increasing times."""
    cols = [f.name for f in schemas.UPLOAD_RECEIPTS.fields]
    os.makedirs(folder)
    for i, rows in enumerate(FILES):
        full = []
        for key, bundle, status, at in rows:
            values = {"key": key, "bundle_id": bundle, "status": status, "recorded_at": at}
            full.append(tuple(values.get(c) for c in cols))
        staging = os.path.join(scratch, f"staging-{i}")
        spark.createDataFrame(full, schemas.UPLOAD_RECEIPTS).coalesce(1).write.parquet(staging)
        (part,) = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        target = os.path.join(folder, f"{i:02d}.parquet")
        os.rename(os.path.join(staging, part), target)
        mtime = 1_700_000_000 + 60 * i
        os.utime(target, (mtime, mtime))


def test_streaming_upload_status_after_a_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    write_source(spark, scratch_dir, source)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    streaming_upload_status(spark, source, out, ck, files_per_batch=1, max_batches=1)
    final = streaming_upload_status(spark, source, out, ck, files_per_batch=1)
    got = {
        r["key"]: (r["status"], r["bundle_id"], r["recorded_at"], r["n_attempts"], r["uploaded"])
        for r in final.collect()
    }
    assert got == EXPECTED
