"""Delivery of trips in archives: packing, reruns, new trips and stopped runs."""

import datetime as dt
import io
import os
import random
import shutil
import tarfile

import pyarrow.parquet as pq
import pytest

from fleetindex import jobs

START = dt.datetime(2025, 3, 1, 10)
TARGET = 40_000


@pytest.fixture(scope="module")
def trips():
    """Timelines of 24 trips, one of them longer than an archive."""
    rng = random.Random(4)
    lengths = {i: rng.choice([1, 50, 400, 900]) for i in range(1, 24)} | {24: 6000}
    return {
        i: [(i, p, "gps", p, None if i == 3 else START + dt.timedelta(seconds=p), rng.random(), None, None, None, START.date())
            for p in range(1, n + 1)]
        for i, n in lengths.items()
    }


def test_delivered_trips_equal_the_saved_ones(spark, sf001, scratch_dir):
    got = jobs.deliver_archives(spark, sf001, target_bytes=300_000, outbox=f"{scratch_dir}/outbox")
    saved = jobs.write_trips(spark, sf001).groupBy("trip_id").agg({"ts": "min", "position": "count"})
    want = sorted((r["trip_id"], r["count(position)"], r["min(ts)"]) for r in saved.collect())
    assert want and sorted((r["trip_id"], r["n_messages"], r["first_ts"]) for r in got.collect()) == want
