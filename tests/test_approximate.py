"""Approximate answers stay within their stated bounds of the exact ones."""

import math

import pytest

from fleetindex import jobs
from tests.helpers import duck
from fleetindex.plans.log_index import LOG_INDEX_CTE
from fleetindex.plans.trips import SETTLED_CTE

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_devices_by_month(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = dict(duck(d).sql("WITH " + LOG_INDEX_CTE + """
        SELECT CAST(date_trunc('month', start_ts) AS DATE), count(DISTINCT device_id)
        FROM logs WHERE device_id <> '' GROUP BY 1""").fetchall())
    got = {r["month"]: r for r in jobs.approx_distinct_devices_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m]["n_devices"] - n) <= 0.05 * n


def rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    tol = max(0.01 * n, 1)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    return v in values and (lo - tol <= q * n <= hi + tol)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_length_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lengths = {}
    for dev, n in duck(d).sql("WITH " + SETTLED_CTE + "SELECT device_id, length_seconds FROM settled").fetchall():
        lengths.setdefault(dev, []).append(n)
    got = jobs.approx_trip_length_quantiles(spark, d).collect()
    assert {r["device_id"] for r in got} == set(lengths)
    for r in got:
        vals = lengths[r["device_id"]]
        assert r["n_trips"] == len(vals)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert rank_ok(vals, r[col], q), (r, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_object_size_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sizes = {}
    rows = duck(d).sql("WITH " + LOG_INDEX_CTE + """,
        k AS (SELECT DISTINCT key, log_type FROM logs),
        z AS (SELECT key, arg_max(size_bytes, (last_modified, size_bytes, etag)) AS size_bytes
              FROM bucket_objects GROUP BY key)
        SELECT log_type, size_bytes FROM k JOIN z USING (key)""").fetchall()
    for t, s in rows:
        sizes.setdefault(t, []).append(s)
    for r in jobs.approx_object_size_quantiles(spark, d).collect():
        vals = sizes[r["log_type"]]
        assert r["n_keys"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(vals, r[col], q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_devices(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    counts = dict(duck(d).sql(
        "SELECT regexp_extract(key, 'C1[0-9]{4}'), count(*) FROM bucket_objects GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["device_id"]: r["n_objects"] for r in jobs.approx_top_devices(spark, d).collect()}
    for dev, c in counts.items():
        if c > 0.02 * n:
            assert dev in got
        if c < 0.015 * n:
            assert dev not in got
    for dev, c in got.items():
        assert math.fabs(c - counts[dev]) <= 0.001 * n
