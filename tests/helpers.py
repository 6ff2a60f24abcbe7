"""Comparing Spark results with DuckDB reference SQL and with literal rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "bucket_objects", "listing_progress", "pilot_trips", "incidents",
    "telemetry", "routes", "map_issues", "upload_receipts",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), f"{x:.3e}" if isinstance(x, float) else str(x)) for x in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got_df, sql: str, data_dir: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected = normalise(rel.fetchall())
    assert got_df.columns == expected_cols, (got_df.columns, expected_cols)
    got = normalise(got_df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _same(g, e), (g, e)
