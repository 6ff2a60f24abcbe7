"""Round trips of sinks, manifests, work units and resumable stages."""

import csv
import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetindex import jobs
from fleetindex.plans import matching as mt
from fleetindex.plans import telemetry as tm
from fleetindex.sources import csv_export, parquet_io
from fleetindex.sources.tables import read_table


def test_inventory_parts_are_capped_and_never_appended_to(spark, sf001, scratch_dir):
    objects = read_table(spark, sf001, "bucket_objects")
    out = os.path.join(scratch_dir, "inv")
    parquet_io.write_inventory(objects, out, rows_per_file=1000)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        parquet_io.write_inventory(objects, out, rows_per_file=1000)
    parts = glob.glob(os.path.join(out, "*.parquet"))
    assert parts and all(pq.ParquetFile(p).metadata.num_rows <= 1000 for p in parts)
    back = parquet_io.read_inventory(spark, out)
    assert back.exceptAll(objects).count() == 0 and objects.exceptAll(back).count() == 0


def test_csv_keeps_text_and_writes_fractions_only_when_present(spark, scratch_dir):
    rows = [("a, \"quoted\"", "", dt.datetime(2025, 3, 1, 11, 0, 0)),
            (" padded ", None, dt.datetime(2025, 3, 1, 11, 2, 1, 100000))]
    df = spark.createDataFrame(rows, "a string, b string, t timestamp_ntz")
    out = os.path.join(scratch_dir, "csv")
    csv_export.export_csv(df, out, single_file=True)
    (path,) = glob.glob(os.path.join(out, "*.csv"))
    with open(path, newline="") as f:
        got = list(csv.reader(f))
    assert got[0] == ["a", "b", "t"]
    assert got[1] == ["a, \"quoted\"", "", "2025-03-01 11:00:00"]
    assert got[2] == [" padded ", "", "2025-03-01 11:02:01.100000"]


def test_manifest_encoding(spark):
    keys = ["C10001/a b+c.bag", "C10001/é~*._-x.mcap", "plain"]
    matches = spark.createDataFrame([(1, k) for k in keys], "trip_id bigint, key string")
    kept = spark.createDataFrame([(1,)], "trip_id bigint")
    got = {r["key"]: r["encoded_key"] for r in mt.restore_manifest(matches, kept, "b").collect()}
    assert got == {
        "C10001/a b+c.bag": "C10001%2Fa%20b%2Bc.bag",
        "C10001/é~*._-x.mcap": "C10001%2F%C3%A9%7E*._-x.mcap",
        "plain": "plain",
    }


def test_work_units_list_each_key_once_in_time_order(spark, sf001):
    units = jobs.trip_work_units(spark, sf001).collect()
    assert units
    for u in units:
        files = u["files"]
        order = [(f["log_start_ts"], f["key"]) for f in files]
        assert order == sorted(order) and len({f["key"] for f in files}) == len(files)
        assert u["n_files"] == len(files)
        payload = json.loads(u["payload"])
        assert payload["trip_id"] == u["trip_id"] and len(payload["files"]) == len(files)
        assert dt.datetime.fromisoformat(payload["start_ts"]) == u["start_ts"]


def test_trip_groups_equal_union_find(spark, sf001):
    pairs = [(r["trip_id"], r["key"]) for r in jobs.match_trip_logs(spark, sf001).select("trip_id", "key").collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for t, k in pairs:
        by_key.setdefault(k, []).append(t)
    for trips in by_key.values():
        for t in trips[1:]:
            a, b = find(trips[0]), find(t)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for t, _ in pairs:
        groups.setdefault(find(t), set()).add(t)
    got = {r["trip_id"]: r for r in jobs.shared_file_trip_groups(spark, sf001).collect()}
    assert set(got) == {t for t, _ in pairs}
    for t, r in got.items():
        members = groups[find(t)]
        assert r["group_id"] == min(members) and r["group_size"] == len(members)
        assert r["group_files"] == len({k for tt, k in pairs if tt in members})


def test_hot_trip_is_written_by_several_tasks_in_order(spark, scratch_dir):
    day = dt.date(2025, 6, 1)
    start = dt.datetime(2025, 6, 1, 8, 0, 0)
    # Trip 1 holds most rows; trips 2 and 3 are small.
    rows = [(day, 1, p, "gps", p, start + dt.timedelta(seconds=p), 1.0, 2.0, None, None) for p in range(1, 3001)]
    rows += [(day, t, p, "imu", p, start, None, None, 0.5, None) for t in (2, 3) for p in range(1, 11)]
    schema = (
        "trip_date date, trip_id bigint, position bigint, topic string, seq bigint, ts timestamp_ntz, "
        "lat double, lon double, accel double, kind string"
    )
    df = spark.createDataFrame(rows, schema)
    kept = spark.createDataFrame([(1,), (2,), (3,)], "trip_id bigint")
    out = os.path.join(scratch_dir, "timeline")
    tm.write_trips(df, kept, out, os.path.join(scratch_dir, "meta"))
    back = spark.read.parquet(out).withColumn("_file", F.input_file_name())
    files_of_hot = back.filter("trip_id = 1").select("_file").distinct().count()
    assert files_of_hot > 1
    got = sorted((r["trip_id"], r["position"]) for r in back.collect())
    assert got == sorted((r[1], r[2]) for r in rows)
    # Each file holds one contiguous run of the hot trip's positions.
    runs = back.filter("trip_id = 1").groupBy("_file").agg(
        F.min("position").alias("lo"), F.max("position").alias("hi"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert all(r["hi"] - r["lo"] + 1 == r["n"] for r in runs)


def test_sql_file_result_is_one_csv_only_when_asked(spark, sf001, scratch_dir):
    sql_path = os.path.join(scratch_dir, "keys.sql")
    with open(sql_path, "w", encoding="utf-8") as f:
        f.write("SELECT /*+ REPARTITION(3) */ key, size_bytes FROM bucket_objects;\n")

    def csv_parts(saved):
        table_dir = os.path.dirname(saved.inputFiles()[0].removeprefix("file:"))
        return glob.glob(os.path.join(os.path.dirname(table_dir), "csv", "part-*.csv"))

    one = jobs.run_sql_file(spark, sf001, sql_path, single_file=True)
    assert len(csv_parts(one)) == 1
    many = jobs.run_sql_file(spark, sf001, sql_path)
    assert len(csv_parts(many)) > 1
    rows = 0
    for part in csv_parts(many):
        with open(part, encoding="utf-8") as f:
            rows += sum(1 for _ in csv.reader(f)) - 1
    assert rows == many.count()
