"""Catalog refresh and restore plans on small tables built here."""

import csv
import datetime as dt
import glob
from urllib.parse import unquote

from fleetindex import jobs, schemas
from fleetindex.sources.run_folders import latest_run
from tests.test_kept_tables import save

START = dt.datetime(2025, 3, 1, 10)
SINCE, BEFORE, AFTER = "2025-11-01 00:00:00", dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 5)
NAMES = {
    1: "C10001/2025-03-01-10-00-00.bag", 2: "C10002/2025-03-01-10-00-00.bag",
    3: "C10003/2025-03-01-10-00-00.bag", 4: "C10004/2025-03-01-10-00-00.bag",
}


def tables(spark, folder):
    """Trip 1 stays, 2 is reported late, 3 gets a larger file, 4 arrives late."""
    objects = [
        {"key": key, "size_bytes": 10 * i, "last_modified": BEFORE, "storage_class": "GLACIER" if i % 2 else "STANDARD", "etag": "x"}
        for i, key in NAMES.items()
    ]
    objects.append(dict(objects[2], size_bytes=99, last_modified=AFTER))
    trips = [
        {
            "trip_id": i, "robot_serial": f"C1000{i}", "pilot_name": "ann", "trip_started_at": START,
            "trip_ended_at": START + dt.timedelta(minutes=30), "updated_at": AFTER if i == 4 else BEFORE,
        }
        for i in NAMES
    ]
    save(spark, schemas.BUCKET_OBJECTS, folder, "bucket_objects", objects)
    save(spark, schemas.PILOT_TRIPS, folder, "pilot_trips", trips)
    return save(spark, schemas.INCIDENTS, folder, "incidents", [{"incident_id": 1, "trip_id": 2, "kind": "bump", "reported_at": AFTER}])


def csv_rows(pattern):
    rows = []
    for path in glob.glob(pattern):
        with open(path, newline="", encoding="utf-8") as f:
            rows += [tuple(r) for r in csv.reader(f)]
    return sorted(rows)


STATE_TABLES = ["settled_trips", "matches", "trip_catalog", "kept_trips", "manifest", "log_index", "sized_inventory"]


def same_state(spark, one, other):
    for table in STATE_TABLES:
        a, b = (spark.read.parquet(f"{folder}/{table}") for folder in (one, other))
        assert a.exceptAll(b.select(a.columns)).isEmpty() and b.exceptAll(a.select(b.columns)).isEmpty(), table


def test_refresh_lists_changes_and_newly_needed_files(spark, scratch_dir):
    data, out = tables(spark, f"{scratch_dir}/data"), f"{scratch_dir}/out"
    want = [(2, "removed", 1, None, 20, None), (3, "changed", 1, 1, 30, 99), (4, "added", None, 1, None, 40)]
    jobs.index_to_manifest(spark, data, out_dir=f"{scratch_dir}/rebuilt")
    for _ in range(2):
        changes = jobs.refresh_catalog(spark, data, since=SINCE, out_dir=out)
        assert sorted(tuple(r) for r in changes.collect()) == want
        run = latest_run(spark, "first_stage", out)
        same_state(spark, run, latest_run(spark, "first_stage", f"{scratch_dir}/rebuilt"))
        (added,) = csv_rows(f"{run}/added_csv/*.csv")
        assert unquote(added[1]) == NAMES[4]
        # Trip 1 and the report of trip 2 need no matching.
        assert sorted(r[0] for r in spark.read.parquet(f"{run}/rematched").collect()) == [3, 4]


def test_refresh_of_the_tables_equals_a_rebuild(spark, sf001, scratch_dir):
    """Also from a state that was itself refreshed from an earlier one."""
    out = f"{scratch_dir}/out"
    jobs.refresh_catalog(spark, sf001, since="2025-06-01 00:00:00", out_dir=out)
    changes = jobs.refresh_catalog(spark, sf001, out_dir=out)
    rebuilt = jobs.unified_trips(spark, sf001, out_dir=f"{scratch_dir}/rebuilt")
    same_state(spark, latest_run(spark, "first_stage", out), latest_run(spark, "first_stage", f"{scratch_dir}/rebuilt"))
    assert rebuilt.count() > spark.read.parquet(f"{latest_run(spark, 'first_stage', out)}/rematched").count()
    alone = jobs.refresh_catalog(spark, sf001)
    assert changes.exceptAll(alone).isEmpty() and alone.exceptAll(changes).isEmpty() and not alone.isEmpty()


def test_kept_index_and_matches_need_no_look_up_of_sizes(spark, scratch_dir):
    """The index still has a row per listing, and matches hold each file once, with its current size."""
    data, out = tables(spark, f"{scratch_dir}/data"), f"{scratch_dir}/out"
    jobs.refresh_catalog(spark, data, since=SINCE, out_dir=out)
    run = latest_run(spark, "first_stage", out)
    kept = spark.read.parquet(f"{run}/log_index")
    rows = jobs.log_index(spark, data)
    assert sorted(kept.select(rows.columns).collect()) == sorted(rows.collect()) and kept.count() == 5
    matches = spark.read.parquet(f"{run}/matches").select("trip_id", "size_bytes")
    assert sorted(tuple(r) for r in matches.collect()) == [(1, 10), (2, 20), (3, 99), (4, 40)]


def test_each_bundle_gets_a_manifest_of_its_archived_files(spark, scratch_dir):
    data, out = tables(spark, f"{scratch_dir}/data"), f"{scratch_dir}/out"
    # Trips 1, 3 and 4 hold 10, 99 and 40 bytes: bundles 0, 0 and 2 of 50 bytes.
    plan = jobs.bundle_restore_plan(spark, data, target_bytes=50, out_dir=out)
    assert sorted(tuple(r) for r in plan.collect()) == [(0, 2, 109, 0, 0), (2, 0, 0, 1, 40)]
    run = latest_run(spark, "restore_plan", out)
    assert len(csv_rows(f"{run}/manifests/bundle_id=0/*.csv")) == 2
    assert not glob.glob(f"{run}/manifests/bundle_id=2")
