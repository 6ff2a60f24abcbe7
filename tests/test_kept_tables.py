"""Tables kept over several runs: late, repeated and split arrivals leave the right rows."""

import datetime as dt

from fleetindex import jobs, schemas
from fleetindex.sources.kept_tables import append_new
from fleetindex.sources.run_folders import latest_run, run_folder

T = dt.datetime(2025, 7, 1, 12)
HOUR = dt.timedelta(hours=1)


def save(spark, schema, folder, table, rows):
    """A data folder holding one table, given as dictionaries."""
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def trip(trip_id, pilot, updated_at):
    return {
        "trip_id": trip_id, "robot_serial": "C10001", "pilot_name": pilot,
        "trip_started_at": T, "trip_ended_at": T + HOUR, "updated_at": updated_at,
    }


def test_trips_merge_over_several_runs(spark, scratch_dir):
    arrivals = [
        [trip(1, "first", T), trip(2, "only", T)],
        [trip(1, "newest", T + 2 * HOUR), trip(3, "added", T)],
        # Late: older than what the table already holds for trip 1.
        [trip(1, "late", T + HOUR), trip(2, "only", T)],
    ]
    out = f"{scratch_dir}/out"
    for i, rows in enumerate(arrivals):
        data = save(spark, schemas.PILOT_TRIPS, f"{scratch_dir}/{i}", "pilot_trips", rows)
        table = jobs.current_trips(spark, data, out_dir=out)
    want = [(1, "newest"), (2, "only"), (3, "added")]
    assert sorted((r["trip_id"], r["pilot_name"]) for r in table.collect()) == want
    assert spark.read.parquet(latest_run(spark, "current_trips", out)).count() == 3


def receipt(key, status, at, bundle=1):
    return {"key": key, "bundle_id": bundle, "status": status, "recorded_at": at}


def test_receipts_are_appended_once_and_tag_their_keys(spark, scratch_dir):
    first = [receipt("a.bag", "failed", T), receipt("b.bag", "uploaded", T)]
    more = [*first, receipt("a.bag", "Uploaded ", T + HOUR), receipt("c.bag", "pending", T)]
    out = f"{scratch_dir}/out"
    for i, rows in enumerate((first, more, more)):
        data = save(spark, schemas.UPLOAD_RECEIPTS, f"{scratch_dir}/{i}", "upload_receipts", rows)
        status = jobs.upload_status(spark, data, out_dir=out)
    got = {r["key"]: (r["uploaded"], r["n_attempts"]) for r in status.collect()}
    assert got == {"a.bag": (True, 2), "b.bag": (True, 1), "c.bag": (False, 1)}
    nothing = spark.createDataFrame([], schemas.UPLOAD_RECEIPTS)
    assert append_new(spark, "upload_receipts", nothing, out).count() == 4


def test_rows_of_a_stopped_run_are_added_by_the_next(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (2, "b")], "id bigint, name string")
    try:
        with run_folder(spark, "ledger", scratch_dir) as out:
            rows.write.parquet(out)
            raise RuntimeError("stopped")
    except RuntimeError:
        pass
    assert append_new(spark, "ledger", rows, scratch_dir).count() == 2
    assert append_new(spark, "ledger", rows, scratch_dir).count() == 2
