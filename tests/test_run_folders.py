"""Jobs run twice into one folder: the later run supersedes the earlier one, whole."""

import csv
import datetime as dt
import glob
import os

import pytest

from fleetindex import jobs
from fleetindex.sources.run_folders import latest_run, run_folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "job,name,table",
    [(jobs.index_to_manifest, "first_stage", "manifest"), (jobs.write_trips, "trips", "timeline")],
)
def test_rerun_supersedes_and_keeps_the_earlier_run(spark, sf001, scratch_dir, job, name, table):
    assert latest_run(spark, name, scratch_dir) is None
    once = job(spark, sf001, out_dir=scratch_dir)
    first = latest_run(spark, name, scratch_dir)
    again = job(spark, sf001, out_dir=scratch_dir)
    last = latest_run(spark, name, scratch_dir)
    assert once.count() > 0 and same(once, again)
    assert first != last and os.path.isdir(first)
    assert spark.read.parquet(f"{last}/{table}").count() == once.count()


def test_failed_run_is_not_the_latest(spark, scratch_dir):
    with run_folder(spark, "report", scratch_dir) as good:
        spark.range(3).write.parquet(good)
    with pytest.raises(RuntimeError, match="stopped"):
        with run_folder(spark, "report", scratch_dir) as bad:
            spark.range(1).write.parquet(bad)
            raise RuntimeError("stopped")
    assert latest_run(spark, "report", scratch_dir) == good
    assert latest_run(spark, "other", scratch_dir) is None


def test_trip_worker_goes_on_in_its_folder(spark, sf001, scratch_dir):
    def finished():
        return sorted(spark.read.parquet(f"{scratch_dir}/_finished").collect())

    once = jobs.trip_worker_job(spark, sf001, out_dir=scratch_dir)
    recorded = finished()
    again = jobs.trip_worker_job(spark, sf001, out_dir=scratch_dir)
    assert once.count() > 0 and same(once, again)
    # The second run found every batch done and recorded nothing new.
    assert recorded and finished() == recorded


def test_trip_page_is_one_csv_with_the_rows_of_the_table(spark, sf001, scratch_dir):
    page = jobs.select_trips(spark, sf001, offset=10, limit=25, out_dir=scratch_dir)
    (path,) = glob.glob(f"{latest_run(spark, 'trip_page', scratch_dir)}/csv/*.csv")
    with open(path, newline="", encoding="utf-8") as f:
        rows = list(csv.DictReader(f))
    assert len(rows) == 25 and list(rows[0]) == page.columns
    want = sorted((r["start_ts"], r["length_seconds"]) for r in page.collect())
    assert sorted((dt.datetime.fromisoformat(r["start_ts"]), int(r["length_seconds"])) for r in rows) == want
