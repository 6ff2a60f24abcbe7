"""Folders for what a job writes: a rerun supersedes earlier output and deletes nothing."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fleetindex.session import shared_root

RUNS_SCHEMA = "job string, folder string, finished_at timestamp_ntz"


@contextmanager
def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> Iterator[str]:
    """A new folder for one run of ``job``.

    In ``out_dir`` the run is recorded once it has succeeded, so readers that ask
    ``latest_run`` never see half a result or two runs at once. Without ``out_dir`` the
    folder lies below the session's shared folder and isn't recorded.
    """
    root, folder = (out_dir or shared_root(spark)).rstrip("/"), f"{job}-{uuid.uuid4().hex[:12]}"
    yield f"{root}/{folder}"
    if out_dir is None:
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = spark.createDataFrame([(job, folder, now)], RUNS_SCHEMA)
    run.coalesce(1).write.mode("append").parquet(f"{root}/_runs")


def runs_of(spark: SparkSession, job: str, out_dir: str) -> list[str]:
    """The folders of all runs of ``job`` that succeeded in ``out_dir``, oldest first."""
    root = out_dir.rstrip("/")
    try:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/_runs")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    rows = runs.filter(runs.job == job).orderBy("finished_at").collect()
    return [f"{root}/{r['folder']}" for r in rows]


def latest_run(spark: SparkSession, job: str, out_dir: str) -> str | None:
    """The folder of the last run of ``job`` that succeeded in ``out_dir``, if any."""
    return next(reversed(runs_of(spark, job, out_dir)), None)
