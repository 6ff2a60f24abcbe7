"""Tables that outlive a run: new rows are merged in, and each run saves a new version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetindex.sources.run_folders import latest_run, run_folder, runs_of


def merge_rows(
    spark: SparkSession, table: str, new: DataFrame, merge: Callable[[DataFrame], DataFrame], out_dir: str | None = None
) -> DataFrame:
    """The kept ``table`` of ``out_dir`` with ``new`` rows merged in, saved and read back.

    ``merge`` turns old and new rows together into the table's rows. It must give the same
    table whether rows arrive at once, in parts or again. Readers see the earlier version
    until the new one is whole. Without ``out_dir`` the table starts empty.
    """
    last = latest_run(spark, table, out_dir) if out_dir else None
    rows = new if last is None else spark.read.parquet(last).unionByName(new)
    with run_folder(spark, table, out_dir) as out:
        merge(rows).write.parquet(out)
        return spark.read.parquet(out)


def append_new(spark: SparkSession, ledger: str, rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The append-only ``ledger`` of ``out_dir`` after adding those ``rows`` it lacks.

    A run that stopped halfway isn't part of the ledger, so its rows are added by the next.
    """
    earlier = runs_of(spark, ledger, out_dir) if out_dir else []
    new = rows.distinct() if not earlier else rows.subtract(spark.read.parquet(*earlier).select(rows.columns))
    with run_folder(spark, ledger, out_dir) as out:
        new.write.parquet(out)
        return spark.read.parquet(*earlier, out)
