"""Distinct devices over any range of days, from kept sketches instead of the log index.

Each day of the index has a HyperLogLog sketch of its devices. Sketches of several days
are merged into one for their union, so a range needs a few small rows, not a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.sources.kept_tables import merge_rows

#: Sketches have two to this power of registers; the standard error is about 0.8 %.
LOG_REGISTERS = 14
#: Lengths in days of the ranges that end on each day of the report.
SPANS = (1, 7, 28, 365)


def daily_sketches(logs: DataFrame) -> DataFrame:
    """``day`` and a ``sketch`` of the devices with a log that started on it."""
    named = logs.filter(F.col("device_id") != "")
    return named.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.hll_sketch_agg("device_id", F.lit(LOG_REGISTERS)).alias("sketch")
    )


def keep_sketches(spark: SparkSession, logs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The sketches kept in ``out_dir`` with those of ``logs`` merged in.

    ``logs`` may be new index rows only. Rows that were merged before change nothing.
    """
    merged = F.hll_union_agg("sketch").alias("sketch")
    return merge_rows(spark, "device_sketches", daily_sketches(logs), lambda rows: rows.groupBy("day").agg(merged), out_dir)


def devices_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day``, ``last_day``, both included) with ``n_devices``, about.

    Ranges without a log have 0. Each range meets its own days only.
    """
    days = ranges.select("first_day", "last_day").distinct()
    each = days.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_devices")
    found = each.join(sketches, "day").groupBy("first_day", "last_day").agg(count)
    return ranges.join(found, ["first_day", "last_day"], "left").na.fill(0, ["n_devices"])


def active_devices(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each day with logs, the devices of the last 1, 7, ... days: ``day, days, n_devices``."""
    ends = sketches.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, spans))).alias("days"))
    ranges = ends.withColumn("first_day", F.date_sub("last_day", F.col("days") - 1))
    return devices_between(sketches, ranges).select(F.col("last_day").alias("day"), "days", "n_devices")
