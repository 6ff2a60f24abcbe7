"""Upload bundles followed while their receipts stream in: progress and stalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetindex import schemas
from fleetindex.functions.timecols import epoch_micros
from fleetindex.plans.bundles import normalise_status
from fleetindex.sources.run_folders import run_folder
from fleetindex.streaming.common import read_stream, run_available, use_rocksdb_state
from fleetindex.streaming.jobs import append_updates, merge_updates, streaming_upload_status

STALL_HOURS = 12


def bundle_progress(files: DataFrame, status: DataFrame) -> DataFrame:
    """Arrived files of each bundle, from its ``files`` (``bundle_id``, ``key``) and the upload status."""
    arrived = status.filter("uploaded").select("key", "recorded_at")
    per = files.join(arrived, "key", "left").groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.count("recorded_at").alias("n_arrived"), F.max("recorded_at").alias("last_arrival")
    )
    return per.select("bundle_id", "n_files", "n_arrived", (F.col("n_arrived") / F.col("n_files")).alias("share"), "last_arrival")


def streaming_bundle_progress(
    spark: SparkSession,
    source_dir: str,
    files: DataFrame,
    updates_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Take in the receipts that arrived since the last run; the progress of every bundle.

    The upload status of each key is kept by ``streaming_upload_status``. Each run saves
    the progress below ``updates_dir`` as a new version of ``progress``.
    """
    status = streaming_upload_status(spark, source_dir, updates_dir, checkpoint_dir, files_per_batch, max_batches)
    with run_folder(spark, "progress", f"{updates_dir}/_progress") as out:
        bundle_progress(files, status).write.parquet(out)
        return spark.read.parquet(out)


def stalls(state: DataFrame, hours: int = STALL_HOURS) -> DataFrame:
    """Silences of more than ``hours`` hours: ``bundle_id, stalled_since, resumed_at``.

    ``state`` is the table that ``streaming_stalled_uploads`` keeps.
    """
    limit = F.lit(hours * 3_600_000_000)
    keys = state.filter("key IS NOT NULL").groupBy("bundle_id").agg(F.min("uploaded").alias("finished"))
    clock = F.lit(state.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    following = Window.partitionBy("bundle_id").orderBy("slot")
    spells = state.filter("slot IS NOT NULL").withColumn("resumed_at", F.lead("first").over(following))
    silent_until = F.coalesce("resumed_at", F.when(~F.col("finished"), clock))
    return spells.join(keys, "bundle_id").filter(epoch_micros(silent_until) - epoch_micros("last") > limit).select(
        "bundle_id", F.col("last").alias("stalled_since"), "resumed_at"
    )


def streaming_stalled_uploads(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    hours: int = STALL_HOURS,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Take in the receipts that arrived since the last run; every stall known by now.

    Run it on a schedule: a bundle that goes silent is reported by the first run after the
    limit, with ``resumed_at`` NULL, and later runs correct what late receipts change.

    Two receipts within one slot of ``hours`` hours are never a stall apart, so the first
    and last time of each slot are all that must be kept of a bundle's times. Beside them
    the state holds whether each of its keys was uploaded. Both are minima and maxima, so
    order and repeats don't matter, and no bundle's receipts are gathered in one place.
    """
    use_rocksdb_state(spark)
    receipts = normalise_status(read_stream(spark, source_dir, schemas.UPLOAD_RECEIPTS, files_per_batch))
    slot = F.floor(epoch_micros("recorded_at") / F.lit(hours * 3_600_000_000)).cast("bigint")
    nothing = F.lit(None)
    times = receipts.select(
        "bundle_id", slot.alias("slot"), nothing.cast("string").alias("key"), "recorded_at", nothing.cast("boolean").alias("up")
    )
    sent = receipts.select(
        "bundle_id", nothing.cast("bigint").alias("slot"), "key", nothing.cast("timestamp_ntz").alias("recorded_at"),
        (F.col("status") == "uploaded").alias("up"),
    )
    state = times.union(sent).groupBy("bundle_id", "slot", "key").agg(
        F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"), F.max("up").alias("uploaded")
    )
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda b, i: append_updates(b, i, updates_dir))
    )
    run_available(writer, max_batches)
    kept = merge_updates(spark, updates_dir, ["bundle_id", "slot", "key"], ["first", "last", "uploaded"])
    with run_folder(spark, "stalls", f"{updates_dir}/_stalls") as out:
        stalls(kept, hours).write.parquet(out)
        return spark.read.parquet(out)


STALLED_UPLOADS_SQL = r"""
WITH receipts AS (SELECT DISTINCT bundle_id, recorded_at FROM upload_receipts),
unfinished AS (
  SELECT DISTINCT bundle_id FROM (
    SELECT bundle_id, key FROM upload_receipts GROUP BY ALL
    HAVING NOT bool_or(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'uploaded'))
),
silences AS (
  SELECT bundle_id, recorded_at AS stalled_since, lead(recorded_at) OVER (PARTITION BY bundle_id ORDER BY recorded_at) AS resumed_at
  FROM receipts
)
SELECT * FROM silences
WHERE coalesce(resumed_at, CASE WHEN bundle_id IN (SELECT bundle_id FROM unfinished)
                                THEN (SELECT max(recorded_at) FROM upload_receipts) END) > stalled_since + INTERVAL 12 HOUR
"""
