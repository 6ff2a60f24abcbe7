"""Streaming jobs: incremental log index, running coverage, upload status and trip upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetindex import schemas
from fleetindex.operators.latest import latest_by_key
from fleetindex.plans import log_index as li
from fleetindex.plans.bundles import normalise_status
from fleetindex.plans.trips import TRIP_COLUMNS
from fleetindex.sources.kept_tables import merge_rows
from fleetindex.sources.run_folders import latest_run
from fleetindex.streaming.common import read_stream, run_available, use_rocksdb_state


def incremental_log_index(
    spark: SparkSession,
    source_dir: str,
    index_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Append the index rows of each new inventory batch to the index table.

    Parsing keys is stateless, so every batch is indexed on its own; the
    file sink and its checkpoint commit each batch exactly once, so a
    restart neither loses nor repeats rows. Returns the index table.
    """
    stream = read_stream(spark, source_dir, schemas.BUCKET_OBJECTS, files_per_batch)
    writer = (
        li.build_log_index(stream).writeStream.format("parquet")
        .option("path", index_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    run_available(writer, max_batches)
    return spark.read.schema(schemas.LOG_INDEX).parquet(index_dir)


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("bag_duration", T.DoubleType()),
        T.StructField("video_duration", T.DoubleType()),
        T.StructField("video_bag_ratio", T.DoubleType()),
    ]
)


def streaming_coverage(
    spark: SparkSession,
    source_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Running bag and video hours over an inventory stream.

    The running sums live in the query's checkpointed state; each batch
    appends the updated totals (tagged with the batch id) to ``totals_dir``.
    Returns the latest totals, one row (NULLs before any indexed row).
    """
    stream = read_stream(spark, source_dir, schemas.BUCKET_OBJECTS, files_per_batch)
    logs = li.build_log_index(stream)

    def minutes(t: str):
        return F.sum(F.when(F.col("log_type") == t, F.col("log_duration_min")).otherwise(0)).cast("bigint")

    sums = logs.agg(minutes("bag").alias("bag_min"), minutes("video").alias("video_min"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        bag = F.col("bag_min").cast("double") / 60.0
        video = F.col("video_min").cast("double") / 60.0
        batch.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            bag.alias("bag_duration"),
            video.alias("video_duration"),
            F.when(bag != 0, video / bag).alias("video_bag_ratio"),
        ).write.mode("append").parquet(totals_dir)

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(emit)
    )
    run_available(writer, max_batches)
    return latest_totals(spark, totals_dir)


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The totals of the latest batch, or one row of NULLs if none was emitted."""
    try:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
    empty = spark.createDataFrame([(-1, None, None, None)], TOTALS_SCHEMA)
    both = totals.unionByName(empty)
    latest = both.agg(F.max_by(F.struct("bag_duration", "video_duration", "video_bag_ratio"), "batch_id").alias("t"))
    return latest.select("t.*")


def append_updates(batch: DataFrame, batch_id: int, updates_dir: str) -> None:
    """Add the rows that a batch changed to ``updates_dir``, for ``merge_updates``."""
    tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    tagged.write.mode("append").partitionBy("batch_id").parquet(updates_dir)


def streaming_upload_status(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Latest upload status per key, kept as streaming state per object key.

    Two branches of the receipt stream meet in one aggregate per key. The
    first deduplicates receipts on (key, status, time), whose state is
    spread by the whole tuple, so a key with very many attempts is not held
    in one place; it feeds only the count of distinct attempts. The second
    feeds the best receipt so far (greatest time, 'uploaded' first at equal
    times, then the greater status and bundle). The state per key is thus
    one row, and a receipt arriving late never overrides a newer one. Each
    batch appends the updated keys' rows to ``updates_dir``, from where they
    are merged into the table of all keys at the end of the run.
    """
    use_rocksdb_state(spark)

    # Both branches read the same stream, so they share one source and its offsets.
    stream = read_stream(spark, source_dir, schemas.UPLOAD_RECEIPTS, files_per_batch)
    receipts = normalise_status(stream)

    ranked = F.struct(
        F.col("recorded_at").alias("o0"), (F.col("status") == "uploaded").alias("o1"),
        F.col("status").alias("status"), F.col("bundle_id").alias("bundle_id"),
    )
    no_receipt = F.lit(None).cast(
        "struct<o0:timestamp_ntz,o1:boolean,status:string,bundle_id:bigint>"
    )
    attempts = receipts.dropDuplicates(["key", "status", "recorded_at"]).select(
        "key", F.lit(1).cast("bigint").alias("_attempt"), no_receipt.alias("_r")
    )
    latest = receipts.select("key", F.lit(0).cast("bigint").alias("_attempt"), ranked.alias("_r"))
    state = attempts.unionByName(latest).groupBy("key").agg(
        F.max("_r").alias("best"), F.sum("_attempt").alias("attempts")
    ).select(
        "key",
        F.col("best.status").alias("status"),
        F.col("best.bundle_id").alias("bundle_id"),
        F.col("best.o0").alias("recorded_at"),
        F.col("attempts").cast("bigint").alias("n_attempts"),
        (F.col("best.status") == "uploaded").alias("uploaded"),
    )
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda b, i: append_updates(b, i, updates_dir))
    )
    run_available(writer, max_batches)
    values = ["status", "bundle_id", "recorded_at", "n_attempts", "uploaded"]
    return merge_updates(spark, updates_dir, ["key"], values)


def merge_updates(spark: SparkSession, updates_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The keyed table after merging in what the stream emitted since the last merge.

    Each version of the table lies below ``_table``, beside the updates. Its greatest
    ``batch_id`` tells which batches it holds. That batch is read again, as a run may have
    stopped within it; older ones aren't.
    """
    kept_dir, columns = f"{updates_dir}/_table", [*keys, *values, "batch_id"]
    updates = spark.read.parquet(updates_dir).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    last = latest_run(spark, "table", kept_dir)
    if last:
        merged_to = spark.read.parquet(last).agg(F.max("batch_id")).first()[0]
        updates = updates.filter(F.col("batch_id") >= F.lit(-1 if merged_to is None else merged_to))

    def newest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, keys, [F.col("batch_id")], [*values, "batch_id"]).select(*columns)

    return merge_rows(spark, "table", updates.select(*columns), newest, kept_dir).select(*keys, *values)


def streaming_trip_upsert(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge trip versions arriving in any order into one current row per trip.

    The current version is a maximum under the same ordering as the batch
    rule, kept as streaming state per trip, so late versions with an older
    ``updated_at`` never win and replays change nothing.
    """
    use_rocksdb_state(spark)
    stream = read_stream(spark, source_dir, schemas.PILOT_TRIPS, files_per_batch)
    order = [
        F.col("updated_at").alias("o0"), F.col("trip_ended_at").isNotNull().alias("o1"),
        F.col("trip_ended_at").alias("o2"), F.col("trip_started_at").alias("o3"),
        F.col("robot_serial").alias("o4"), F.col("pilot_name").alias("o5"),
    ]
    values = [c for c in TRIP_COLUMNS if c != "trip_id"]
    best = F.max(F.struct(*order, *[F.col(v).alias(v) for v in values])).alias("best")
    state = stream.groupBy("trip_id").agg(best).select(
        "trip_id", *[F.col(f"best.{v}").alias(v) for v in values]
    )
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda b, i: append_updates(b, i, updates_dir))
    )
    run_available(writer, max_batches)
    return merge_updates(spark, updates_dir, ["trip_id"], values)
