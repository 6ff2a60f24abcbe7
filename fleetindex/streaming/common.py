"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def read_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet folder as a stream; new files are picked up as they arrive."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def run_available(writer: DataStreamWriter, max_batches: int | None = None) -> None:
    """Process what has arrived, in as many micro-batches as the source allows.

    With ``max_batches`` the query stops after that many batches instead,
    as an interrupted run would.
    """
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = query.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if len(done) >= max_batches or query.exception() is not None:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
