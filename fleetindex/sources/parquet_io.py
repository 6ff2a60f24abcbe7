"""Writing and reading the inventory, the log index and other result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetindex import schemas

DEFAULT_ROWS_PER_FILE = 100_000


def write_inventory(
    df: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> None:
    """Save the inventory as Parquet parts of at most ``rows_per_file`` rows.

    The folder must not exist yet. Spark writes one or more parts
    per task, each capped by ``maxRecordsPerFile``.
    """
    df.write.option("maxRecordsPerFile", int(rows_per_file)).parquet(path)


def read_inventory(
    spark: SparkSession, path: str, schema: T.StructType = schemas.BUCKET_OBJECTS
) -> DataFrame:
    """Read every ``*.parquet`` part under ``path`` as one table.

    Only data files match the glob, so commit markers and listing journals
    kept beside the parts are skipped.
    """
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a result table as Parquet in a new folder."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_log_index(logs: DataFrame, path: str) -> None:
    """Save the log index as Parquet for later reports and matching."""
    write_table(logs, path)


def read_log_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOG_INDEX).parquet(path)
