"""Reading the fleet's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetindex import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
