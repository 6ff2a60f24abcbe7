"""Loading a table, or a query over it, from a warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_warehouse(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` or the result of ``query`` through JDBC.

    Timestamps without a zone stay zone-less (``preferTimestampNTZ``), with
    their microseconds. With ``partition_column`` (numeric) the read is split
    into ``num_partitions`` parallel range queries; the bounds are looked up
    with one MIN/MAX query unless given. Split reads only set ranges, so they
    return the same rows as a single read.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) AS q"
    opts = dict(properties or {})
    opts.update(url=url, preferTimestampNTZ="true")

    def reader():
        return spark.read.format("jdbc").options(**opts)

    if partition_column is None:
        return reader().option("dbtable", source).load()
    if bounds is None:
        stats = reader().option(
            "query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}"
        ).load().first()
        bounds = (int(stats[0] or 0), int(stats[1] or 0))
    n = num_partitions or spark.sparkContext.defaultParallelism
    return (
        reader()
        .option("dbtable", source)
        .option("partitionColumn", partition_column)
        .option("lowerBound", bounds[0])
        .option("upperBound", bounds[1] + 1)
        .option("numPartitions", n)
        .load()
    )
