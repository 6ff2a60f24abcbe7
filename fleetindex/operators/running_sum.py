"""Running sums and maxima per key that never gather a key into one task.

A window partitioned by key runs each key in one task, so a key holding a
large share of the rows (a factory-default serial, a runaway trip) would
stall the job. Here rows are range-partitioned on (key, order): sampling
balances the ranges and, because the order is total, splits a hot key over
as many ranges as it needs. Each range computes running values for its
slice of every key, the per-(range, key) totals -- at most one row per key
and range -- are turned into per-key offsets, and the offsets are joined
back. The range-partitioned rows are checkpointed to the shared folder so
that their ranges stay fixed if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.session import shared_root

_AGGS = {"sum": F.sum, "max": F.max}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_offsets(local: DataFrame, keys: Sequence[str], slice_col: str, op: str = "sum") -> DataFrame:
    """Per (``_range``, key): ``op`` of ``slice_col`` over the key's earlier ranges.

    ``local`` holds range-partitioned rows with their range number in
    ``_range`` and, in ``slice_col``, one total per (range, key). The result
    has at most one row per range and key, with the offset in ``_offset``
    (NULL for a key's first range).
    """
    part = ["_range", *keys]
    slices = local.select(*part, slice_col).distinct()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return slices.select(*part, _AGGS[op](slice_col).over(earlier).alias("_offset"))


def join_offsets(local: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``local`` with the ``_offset`` of its (range, key); NULL keys match NULL keys."""
    part = ["_range", *keys]
    renamed = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(part)], "_offset")
    cond = [local[c].eqNullSafe(renamed[f"_o{i}"]) for i, c in enumerate(part)]
    joined = local.join(renamed, cond[0] if len(cond) == 1 else _all(cond))
    return joined.drop(*[f"_o{i}" for i in range(len(part))])


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    out: str,
    op: str = "sum",
    inclusive: bool = False,
    num_ranges: int | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``out``: ``op`` of ``value`` over the rows of the same key before
    each row in ``order`` (and the row itself if ``inclusive``).

    ``order`` must be a total order within each key for the result to be
    well defined; it may hold sort expressions (``desc``, ``asc_nulls_last``).
    Rows with no earlier row get NULL (exclusive scans).

    With ``distinct_rows`` exact repeats of input rows are dropped first.
    When the keys and ``order`` name every column, repeats always fall in
    the same range, so the repeats are removed inside the range shuffle
    rather than by a shuffle of their own.
    """
    spark = df.sparkSession
    shared_root(spark)
    agg = _AGGS[op]
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sort = [F.col(k) for k in keys] + [_as_col(o) for o in order]
    ranged = df.repartitionByRange(n, *sort)
    if distinct_rows:
        ranged = ranged.distinct()
    ranged = ranged.withColumn("_v", _as_col(value)).withColumn("_range", F.spark_partition_id())
    part = ["_range", *keys]
    frame = Window.partitionBy(*part).orderBy(*[_as_col(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local = (
        ranged.withColumn("_local", agg("_v").over(frame))
        .withColumn("_slice", agg("_v").over(Window.partitionBy(*part)))
        .checkpoint(eager=True)
    )
    joined = join_offsets(local, slice_offsets(local, keys, "_slice", op), keys)
    if op == "sum":
        combined = F.when(
            F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0)))
    else:
        combined = F.greatest("_offset", "_local")
    return joined.withColumn(out, combined).drop("_v", "_range", "_local", "_slice", "_offset")


def exclusive_running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows strictly before each row
    in ``order`` over the whole table (0 for the first row)."""
    summed = running_aggregate(df, [], order, value, out, "sum", False, num_ranges)
    return summed.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    out: str,
    distinct_rows: bool = False,
) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order`` (a total order per key).

    ``distinct_rows`` numbers the distinct rows only (see ``running_aggregate``).
    """
    numbered = running_aggregate(
        df, keys, order, F.lit(1).cast("bigint"), out, "sum", True, distinct_rows=distinct_rows
    )
    return numbered.withColumn(out, F.col(out).cast("bigint"))


def numbers_by_slice(
    df: DataFrame, keys: Sequence[str], slices: dict[str, Column], order: Sequence[Column], out: str
) -> DataFrame:
    """Number each key's distinct rows 1, 2, 3, ... in ``order``, with one shuffle of the rows.

    ``slices`` cuts a key into pieces that follow each other in ``order``, such as hours
    of time; no piece may outgrow a task. Rows are numbered within their piece, and the
    sizes of a key's earlier pieces are added. Slices must not be NULL; keys may be.
    """
    # Joined as values that are never NULL, so that the rows' own partitioning serves the join.
    whole = {f"_k{i}": F.struct(F.col(k)) for i, k in enumerate(keys)}
    place = [*whole, *slices]
    rows = df.withColumns(whole | slices).repartition(*place).distinct()
    sizes = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*whole).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*place, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*place).orderBy(*order))
    numbered = rows.withColumn("_inside", inside).join(before, place)
    return numbered.withColumn(out, (F.col("_before") + F.col("_inside")).cast("bigint")).select(*df.columns, out)
