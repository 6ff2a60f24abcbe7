"""Interval operators: a binned overlap join and hierarchical interval merging.

Spark has no range-join strategy, so joining intervals on a shared key alone
compares every pair of that key (quadratic for a hot device). The overlap join
adds a time bin to the equi-join key instead, and the merge operator builds
on running aggregates over range-partitioned rows that split a hot key over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.functions.timecols import epoch_micros
from fleetindex.operators.running_sum import join_offsets, slice_offsets
from fleetindex.session import shared_root

DEFAULT_BIN_SECONDS = 600
# Bin widths grow by this factor from one level to the next. An interval sits
# at the lowest level where it is at most LEVEL_FACTOR bins long, so it never
# touches more than LEVEL_FACTOR + 1 bins of its level.
LEVEL_FACTOR = 128
# Four levels of 10-minute bins reach bins of about 40 years, so even an
# interval spanning every representable timestamp touches a few hundred bins.
LEVELS = 4


def _bins(start: str, end: str, bin_us: int) -> Column:
    """All bin numbers that the half-open interval [start, end) touches."""
    first = F.floor(epoch_micros(start) / F.lit(bin_us))
    last = F.floor((epoch_micros(end) - F.lit(1)) / F.lit(bin_us))
    return F.explode(F.sequence(first.cast("bigint"), last.cast("bigint")))


def _level(start: str, end: str, bin_us: int) -> Column:
    """The bin level of [start, end): the least level it spans at most LEVEL_FACTOR bins of."""
    length = epoch_micros(end) - epoch_micros(start)
    expr = F.when(length <= F.lit(bin_us * LEVEL_FACTOR), F.lit(0))
    for k in range(1, LEVELS - 1):
        expr = expr.when(length <= F.lit(bin_us * LEVEL_FACTOR ** (k + 1)), F.lit(k))
    return expr.otherwise(F.lit(LEVELS - 1))


def _levels_present(
    df: DataFrame, span: tuple[str, str], bin_us: int, max_seconds: int | None
) -> set[int]:
    """Levels that rows of ``df`` can sit at.

    With ``max_seconds`` (a bound that holds by construction) this is every
    level up to that bound's; otherwise one small aggregate over the side's
    lengths finds them (at most LEVELS rows reach the driver).
    """
    if max_seconds is not None:
        top = 0
        while top < LEVELS - 1 and max_seconds * 1_000_000 > bin_us * LEVEL_FACTOR ** (top + 1):
            top += 1
        return set(range(top + 1))
    s, e = span
    rows = (
        df.filter(F.col(s) < F.col(e))
        .select(_level(s, e, bin_us).alias("_lvl"))
        .groupBy("_lvl")
        .count()
        .collect()
    )
    return {r["_lvl"] for r in rows}


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    left_max_seconds: int | None = None,
    right_max_seconds: int | None = None,
    right_id: str | None = None,
    right_copies: bool = True,
) -> DataFrame:
    """Inner join of pairs whose half-open spans overlap and whose keys are equal.

    ``on`` lists (left column, right column) pairs that must be equal.
    Overlap means ``left.start < right.end`` and ``left.end > right.start``,
    so touching ends do not match. Only rows with ``start < end`` can take
    part; others hold no time and are left out.

    Both sides are exploded into the fixed-width time bins they touch, joined
    on the keys plus the bin, and each overlapping pair is kept only in the
    bin that holds the later of the two starts, so every pair appears exactly
    once without a ``distinct``. A hot key is spread over its bins, and the
    number of candidate pairs per bin is bounded by what one bin can hold.

    Lengths are not capped. An interval too long for ``bin_seconds`` bins
    (a trip whose end was mistyped years ahead) moves to a level of wider
    bins, and a pair is joined at the higher level of its two intervals, so
    no row explodes into more than a few hundred bins and the result stays
    exact. When every row fits the first level (the usual case, or when
    ``*_max_seconds`` says so) this is a single join.

    Right rows equal in ``right_id`` are copies of each other and take part once.
    They are dropped after the shuffle by keys and bin, which the join needs anyway.
    Without ``right_copies`` there are none, which spares looking for them.

    All columns of both sides are returned, plus nothing else; column names
    must not clash.
    """
    bin_us = int(bin_seconds) * 1_000_000
    ls, le = left_span
    rs, re_ = right_span
    lv = _levels_present(left, left_span, bin_us, left_max_seconds)
    rv = _levels_present(right, right_span, bin_us, right_max_seconds)
    lrows = left.filter(F.col(ls) < F.col(le))
    rrows = right.filter(F.col(rs) < F.col(re_))
    if lv - {0}:
        lrows = lrows.withColumn("_llvl", _level(ls, le, bin_us))
    if rv - {0}:
        rrows = rrows.withColumn("_rlvl", _level(rs, re_, bin_us))

    def at_level(k: int, left_only: set[int], right_only: set[int]) -> DataFrame:
        lsub = lrows if lv <= left_only else lrows.filter(F.col("_llvl").isin(*left_only))
        rsub = rrows if rv <= right_only else rrows.filter(F.col("_rlvl").isin(*right_only))
        return _binned_pairs(lsub, rsub, on, left_span, right_span, bin_us * LEVEL_FACTOR ** k, right_id, right_copies)

    pieces = []
    for k in sorted(lv | rv):
        lower_r = {j for j in rv if j <= k}
        lower_l = {j for j in lv if j < k}
        if k in lv and lower_r:
            pieces.append(at_level(k, {k}, lower_r))
        if k in rv and lower_l:
            pieces.append(at_level(k, lower_l, {k}))
    if not pieces:
        return _binned_pairs(lrows, rrows, on, left_span, right_span, bin_us, right_id, right_copies)
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.drop("_llvl", "_rlvl")


def _binned_pairs(
    lrows: DataFrame,
    rrows: DataFrame,
    on: Sequence[tuple[str, str]],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_us: int,
    right_id: str | None,
    right_copies: bool,
) -> DataFrame:
    """Overlapping pairs found through bins of ``bin_us``, each pair once."""
    ls, le = left_span
    rs, re_ = right_span
    lb = lrows.withColumn("_lbin", _bins(ls, le, bin_us))
    rb = rrows.withColumn("_rbin", _bins(rs, re_, bin_us))
    if right_id:
        place = ["_rbin", *[b for _, b in on]]
        # Rows compress well here, so partitions merged by their compressed size would fill a task's memory.
        n = int(rb.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rb = rb.repartition(n, *place)
        if right_copies:
            rb = rb.dropDuplicates([*place, right_id])
    cond = [F.col("_lbin") == F.col("_rbin")]
    cond += [lb[a] == rb[b] for a, b in on]
    cond += [F.col(ls) < F.col(re_), F.col(le) > F.col(rs)]
    later_start = F.greatest(F.col(ls), F.col(rs))
    cond += [F.floor(epoch_micros(later_start) / F.lit(bin_us)) == F.col("_lbin")]
    joined = lb.join(rb, on=cond_and(cond), how="inner")
    return joined.drop("_lbin", "_rbin")


def cond_and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int = 0,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals into maximal chains.

    Ordered by start, an interval joins the current chain when its start is
    at most ``gap_seconds`` after the greatest end seen so far for its key;
    otherwise it opens a new chain. Equivalently, chains are the connected
    pieces of the closed intervals ``[start, end + gap]``.

    Returns one row per chain: the keys, ``chain`` (1, 2, ... in time order
    within the key), ``start`` (least start), ``end`` (greatest end), ``n``
    (rows merged) and the sum of each of ``sum_cols``.

    The greatest earlier end and the chain numbers are running aggregates
    over one range partitioning of the rows, so a key with a large share of
    the rows is split over many tasks rather than sorted in one.
    """
    keys = list(keys)
    rows = df.select(
        *keys,
        F.col(start).alias("_s"),
        F.col(end).alias("_e"),
        F.lit(1).cast("bigint").alias("n"),
        *[F.col(c).cast("bigint").alias(c) for c in sum_cols],
    )
    chained = _chain_numbers(rows, keys, gap_seconds)
    merged = chained.groupBy(*keys, F.col("_chain").alias("chain")).agg(
        F.min("_s").alias(start),
        F.max("_e").alias(end),
        F.sum("n").alias("n"),
        *[F.sum(c).alias(c) for c in sum_cols],
    )
    return merged


def _chain_numbers(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Add ``_chain``: each row's chain number within its key (1, 2, ... by start).

    Rows are range-partitioned once on (keys, start, end) and checkpointed
    with the greatest end before each row within its slice (range and key)
    and the slice's greatest end. Per-range offsets (one row per range and
    key) complete the greatest earlier end, which decides whether a row
    opens a chain; a running count of openings over the same slices, again
    completed by per-range offsets, numbers the chains. Equal (start, end)
    rows always share a range, and at most one of them opens a chain.
    """
    spark = rows.sparkSession
    shared_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = ["_range", *keys]
    ranged = rows.repartitionByRange(n, *[F.col(k) for k in keys], F.col("_s"), F.col("_e")).withColumn(
        "_range", F.spark_partition_id()
    )
    before = Window.partitionBy(*part).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    local = (
        ranged.withColumn("_lmax", F.max("_e").over(before))
        .withColumn("_smax", F.max("_e").over(Window.partitionBy(*part)))
        .checkpoint(eager=True)
    )
    prev = join_offsets(local, slice_offsets(local, keys, "_smax", "max"), keys).select(
        *[c for c in local.columns if c not in ("_lmax", "_smax")],
        F.greatest("_offset", "_lmax").alias("_prev_end"),
    )
    opens = F.col("_prev_end").isNull() | (
        F.col("_s") > F.timestamp_add("SECOND", F.lit(int(gap_seconds)), F.col("_prev_end"))
    )
    flagged = prev.withColumn("_open", opens.cast("bigint"))
    # The opening row of a tie comes first, so its tied rows join its chain.
    upto = Window.partitionBy(*part).orderBy("_s", "_e", F.col("_open").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = flagged.withColumn("_lcnt", F.sum("_open").over(upto)).withColumn(
        "_scnt", F.sum("_open").over(Window.partitionBy(*part))
    )
    chained = join_offsets(counted, slice_offsets(counted, keys, "_scnt", "sum"), keys)
    return chained.withColumn("_chain", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_lcnt")).drop(
        "_range", "_prev_end", "_open", "_lcnt", "_scnt", "_offset"
    )
