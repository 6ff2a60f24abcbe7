"""Interleaving sources so that every stretch of the output has the target mix.

Each source is dealt out in blocks of rows. With a share w of the slots, its block i may
not come before slot floor(i / w) and must come before slot ceil((i + 1) / w). Giving
each slot to the released block with the earliest deadline meets all of them
(proportionate fairness), so that after any number of slots a source is less than one
block from its target.

Target weights are whole numbers. After as many slots as they add up to, every source has
had exactly its weight and the same pattern begins again. So one period is dealt out,
however many rows there are, and each block finds its slot from its number.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a source that stay together.
BLOCK_ROWS = 32
#: Rows that are numbered in one task, about.
SLICE_ROWS = 1_000
#: The longest period that is dealt out exactly, and what other weights are rounded to.
LONGEST_PERIOD, PARTS = 1 << 20, 1 << 16


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights by source, in parts of about ``PARTS``: its share of the rows to
    ``power``, so that small sources count for more than their size. Columns ``source``
    and ``weight``."""
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")
    tempered = docs.groupBy(source).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))
    # One row per source.
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))
    return tempered.select("source", F.greatest(F.round(share * PARTS), F.lit(1)).cast("bigint").alias("weight"))


def whole_parts(weights: list[float | None]) -> list[int]:
    """Whole numbers in the proportion of the weights, exactly so if their sum is at most
    ``LONGEST_PERIOD``. Other weights are rounded to parts of ``PARTS``, at least one each. A
    weight that is missing or not a positive number counts as the smallest of the others."""
    good = [Fraction(w) if w is not None and math.isfinite(w) and w > 0 else None for w in weights]
    least = min((w for w in good if w), default=Fraction(1))
    shares = [w or least for w in good]
    scale = math.lcm(*(w.denominator for w in shares))
    whole = [int(w * scale) for w in shares]
    whole = [w // math.gcd(*whole) for w in whole]
    if sum(whole) <= LONGEST_PERIOD:
        return whole
    return [max(1, round(PARTS * w / sum(shares))) for w in shares]


def earliest_deadline_first(parts: list[int]) -> list[tuple[int, int, int]]:
    """One period: ``(source, block, slot)`` for sources with these weights."""
    total, dealt, slot = sum(parts), [], 0
    waiting, ready, done = [(0, i) for i in range(len(parts))], [], [0] * len(parts)
    while slot < total:
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(done[i] + 1) * total // parts[i]), i))
        i = heapq.heappop(ready)[1]
        dealt.append((i, done[i], slot))
        done[i] += 1
        slot += 1
        heapq.heappush(waiting, (done[i] * total // parts[i], i))
    return dealt


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    source_col: str = "source",
    position_col: str = "position",
) -> DataFrame:
    """``docs`` with ``position_col`` (bigint): sorted by it, the sources are mixed.

    ``weights`` (``source``, ``weight``) defaults to ``tempered_weights``; see
    ``whole_parts`` for weights that aren't whole. A source it doesn't name gets the smallest
    share, and a NULL source counts as "". Every row stays.
    Once a source has run out its slots are missing from the positions, and the others go
    on in proportion. Within a source the order is random but always the same; repeated
    ids have neighbouring positions.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    given = tempered_weights(docs, source_col) if weights is None else weights
    found = sorted(
        docs.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("n")).join(given, "source", "left").select("source", "weight", "n").collect()
    )
    parts = whole_parts([r["weight"] for r in found])
    shares = spark.createDataFrame([(r["source"], p) for r, p in zip(found, parts)], "_of string, _parts bigint")
    period = spark.createDataFrame(
        [(found[i]["source"], block, slot) for i, block, slot in earliest_deadline_first(parts)], "_of string, _turn bigint, _slot bigint"
    )

    # Slices are ranges of the hash by which a source's rows are ordered.
    bits = max(1, (sum(r["n"] for r in found) // SLICE_ROWS).bit_length())
    order = F.xxhash64(F.col(id_col), F.lit("mix"))
    dealt = docs.withColumns({"_mix_key": source, "_mix_hash": order}).withColumn(
        "_mix_slice", F.shiftrightunsigned("_mix_hash", 64 - bits)
    )
    sizes = docs.groupBy(source.alias("_of"), F.shiftrightunsigned(order, 64 - bits).alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ahead = Window.partitionBy("_of").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first, last = F.floor(F.col("_before") / block_rows), F.floor((F.col("_before") + F.col("_n") - 1) / block_rows)
    before = (
        sizes.withColumn("_before", F.coalesce(F.sum("_n").over(ahead), F.lit(0)))
        .withColumn("_block", F.explode(F.sequence(first, last)))
        .join(shares, "_of")
        .withColumn("_turn", F.col("_block") % F.col("_parts"))
        .join(period, ["_of", "_turn"])
        .withColumn("_slot", F.col("_slot") + F.floor(F.col("_block") / F.col("_parts")) * sum(parts))
        .groupBy("_of", "_slice")
        .agg(F.first("_before").alias("_before"), F.array_sort(F.collect_list("_slot")).alias("_slots"))
    )
    in_slice = Window.partitionBy("_mix_key", "_mix_slice").orderBy("_mix_hash", id_col)
    numbered = dealt.withColumn("_mix_row", F.row_number().over(in_slice)).join(
        before, (F.col("_mix_key") == F.col("_of")) & (F.col("_mix_slice") == F.col("_slice"))
    )
    row = F.col("_before") + F.col("_mix_row") - 1
    inner = F.floor(row / block_rows) - F.floor(F.col("_before") / block_rows)
    position = (F.get("_slots", inner.cast("int")) * block_rows + row % block_rows).cast("bigint")
    return numbered.select(*[c for c in docs.columns if c != position_col], position.alias(position_col))
