"""Pick one row per key by an ordering, as a partial (map-side) aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """For each key, the values of the row that is greatest under ``order``.

    ``order`` is compared left to right (NULL sorts lowest); ties left after
    it are broken by the values themselves, so the choice is deterministic.
    The maximum of a struct is computed partially before the shuffle, so a
    key with many rows (a hot key) is reduced on the map side.
    """
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(v).alias(v) for v in values]
    best = F.max(F.struct(*order_fields, *value_fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{v}").alias(v) for v in values]
    )
