"""Work by key when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key is hot from this fraction of all rows on; fewer keys than its inverse can be.
HOT_SHARE = 1 / 1000
#: Tasks over which the rows of a hot key are dealt.
SHARES = 64
#: Keys that the search for hot ones follows at once; it misses none that holds HOT_SHARE.
FOLLOWED = 10_000


def with_ends(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with the ``least`` and ``most`` ``value`` of their key and its number of rows ``n``.

    A window gathers the rows of each key, except for hot keys: there are few, so their
    ends are aggregated first and sent to the rows. ``rows`` is read four times.
    """
    ends = {"least": F.min(value), "most": F.max(value), "n": F.count(F.lit(1))}
    most_keys = min(FOLLOWED, int(1 / HOT_SHARE))
    census = rows.agg(F.expr(f"approx_top_k({key}, {most_keys}, {FOLLOWED})").alias("top"), F.count(F.lit(1)).alias("total"))
    hot = census.select("total", F.explode("top").alias("top")).filter(F.col("top.count") >= F.col("total") * HOT_SHARE)
    hot = F.broadcast(hot.select(F.col("top.item").alias(key)))
    hot = rows.join(hot, key).groupBy(key).agg(*[e.alias(c) for c, e in ends.items()]).checkpoint()
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    gathered = others.withColumns({c: e.over(Window.partitionBy(key)) for c, e in ends.items()})
    return gathered.unionByName(rows.join(F.broadcast(hot), key))


def join_spread(rows: DataFrame, keys: DataFrame, key: str | list[str], count: str, spread: Column) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, with the other columns of ``keys``.

    ``keys`` holds each key once, and in ``count`` how many rows have it; save it first, as
    it is read three times. Rows of hot keys are dealt by a hash of ``spread``. Their share
    is in ``_share``, and the number of shares of each key in ``_shares``. Rows with a NULL
    key are dropped.
    """
    key = [key] if isinstance(key, str) else key
    total = keys.agg(F.sum(count)).first()[0] or 0
    # Fewer than 1 / HOT_SHARE keys, so every executor may hold them.
    hot = F.broadcast(keys.filter(F.col(count) > total * HOT_SHARE).select(*key, F.lit(SHARES).alias("_shares")))
    dealt = rows.join(hot, key, "left").withColumn("_share", F.pmod(F.xxhash64(spread), F.coalesce("_shares", F.lit(1))))
    copied = keys.join(hot, key, "left").withColumn("_shares", F.coalesce("_shares", F.lit(1)))
    return dealt.drop("_shares").join(with_shares(copied), [*key, "_share"])


def with_shares(keys: DataFrame) -> DataFrame:
    """A copy of each row for every one of its ``_shares``, numbered in ``_share``."""
    return keys.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_shares").cast("bigint") - 1)))
