"""Connected components of a bipartite node-item graph, as iterated joins.

Nodes are linked when they share an item, so each is first linked to the least
node of its items, never listing node pairs. Each round then moves these links
twice: a node's greater neighbours are linked to its least neighbour, and so are
its smaller ones. Links never become more, and every component turns into a star
around its least node, also a long chain after a few rounds. Every round's links
are checkpointed to the shared folder, so lineage stays short and a lost executor
only repeats the current round. The rounds end when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.session import shared_root


def connected_components(pairs: DataFrame, node: str, item: str) -> DataFrame:
    """One row per node: ``node`` and ``component``, the least node id linked to it.

    ``pairs`` holds (node, item) rows and is read twice, so save it first if it is costly; duplicates are harmless.
    """
    shared_root(pairs.sparkSession)
    rows = pairs.select(F.col(node).alias("_b"), F.col(item).alias("_i"))
    least = rows.groupBy("_i").agg(F.min("_b").alias("_a"))
    links = rows.join(least, "_i").select("_a", "_b").distinct().checkpoint()
    nodes = links.select("_b").distinct()
    stars = links.filter("_a < _b")
    before, now = None, _state(stars)
    while now[0] and now != before:
        stars = _smaller_to_least(_greater_to_least(stars).checkpoint()).checkpoint()
        before, now = now, _state(stars)
    return nodes.join(stars, "_b", "left").select(F.col("_b").alias(node), F.coalesce("_a", "_b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number and hash of the links, whatever their order."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_a", "_b"))).first())


def _greater_to_least(links: DataFrame) -> DataFrame:
    """Link the greater neighbours of every node to the least of its neighbours and itself."""
    both = links.select(F.col("_a").alias("_n"), F.col("_b").alias("_m")).union(links.select("_b", "_a"))
    least = both.groupBy("_n").agg(F.least(F.min("_m"), "_n").alias("_a"))
    return links.withColumnRenamed("_a", "_n").join(least, "_n").select("_a", "_b").distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("_b").agg(F.min("_a").alias("_least"))
    others = links.join(least, "_b").filter("_least < _a").select(F.col("_least").alias("_a"), F.col("_a").alias("_b"))
    return others.union(least.select("_least", "_b")).distinct()
