"""Links between near-equal vectors, found through a pivot-permutation index.

A vector is described by its nearest pivots, in order; pivots are a sample of the
vectors, thinned so that a group of near-copies holds one of them at most and all its
members name the same. Each pivot has an inverted list of the vectors that name it.
Those nearest to it are at home there and are compared with the whole list: two vectors
meet when one names the other's nearest pivot. They are linked when their cosine in
double precision is high enough.

Equal vectors are folded into one first. Long lists are cut into blocks that are
compared pairwise in separate tasks, which return counts and local components, never
pairs, so that a group of near-copies is neither listed nor gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import for_python
from fleetindex.operators.components import connected_components

#: Pivots grow with the square root of the number of vectors, up to this bound, so
#: that they fit into every executor.
MOST_PIVOTS = 16_384
#: Pivots that describe a vector.
NEAREST = 8
#: Vectors of one list compared in one task are at most about twice this many.
BLOCK = 1024


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apart(rows: np.ndarray, least: float) -> np.ndarray:
    """Those of ``rows`` that have a cosine below ``least`` with all kept before them."""
    kept = rows[:0]
    for at in range(0, len(rows), BLOCK):
        part = rows[at : at + BLOCK]
        part = part[(part @ kept.T).max(axis=1, initial=-1) < least]
        near, stays = part @ part.T >= least, np.ones(len(part), dtype=bool)
        for i in range(len(part)):
            if stays[i]:
                stays[i + 1 :] &= ~near[i, i + 1 :]
        kept = np.concatenate([kept, part[stays]])
    return kept


def compare_blocks(table: pa.Table, least: float) -> pa.Table:
    """Count links and find local components within one block or between two.

    ``table`` has ``id``, ``copies``, ``vector``, ``pivots`` and ``side``, and in
    ``pivot``, ``a`` and ``b`` the list and the blocks it compares.
    """
    table = table.combine_chunks()
    pivot, a, b = (table.column(c)[0].as_py() for c in ("pivot", "a", "b"))
    ids, copies, side = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
    rows = unit_rows(table.column("vector").chunk(0))
    pivots = table.column("pivots").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(side == a), np.flatnonzero(side == b)

    # Two vectors with different homes may meet in both; the first of these counts them.
    home = pivots[right, 0]
    twice = np.zeros((len(left), len(right)), dtype=bool)
    for i in range(pivots.shape[1]):
        twice |= pivots[left, i, None] == home
    linked = ~(twice & (home < pivot)) & (rows[left] @ rows[right].T >= least)
    if a == b:
        np.fill_diagonal(linked, False)

    links = np.zeros(len(ids), dtype=np.int64)
    links[left] += linked @ copies[right]
    if a != b:
        links[right] += copies[left] @ linked
    group = ids.copy()
    while True:
        before = group.copy()
        far = np.iinfo(np.int64).max
        group[left] = np.minimum(group[left], np.where(linked, group[None, right], far).min(axis=1, initial=far))
        group[right] = np.minimum(group[right], np.where(linked, group[left, None], far).min(axis=0, initial=far))
        if (group == before).all():
            break
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "links": links[some], "group": group[some]})


def link_vectors(
    vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``least``,
    ``component_id`` is the least id reachable over links, and ``kept`` marks the one
    that has it. Vectors without a direction link with nothing. Shorter vectors are
    padded with zeros. Repeated ids keep a row each and count as separate vectors.
    """
    spark = for_python(vectors.sparkSession)
    all_rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    good = usable("vector")
    key = F.when(good, F.struct(F.xxhash64("vector").alias("h1"), F.xxhash64("vector", F.lit(1)).alias("h2")))
    members = all_rows.select("vec_id", key.alias("key"))
    width = all_rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).cast("array<double>")
    unique = (
        all_rows.filter(good)
        .groupBy(key.alias("key"))
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first(padded).alias("vector"))
        .checkpoint()
    )
    count = unique.count()
    if not count:
        alone = members.withColumn("n_links", F.lit(0).cast("bigint"))
        return alone.select("vec_id", "n_links", F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    n_pivots = min(MOST_PIVOTS, math.ceil(math.sqrt(count)))
    drawn = unique.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(n_pivots).select("vector").toArrow()
    # Twice the angle of a link: the members of a group around one centre are no further apart.
    spread = 2 * least**2 - 1
    pivots = spark.sparkContext.broadcast(apart(unit_rows(drawn.column("vector").combine_chunks()), spread))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = min(NEAREST, len(pivots.value))
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                part = b.slice(at, BLOCK)
                far = -unit_rows(part.column("vector")) @ pivots.value.T
                near = np.argpartition(far, k - 1, axis=1)[:, :k]
                near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, axis=1), axis=1), axis=1)
                column = pa.FixedSizeListArray.from_arrays(near.ravel().astype(np.int32), k).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], ["id", "copies", "vector", "pivots"])

    described = (
        unique.select("id", "copies", "vector")
        .mapInArrow(describe, "id bigint, copies bigint, vector array<double>, pivots array<int>")
        .checkpoint()
    )
    listed = described.withColumn("pivot", F.explode("pivots")).withColumn(
        "at_home", F.col("pivot") == F.get("pivots", F.lit(0))
    )
    # Blocks of those at home come first; each meets all blocks, the others only these.
    blocks = (
        listed.groupBy("pivot")
        .agg(
            F.ceil(F.count_if("at_home") / BLOCK).cast("int").alias("homes"),
            F.ceil(F.count_if(~F.col("at_home")) / BLOCK).cast("int").alias("guests"),
        )
        .filter("homes > 0")
    )
    hashed = F.xxhash64("id")
    side = F.when(F.col("at_home"), F.pmod(hashed, "homes")).otherwise(F.col("homes") + F.pmod(hashed, "guests"))
    met = F.when(F.col("at_home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes"))
    dealt = (
        listed.join(blocks, "pivot")
        .withColumn("side", side.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumns({"a": F.least("side", "other"), "b": F.greatest("side", "other")})
        .drop("other", "homes", "guests", "at_home")
    )
    found = (
        dealt.groupBy("pivot", "a", "b")
        .applyInArrow(lambda t: compare_blocks(t, least), "id bigint, links bigint, group bigint")
        .checkpoint()
    )
    edges = found.select("id", "group").union(found.select("group", "group"))
    components = connected_components(edges, "id", "group")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = unique.select("key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    return members.join(classes, "key", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "id", "vec_id")).alias("kept"),
    )
