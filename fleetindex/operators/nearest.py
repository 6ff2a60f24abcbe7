"""Exact nearest-point search on the sphere without comparing all pairs.

Points are placed on a 3-D grid of their Earth-centred coordinates. Two
points whose great-circle distance is at most ``c`` are at most ``c`` apart
in a straight line, so they sit in neighbouring grid cells of size ``c``.
Joining each query point to the targets of its 27 neighbouring cells (an
equi-join on the owning group and the cell) therefore finds every target
within ``c``. For nearest-target search, a point whose best candidate lies
within ``c`` is settled exactly; the rest go to the next, coarser level.
The last level's cell is larger than the Earth's diameter, which compares a
point with all targets of its group, but only for points that are far from
every target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetindex.session import shared_root

# Cells grow fourfold from a level to the next, up to the size of the Earth, so a point is
# compared with few targets much farther away than its nearest one.
NEAREST_LEVELS_M = tuple(100.0 * 4**k for k in range(10))


def _xyz(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return [r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)]


def _cell(lat: Column, lon: Column, size: float) -> list[Column]:
    return [F.floor(c / F.lit(size)).cast("bigint") for c in _xyz(lat, lon)]


def _neighbours() -> Column:
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return F.flatten(
        F.transform(
            steps,
            lambda dx: F.flatten(
                F.transform(steps, lambda dy: F.transform(steps, lambda dz: F.array(dx, dy, dz)))
            ),
        )
    )


def candidates_within(
    points: DataFrame,
    targets: DataFrame,
    group: str,
    point_id: str,
    cell_m: float,
) -> DataFrame:
    """(group, point_id, distance_m) for every target within ``cell_m``.

    ``points`` has group, point_id, lat, lon; ``targets`` has group, lat, lon.
    """
    pc = _cell(F.col("lat"), F.col("lon"), cell_m)
    p = points.select(
        group, point_id, F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
        pc[0].alias("_cx"), pc[1].alias("_cy"), pc[2].alias("_cz"),
    )
    tc = _cell(F.col("lat"), F.col("lon"), cell_m)
    t = targets.select(
        F.col(group).alias("_tg"), F.col("lat").alias("_tlat"), F.col("lon").alias("_tlon"),
        F.explode(_neighbours()).alias("_d"), *[c.alias(f"_t{i}") for i, c in enumerate(tc)],
    ).select(
        "_tg", "_tlat", "_tlon",
        (F.col("_t0") + F.col("_d")[0]).alias("_cx"),
        (F.col("_t1") + F.col("_d")[1]).alias("_cy"),
        (F.col("_t2") + F.col("_d")[2]).alias("_cz"),
    )
    joined = p.join(
        t,
        (p[group] == t["_tg"]) & (p["_cx"] == t["_cx"]) & (p["_cy"] == t["_cy"]) & (p["_cz"] == t["_cz"]),
    )
    d = haversine_m(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon"))
    return joined.select(group, point_id, d.alias("distance_m")).filter(F.col("distance_m") <= F.lit(cell_m))


def nearest_within(
    points: DataFrame, targets: DataFrame, group: str, point_id: str, radius_m: float
) -> DataFrame:
    """Least distance to a target of the same group, for points with one within ``radius_m``."""
    cands = candidates_within(points, targets, group, point_id, radius_m)
    return cands.groupBy(group, point_id).agg(F.min("distance_m").alias("nearest_m"))


def nearest(points: DataFrame, targets: DataFrame, group: str, point_id: str) -> DataFrame:
    """Least distance from each point to any target of its group (groups with targets only).

    Levels of growing cell size settle points in turn; each level only
    carries the points not yet settled.
    """
    shared_root(points.sparkSession)
    groups_with_targets = targets.select(group).distinct()
    pending = points.join(groups_with_targets, group, "left_semi")
    settled = []
    for size in NEAREST_LEVELS_M:
        if pending.limit(1).count() == 0:
            break
        # Each level's answers are saved so later levels do not recompute them.
        best = nearest_within(pending, targets, group, point_id, size).checkpoint(eager=True)
        settled.append(best)
        pending = pending.join(best.select(group, point_id), [group, point_id], "left_anti").checkpoint(
            eager=True
        )
    if not settled:
        return nearest_within(pending, targets, group, point_id, NEAREST_LEVELS_M[0])
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out
