"""Hard negatives for contrastive training: unlike in label, yet nearly as similar.

An anchor's positives are the rows of its own label with the highest inner product. Their
hard negatives are rows of other labels that score within a window below them: close
enough to teach something, far enough not to be unlabelled positives.

Vectors are whole numbers, so that every score is exact. Anchors and candidates are dealt
into tiles that are multiplied by Strassen's recursion. Each tile returns its best few
rows, which are merged with those of other tiles: once for the positives, and once more
for the windows that follow from them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.llm.inputs import for_python

#: Anchors and candidates that meet in one task, about.
ANCHORS, CANDIDATES = 1024, 16_384
#: Candidates of a task that are multiplied at once.
TILE = 2048
#: Below this size a matrix is multiplied directly.
LEAF = 32
#: Vectors are multiplied by this and rounded down to whole numbers.
SCALE = 256


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, in 64 bits, by seven products of quarters.

    Odd sides are padded with a zero row or column. Sums beyond 64 bits wrap around.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        largest = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0)
        if largest * a.shape[1] < 2**53:  # exact in floating point, which is faster
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(m, [(0, n % 2) for n in m.shape]) if any(n % 2 for n in m.shape) else m for m in (a, b))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` of each group: high scores first, then small ids."""
    order = np.lexsort((ids, ~scores, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def first_of_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the first ``k`` allowed scores of each row."""
    k = min(k, scores.shape[1])
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    least = np.partition(masked, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    row, column = np.nonzero(allowed & (masked >= least))
    first = first_of_each(row, scores[row, column], ids[column], k)
    return row[first], column[first]


def whole_rows(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones padded with zeros."""
    rows = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(rows * SCALE), -(2.0**62), 2.0**62).astype(np.int64)


def tiles(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of a task, and for each tile its candidates' ids, whether their label is
    the anchor's, whether they are another row, and the scores."""
    width = max((v for v in table.column("vector").combine_chunks().value_lengths().to_pylist()), default=0)
    is_anchor = table.column("is_anchor")
    anchors, rest = (table.filter(m).combine_chunks() for m in (is_anchor, pa.compute.invert(is_anchor)))
    if not len(anchors):
        return
    left = whole_rows(anchors.column("vector").combine_chunks(), width)
    anchor_id, anchor_label = (anchors.column(c).to_numpy()[:, None] for c in ("id", "label"))
    for at in range(0, len(rest), TILE):
        part = rest.slice(at, TILE)
        ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
        scores = product(left, whole_rows(part.column("vector").combine_chunks(), width).T)
        yield anchors, ids, anchor_label == labels, anchor_id != ids, scores


def _joined(parts: list[tuple[np.ndarray, ...]], n: int) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * n


def positives_of_task(table: pa.Table, k: int) -> pa.Table:
    """The first ``k`` other candidates of each anchor's label."""
    found = []
    for anchors, ids, alike, other, scores in tiles(table):
        row, column = first_of_rows(scores, alike & other, ids, k)
        found.append((anchors.column("id").to_numpy()[row], ids[column], scores[row, column]))
    anchor, positive, score = _joined(found, 3)
    first = first_of_each(anchor, score, positive, k)
    return pa.table({"anchor_id": anchor[first], "positive_id": positive[first], "positive_score": score[first]})


def negatives_of_task(table: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """The first ``k`` candidates of other labels in the window of each anchor's positives."""
    found = []
    for anchors, ids, alike, _, scores in tiles(table):
        wanted = anchors.column("wanted").combine_chunks()
        counts = wanted.value_lengths().fill_null(0).to_numpy()
        of_positive = wanted.flatten().field("positive_score").to_numpy()
        starts = np.cumsum(counts) - counts
        for i in range(counts.max()):
            some = np.flatnonzero(counts > i)
            best = of_positive[starts[some] + i]
            # Python's integers, as a score times a hundred may need more than 64 bits.
            least = np.array([-(-low * s // 100) for s in best.tolist()], dtype=np.int64)[:, None]
            most = np.array([high * s // 100 for s in best.tolist()], dtype=np.int64)[:, None]
            of = scores[some]
            row, column = first_of_rows(of, ~alike[some] & (least <= of) & (of <= most), ids, k)
            found.append((starts[some][row] + i, ids[column], of[row, column]))
        which = wanted.flatten()
        anchor = np.repeat(anchors.column("id").to_numpy(), counts)
    place, negative, score = _joined(found, 3)
    first = first_of_each(place, score, negative, k)
    if not len(first):
        return pa.table({c: np.zeros(0, dtype=np.int64) for c in _NEGATIVE})
    place = place[first]
    own = [which.field(c).to_numpy()[place] for c in ("positive_id", "positive_score")]
    return pa.table(dict(zip(_NEGATIVE, [anchor[place], *own, negative[first], score[first]])))


_NEGATIVE = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]


def usable(label: Column, vector: Column) -> Column:
    """Whether a row has a label and a vector of finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & F.coalesce(~bad, F.lit(False))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor and each of its first ``positives`` other rows of the same label: the
    first ``negatives`` rows of other labels whose score lies within ``window`` percent of
    the positive's. High scores come first, ties by smaller id. Positives without such a
    row are missing, as are all rows without a label or with a NULL or non-finite component.
    ``is_anchor`` is a condition on the columns of ``vectors``. Short vectors are padded
    with zeros. Of rows with the same id, the one with the least label and vector counts.
    """
    spark = for_python(vectors.sparkSession)
    row = F.struct(
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = (
        vectors.filter(F.col(id_col).isNotNull() & usable(F.col(label_col), F.col(vector_col)))
        .groupBy(F.col(id_col).cast("bigint").alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
        .checkpoint()
    )
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    wide, high = max(1, math.ceil(n_rows / CANDIDATES)), max(1, math.ceil(n_anchors / ANCHORS))
    hashed = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(anchors: DataFrame) -> DataFrame:
        """Every block of anchors with every block of candidates."""
        left = anchors.withColumns({"a": F.pmod(hashed, F.lit(high)).cast("int"), "c": every(wide)})
        right = rows.withColumns({"is_anchor": F.lit(False), "a": every(high), "c": F.pmod(hashed, F.lit(wide)).cast("int")})
        return left.unionByName(right, allowMissingColumns=True).groupBy("a", "c")

    anchors = rows.filter("is_anchor")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (
        dealt(anchors)
        .applyInArrow(lambda t: positives_of_task(t, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= positives)
        .checkpoint()
    )
    wanted = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted")
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        dealt(anchors.join(wanted, "id"))
        .applyInArrow(lambda t: negatives_of_task(t, negatives, *window), ", ".join(f"{c} bigint" for c in _NEGATIVE))
        .withColumn("rank", F.row_number().over(hardest))
        .filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
