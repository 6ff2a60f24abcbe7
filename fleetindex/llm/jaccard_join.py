"""Groups of documents with similar sets of word shingles, without missing any link.

Documents that could be similar share a signature (see ``shingles``). Each is first
compared with the first document of every signature it shares; links found make groups.
Only where a signature still joins different groups are the others compared, and of
those only pairs that the counts of their shingles don't rule out. So copies in their
thousands cost one comparison each, and no group is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.hot_keys import with_ends
from fleetindex.llm.inputs import for_python, saved, texts
from fleetindex.llm.shingles import CELLS, Bands, cell_counts, shingle_set
from fleetindex.operators.components import connected_components

#: Documents of one signature compared in one task are at most about twice this many.
BLOCK = 1024
#: Shingles whose signatures are gathered in one bucket, about.
BUCKET = 1 << 19
#: Bits of a signature that are compared within its bucket; those above choose the bucket.
KEY_BITS = 40
#: Marks of the documents whose sets are wanted: this many bits go to every executor.
MARKS = 1 << 23


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a hash of the set, and counts by cell."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                sets = [shingle_set(t, words) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([s.tobytes() for s in map(_digest, sets)], pa.binary()),
                        pa.array([cell_counts(s).tobytes() for s in sets], pa.binary()),
                    ],
                    ["id", "size", "same", "cells"],
                )

    return docs.mapInArrow(rows, "id bigint, size bigint, same binary, cells binary")


def packed(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers, all first bytes, then all second ones, and so on.

    Small numbers leave long stretches of zeros, which Spark's compression takes away.
    """
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return out.view(np.int64).ravel()


def _meetings(docs: DataFrame, words: int, bands: Bands, buckets: int) -> DataFrame:
    """Documents that share a signature: ``key``, ``id`` and the least such id, ``leader``.

    Most signatures belong to one document only, and there are hundreds for each. So they
    travel in packets, one for each bucket and batch of documents, and not as rows.
    """

    def packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.sort_by("doc_id")
            signed = [bands.signatures(shingle_set(t.as_py(), words)) for t in b.column("text")]
            if not sum(map(len, signed)):
                continue
            keys = np.concatenate(signed)
            ids = np.repeat(b.column("doc_id").to_numpy(), [len(s) for s in signed])
            bucket = ((keys >> np.uint64(KEY_BITS)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, firsts = np.unique(bucket[order], return_index=True)
            parts = np.split(order, firsts[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(numbers),
                    pa.array([packed(keys[p], KEY_BITS // 8) for p in parts], pa.binary()),
                    pa.array([packed(np.diff(ids[p], prepend=0), 8) for p in parts], pa.binary()),
                ],
                ["bucket", "keys", "steps"],
            )

    sent = docs.mapInArrow(packets, "bucket bigint, keys binary, steps binary")
    return sent.groupBy("bucket").applyInArrow(shared_keys, "key bigint, id bigint, leader bigint")


def shared_keys(table: pa.Table) -> pa.Table:
    """The signatures of one bucket that several documents have."""
    keys = np.concatenate([unpacked(k, KEY_BITS // 8) for k in table.column("keys").to_pylist()])
    ids = np.concatenate([np.cumsum(unpacked(s, 8)) for s in table.column("steps").to_pylist()])
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(firsts, len(keys)))
    several = np.repeat(ids[firsts] < ids[firsts + counts - 1], counts)
    bucket = table.column("bucket")[0].as_py()
    leaders = np.repeat(ids[firsts], counts)
    return pa.table({"key": (keys + (bucket << KEY_BITS))[several], "id": ids[several], "leader": leaders[several]})


def _digest(shingles: np.ndarray) -> np.ndarray:
    """128 bits that only equal sets share."""
    return np.array([shingles.sum(), (shingles * (shingles | np.uint64(1))).sum()], dtype=np.uint64)


def _verified(pairs: DataFrame, docs: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar, by their exact intersection."""
    spark = docs.sparkSession
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)).cast("int")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place.alias("mark")).distinct().toArrow()
    marks = np.zeros(MARKS, dtype=bool)
    marks[wanted.column("mark").to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(marks))
    marked = docs.select(F.col("doc_id").alias("id"), "text").withColumn("mark", place)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).astype(bool)
        for b in batches:
            chosen = b.filter(pa.array(bits[b.column("mark").to_numpy()]))
            found = [shingle_set(t, words).tobytes() for t in chosen.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([chosen.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = []
            for x, y in zip(b.column("left"), b.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(bands.den * common >= bands.num * (len(x) + len(y) - common))
            yield b.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    table = marked.mapInArrow(sets, "id bigint, shingles binary").checkpoint()
    left = table.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = table.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(similar, "a bigint, b bigint")


def _cells(column: pa.Array) -> np.ndarray:
    """Counts by cell, one row per document."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, CELLS).astype(np.int16)


def possible_pairs(table: pa.Table, bands: Bands) -> pa.Table:
    """Pairs within one block or between two that lie in different groups and that
    neither sizes nor counts rule out. Equal sets are in one group already."""
    table = table.combine_chunks()
    a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
    ids, group, size, side = (table.column(c).to_numpy() for c in ("id", "component", "size", "side"))
    cells = _cells(table.column("cells"))
    out = []
    right = np.flatnonzero(side == b)
    for i in np.flatnonzero(side == a):
        other = right[(group[right] != group[i]) & ((ids[right] > ids[i]) | (a != b))]
        differ = np.abs(cells[other] - cells[i]).sum(axis=1, dtype=np.int64)
        other = other[differ <= bands.most_different(size[other] + size[i])]
        out.append(np.stack([np.minimum(ids[other], ids[i]), np.maximum(ids[other], ids[i])]))
    found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), dtype=np.int64)
    return pa.table({"a": found[0], "b": found[1]})


def similar_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of distinct shingles of
    ``words`` words is at least ``percent`` per cent; ``component_id`` is the least id
    reachable over links. Texts without words link with nothing. Ids are whole numbers and
    should be unique: rows of one id count as one document and keep a row each.
    """
    for_python(docs.sparkSession)
    source = texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    known = source.filter("doc_id is not null")
    bands = Bands(percent, 100, docs.count())
    described = _describe(source, words).checkpoint()
    firsts = described.filter("size > 0").groupBy("same").agg(F.min("id").alias("first"))
    twins = described.join(firsts, "same").select(F.col("first").alias("a"), F.col("id").alias("b")).filter("a < b")
    distinct = described.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    buckets = 1 + (described.agg(F.sum("size")).first()[0] or 0) // BUCKET
    meetings = _meetings(known, words, bands, buckets)
    shared = saved(meetings.join(distinct.select("id"), "id", "left_semi").select("key", "id", "leader"))
    stars = shared.select(F.col("leader").alias("a"), F.col("id").alias("b")).filter("a < b").distinct()
    tried = _plausible(stars, distinct, bands).checkpoint()
    links = twins.union(_verified(tried, known, words, bands)).checkpoint()
    groups = _groups(links)

    grouped = shared.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = with_ends(saved(grouped), "key", "component").filter("least < most").select("key", "n", "id", "component").checkpoint()
    if not apart.isEmpty():
        more = _across_groups(apart, distinct, bands).join(tried, ["a", "b"], "left_anti").checkpoint()
        groups = _groups(links.union(_verified(more, known, words, bands)).checkpoint())
    return described.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _groups(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every linked document."""
    edges = links.select(F.col("b").alias("id"), "a").union(links.select("a", "a"))
    return connected_components(edges, "id", "a")


def _plausible(pairs: DataFrame, described: DataFrame, bands: Bands) -> DataFrame:
    """The pairs that the counts by cell don't rule out."""
    a = described.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("cells").alias("cells_a"))
    b = described.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("cells").alias("cells_b"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_cells(batch.column(c)) for c in ("cells_a", "cells_b"))
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            near = np.abs(left - right).sum(axis=1, dtype=np.int64) <= bands.most_different(sizes)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "size_b", "cells_a", "cells_b")
    return joined.mapInArrow(keep, "a bigint, b bigint")


def _across_groups(apart: DataFrame, described: DataFrame, bands: Bands) -> DataFrame:
    """Plausible pairs of documents that share a signature but not a group.

    ``apart`` holds in ``n`` how many documents share the signature.
    """
    dealt = (
        apart.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "id", "component", "side", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
        .join(described.select("id", "size", "cells"), "id")
    )
    grouped = dealt.groupBy("key", "a", "b")
    return grouped.applyInArrow(lambda t: possible_pairs(t, bands), "a bigint, b bigint").distinct()
