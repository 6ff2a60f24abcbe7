"""Removing long passages that occur more than once, through a graph of word sequences.

In a De Bruijn graph every window of ``WINDOW`` words is an edge from its first to its last
``WINDOW - 1`` words. A text is a path through it, and repeated texts share edges. Each
document is first cut into short paths: runs of windows whose least ``MARK`` inner words,
by hash, are the same ones. Equal windows have equal marks, so only paths with a common
mark can share edges.

Repeated paths that always follow each other do not branch. They are compacted into one by
joins that double the distance covered each time, so that a passage is found by its first
path, wherever that occurs. Where paths with a common mark differ, at the edges of passages,
their windows are cut out again at their source and compared one by one.

Windows and paths are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.byte_windows import least_within, rolling
from fleetindex.llm.hot_keys import join_spread
from fleetindex.llm.inputs import for_python, saved, texts
from fleetindex.llm.repeated_bytes import merged
from fleetindex.llm.shingles import AS_WRITTEN, mix, word_hashes

WINDOW = 35
MARK = 8
#: Windows worked on at once, so that very long texts stay within memory.
PIECE = 1 << 20
#: No path is followed further than two to this power.
DOUBLINGS = 48

#: What stands for the path before the first and after the last one of a text.
_NONE = 0


def paths(words: np.ndarray) -> np.ndarray:
    """The paths of a text, one per column: first window, number of windows, hash of the
    mark, hash of all words."""
    found = [np.zeros((4, 0), dtype=np.uint64)]
    half = np.uint64(32)
    for at in range(0, len(words) - WINDOW + 1, PIECE):
        part = words[at : at + PIECE + WINDOW - 1]
        marks = mix(rolling(part, MARK))
        # Upper half of the hash, then the position: the first of equal marks wins.
        least = least_within(marks >> half << half | np.arange(len(marks), dtype=np.uint64), WINDOW - MARK + 1)
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        count = np.diff(np.append(start, len(least)))
        mark = marks[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        # The first and the last window overlap, so both together fix all words.
        whole = mix(rolling(part, WINDOW))
        content = mix(mix(whole[start]) + whole[start + count - 1] * np.uint64(3) + count.astype(np.uint64))
        found.append(np.stack([(start + at).astype(np.uint64), count.astype(np.uint64), mark, content]))
    return np.concatenate(found, axis=1)


def _cut(docs: DataFrame) -> DataFrame:
    """Every document's paths: ``mark``, ``content``, the contents ``before`` and ``after``,
    ``doc``, and in ``place`` the first window and their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                start, count, mark, content = paths(word_hashes(text.as_py(), AS_WRITTEN)).view(np.int64)
                around = np.concatenate(([_NONE], content, [_NONE]))
                columns.append((mark, content, around[:-2], around[2:], np.full(len(mark), doc), start << 7 | count))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], _PATH)

    return docs.mapInArrow(rows, ", ".join(f"{c} bigint" for c in _PATH))


_PATH = ["mark", "content", "before", "after", "doc", "place"]


def compacted(repeated: DataFrame) -> DataFrame:
    """First paths of those that never branch: ``mark``, ``content``, ``n`` and ``windows``,
    the number of windows of all that follow.

    ``repeated`` has ``mark, content, n, count`` and the one path that always comes
    ``before`` or ``after``, or 0 where texts begin, end or branch.
    """
    links = repeated.filter(F.col("after") != _NONE).select(
        F.col("content").alias("up"), F.col("after").alias("content"), F.col("count").alias("distance")
    )
    linked = (
        repeated.withColumnRenamed("before", "up")
        .join(links, ["content", "up"], "left")
        .withColumn("up", F.when(F.col("distance").isNotNull(), F.col("up")))
        .select("mark", "content", "n", "count", "up", "distance")
        .checkpoint()
    )
    # A path knows one further up and how many windows lie between; firsts have none.
    nothing, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    done = linked.filter("up is null").select("content", F.col("content").alias("first"), zero.alias("distance"))
    open_ = linked.filter("up is not null").select("content", "up", "distance")
    for _ in range(DOUBLINGS):
        if open_.isEmpty():
            break
        known = done.select(F.col("content").alias("up"), "first", nothing.alias("next"), F.col("distance").alias("more"))
        known = known.union(open_.select("content", nothing, "up", "distance"))
        step = (
            open_.join(known, "up")
            .select("content", "first", F.col("next").alias("up"), (F.col("distance") + F.col("more")).alias("distance"))
            .checkpoint()
        )
        done = done.union(step.filter("first is not null").select("content", "first", "distance"))
        open_ = step.filter("first is null").select("content", "up", "distance")
    lengths = (
        done.join(repeated.select("content", "count"), "content")
        .groupBy(F.col("first").alias("content"))
        .agg(F.max(F.col("distance") + F.col("count")).alias("windows"))
    )
    return linked.filter("up is null").select("mark", "content", "n").join(lengths, "content")


def _windows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``hash``, ``doc`` and ``at`` of every window of the ``wanted`` paths (``doc``,
    ``place``, ``alone``), which are cut out of their texts again."""
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("place", "alone")).alias("wanted"))
    joined = docs.join(lists, F.col("doc_id") == F.col("doc")).select("doc", "text", "wanted")
    names = ["hash", "doc", "at", "alone"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, listed in zip(*(b.column(c) for c in ("doc", "text", "wanted"))):
                place, alone = (listed.values.field(c).to_numpy(zero_copy_only=False) for c in ("place", "alone"))
                start, count = place >> 7, place & 127
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + inner
                hashes = mix(rolling(word_hashes(text.as_py(), AS_WRITTEN), WINDOW))[at].view(np.int64)
                columns = (hashes, np.full(len(at), doc.as_py()), at, np.repeat(alone, count))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return joined.mapInArrow(rows, "hash bigint, doc bigint, at bigint, alone boolean")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` in words; spans may overlap."""
    cut = _cut(docs)
    marks = cut.groupBy("mark").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").checkpoint()
    met = saved(join_spread(cut, marks, "mark", "rows", F.col("doc")).select(_PATH))
    only = {c: F.when(F.min(c) == F.max(c), F.min(c)).otherwise(_NONE).alias(c) for c in ("before", "after")}
    known = (
        met.groupBy("mark", "content")
        .agg(F.count(F.lit(1)).alias("n"), *only.values(), F.min(F.struct("doc", "place")).alias("source"))
        .withColumn("count", F.col("source.place").bitwiseAND(127))
        .checkpoint()
    )

    first = compacted(known.filter("n > 1")).checkpoint()
    start = F.shiftright("place", 7)
    passages = join_spread(met.select("mark", "content", "doc", "place"), first, ["mark", "content"], "n", F.col("doc")).select(
        "doc", start.alias("start"), (start + F.col("windows") + (WINDOW - 1)).alias("end")
    )

    branching = known.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").checkpoint()
    differing = join_spread(known, branching, "mark", "kinds", F.col("content"))
    windows = saved(_windows(docs, differing.select("source.*", (F.col("n") == 1).alias("alone"))))
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
    edges = join_spread(windows.filter("alone"), twice, "hash", "n", F.col("doc")).select(
        "doc", F.col("at").alias("start"), (F.col("at") + WINDOW).alias("end")
    )
    return passages.union(edges)


def drop_passages(docs: DataFrame, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``.

    Every word goes that lies in ``WINDOW`` consecutive words which also start anywhere
    else, in another document or the same one, so that no copy is left. Words lie between
    ASCII white space and differ by case. ``kept`` joins the others by one space, or with
    ``digest`` the column ``kept_sha256`` holds their digest. NULL texts count as empty.
    Ids are whole numbers; rows without one stay whole. Equal rows are copies of each other;
    different texts must have different ids.
    """
    for_python(docs.sparkSession)
    source = texts(docs, id_col, text_col).select(F.col("doc_id").cast("bigint"), "text")
    spans = (
        repeated_spans(source.filter("doc_id is not null"))
        .groupBy("doc")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )
    joined = source.join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "starts", "ends")
    name = "kept_sha256" if digest else "kept"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts, ends in zip(*(b.column(c) for c in ("text", "starts", "ends"))):
                words = text.as_py().encode().split()  # bytes are split at ASCII white space only
                runs = np.zeros((0, 2), dtype=np.int64)
                if starts.is_valid:
                    runs = merged(np.stack([starts.values.to_numpy(), ends.values.to_numpy()], axis=1))
                edges = [0, *runs.ravel().tolist(), len(words)]
                kept = [w for s, e in zip(edges[::2], edges[1::2]) for w in words[s:e]]
                rest = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(rest).hexdigest() if digest else rest.decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), _RESULT)] if out else [pa.array([], t) for t in _RESULT]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", name])

    return joined.mapInArrow(rows, f"doc_id bigint, n_words bigint, n_removed bigint, {name} string")


_RESULT = (pa.int64(), pa.int64(), pa.string())
