"""Removing long byte strings that occurred earlier, exactly, across all documents.

Texts are cut into stretches of windows with a common anchor (see ``byte_windows``).
A stretch whose bytes all occurred before is a repeat as a whole. Where an anchor stands
in different surroundings, at the edges of a repeated passage, the first stretch of
each kind is compared window by window, in tasks of bounded size: anchors in very many
surroundings are dealt out by the hashes of their windows. Strings are told apart by
64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.llm.byte_windows import BYTE_CODES, LENGTH, mix, rolling, stretches
from fleetindex.llm.inputs import for_python, texts

#: Stretches whose windows are compared in one task, about.
TOGETHER = 20_000
_SPAN = "doc bigint, start bigint, end bigint"


def _cut(docs: DataFrame) -> DataFrame:
    """Every document's stretches. ``place`` holds the first window and their number.

    A stretch equal to an earlier one of the same batch is marked ``again`` at once. It
    needs no comparison, so it gets an anchor of its own: a passage found in a third of
    all documents sends one row per batch to its anchor's task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cut = [stretches(np.frombuffer(t.as_buffer(), dtype=np.uint8)) for t in b.column("text")]
            if not cut:
                continue
            start, count, anchor, content = np.concatenate(cut, axis=1).view(np.int64)
            doc = np.repeat(b.column("doc_id").to_numpy(), [c.shape[1] for c in cut])
            order = np.lexsort((start, doc))
            again = np.ones(len(doc), dtype=bool)
            again[order[np.unique(content[order], return_index=True)[1]]] = False
            own = mix(mix(doc.view(np.uint64)) + start.view(np.uint64)).view(np.int64)
            columns = (np.where(again, own, anchor), content, doc, start << 7 | count, again)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "content", "doc", "place", "again"])

    return docs.mapInArrow(rows, "anchor bigint, content bigint, doc bigint, place bigint, again boolean")


def _windows(cut: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and position of every window of these stretches."""
    if not cut:
        return np.zeros(0, dtype=np.int64), doc, start
    lengths = np.fromiter(map(len, cut), dtype=np.int64)
    counts = lengths - (LENGTH - 1)
    hashes = rolling(BYTE_CODES[np.frombuffer(b"".join(cut), dtype=np.uint8)], LENGTH)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = hashes[np.repeat(np.cumsum(lengths) - lengths, counts) + inner]
    return hashes.view(np.int64), np.repeat(doc, counts), np.repeat(start, counts) + inner


def _split_repeats(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which windows are the first with their hash, and the spans (document, start, end)
    that the others cover."""
    order = np.lexsort((at, doc))
    first = order[np.unique(hashes[order], return_index=True)[1]]
    again = np.ones(len(doc), dtype=bool)
    again[first] = False
    order = order[again[order]]
    doc, at = doc[order], at[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    last = np.append(new[1:], True)[: len(doc)]
    return first, [doc[new], at[new], at[last] + LENGTH]


def to_compare(edges: DataFrame, docs: DataFrame) -> DataFrame:
    """What the tasks that compare windows get: ``task``, ``doc``, ``start`` and one of
    ``bytes`` (a stretch), ``hash`` (a single window) and ``end`` (a span known to repeat).

    Stretches of one anchor go to one task. If there are more than ``TOGETHER``, each of
    their windows goes where its hash belongs, once per batch at most.
    """
    hot = edges.groupBy("anchor").agg((F.count(F.lit(1)) > TOGETHER).alias("hot")).filter("hot")
    tasks = max(1, edges.count() // TOGETHER)
    wanted = (
        edges.join(hot, "anchor", "left")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "place", F.coalesce("hot", F.lit(False)).cast("int").alias("hot"))).alias("wanted"))
    )
    joined = docs.join(wanted, F.col("doc_id") == F.col("doc")).select(
        "doc", "text", *[F.col(f"wanted.{c}").alias(c) for c in ("anchor", "place", "hot")]
    )
    names = ["task", "doc", "start", "bytes", "hash", "end"]

    def part(task, doc, start, **more) -> pa.RecordBatch:
        kinds = {"bytes": pa.binary(), "hash": pa.int64(), "end": pa.int64()}
        rest = [pa.array(more[k], t) if k in more else pa.nulls(len(doc), t) for k, t in kinds.items()]
        return pa.RecordBatch.from_arrays([pa.array(task % tasks), pa.array(doc), pa.array(start), *rest], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = b.column("place").value_lengths().to_numpy()
            anchor, places, hot = (b.column(c).flatten().to_numpy() for c in ("anchor", "place", "hot"))
            start, count = places >> 7, places & 127
            data = [memoryview(t.as_buffer()) for t in b.column("text")]
            of = np.repeat(np.arange(b.num_rows), counts)
            cut = [bytes(data[i][s : s + n + LENGTH - 1]) for i, s, n in zip(of, start, count)]
            doc = np.repeat(b.column("doc").to_numpy(), counts)
            few, many = np.flatnonzero(hot == 0), np.flatnonzero(hot)
            yield part(anchor[few], doc[few], start[few], bytes=[cut[i] for i in few])
            if len(many):
                hashes, of_doc, at = _windows([cut[i] for i in many], doc[many], start[many])
                first, (again, begin, end) = _split_repeats(hashes, of_doc, at)
                yield part(hashes[first] >> 20, of_doc[first], at[first], hash=hashes[first])
                yield part(again, again, begin, end=end)

    return joined.mapInArrow(rows, "task bigint, doc bigint, start bigint, bytes binary, hash bigint, end bigint")


def repeated_windows(table: pa.Table) -> pa.Table:
    """Spans covered by windows that another row of this task holds earlier."""
    stretch, single, known = (table.filter(table.column(c).is_valid()) for c in ("bytes", "hash", "end"))
    doc, start = (stretch.column(c).to_numpy() for c in ("doc", "start"))
    found = _windows(stretch.column("bytes").to_pylist(), doc, start)
    more = (single.column(c).to_numpy() for c in ("hash", "doc", "start"))
    spans = _split_repeats(*map(np.concatenate, zip(found, more)))[1]
    names = ["doc", "start", "end"]
    return pa.table({c: np.concatenate([x, known.column(c).to_numpy()]) for c, x in zip(names, spans)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc`` and ``spans`` (``start``, ``end`` in bytes, may overlap) of all repeats."""
    of_anchor = Window.partitionBy("anchor")
    before = F.lag("content").over(of_anchor.orderBy("content", "doc", "place"))
    found = (
        _cut(docs)
        .withColumns(
            {
                "again": F.col("again") | F.coalesce(before == F.col("content"), F.lit(False)),
                "varied": F.min("content").over(of_anchor) < F.max("content").over(of_anchor),
            }
        )
        .filter("again or varied")
        .select("anchor", "doc", "place", "again")
        .checkpoint()
    )
    start = F.shiftright("place", 7)
    whole = found.filter("again").select(
        "doc", start.alias("start"), (start + F.col("place").bitwiseAND(127) + (LENGTH - 1)).alias("end")
    )
    edges = found.filter("not again").select("anchor", "doc", "place")
    partly = to_compare(edges, docs).groupBy("task").applyInArrow(repeated_windows, _SPAN)
    return whole.union(partly).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (rows of start and end) as maximal runs in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], axis=1)


def drop_repeats(docs: DataFrame, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts earlier: in
    a document of smaller id, or further up in the same one. ``n_spans`` counts the
    maximal runs removed. ``kept`` has the remaining bytes, or with ``digest`` the column
    ``kept_sha256`` their digest. NULL texts count as empty. Ids are whole numbers and must
    be unique; rows without one stay whole.
    """
    for_python(docs.sparkSession)
    source = texts(docs, id_col, text_col).select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(source.filter("doc_id is not null"))
    joined = source.join(spans, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")
    )
    name, kind = ("kept_sha256", "string") if digest else ("kept", "binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts, ends in zip(*(b.column(c) for c in ("text", "starts", "ends"))):
                data, runs = memoryview(text.as_buffer()), np.zeros((0, 2), dtype=np.int64)
                if starts.is_valid:
                    runs = merged(np.stack([starts.values.to_numpy(), ends.values.to_numpy()], axis=1))
                edges = [0, *runs.ravel().tolist(), len(data)]
                kept = b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest() if digest else kept))
            columns = [pa.array(c) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", name])

    return joined.mapInArrow(rows, f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, {name} {kind}")
