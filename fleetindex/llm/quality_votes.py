"""Quality scores by the votes of the most similar labelled documents.

A text becomes the counts of its byte pairs, hashed into ``TERMS`` columns, and of
its stuttered words; a singular value decomposition of labelled examples turns these into ``TOPICS``
latent dimensions. The examples are a bounded sample and travel to every executor;
each document is compared with all of them, block by block, and the nearest vote
with the weight of their similarity. Whole texts are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import for_python, texts

TERMS = 2048
TOPICS = 64
#: Most labelled documents taken for each label.
EXAMPLES = 2500
NEIGHBOURS = 15
#: Bytes of a text counted at once.
PIECE = 1 << 22
#: Documents compared with the examples at once.
BLOCK = 512

#: The column of each pair of bytes.
_COLUMN = np.array([zlib.crc32(bytes(divmod(i, 256))) % TERMS for i in range(1 << 16)], dtype=np.int64)


def term_counts(text: str) -> np.ndarray:
    """How often the byte pairs of each column occur in a text; in the last column, how
    many bytes belong to words that repeat the word before them."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    total = np.zeros(TERMS)
    for at in range(0, len(data) - 1, PIECE):
        part = data[at : at + PIECE + 1].astype(np.uint16)
        total += np.bincount(_COLUMN[part[:-1] * np.uint16(256) + part[1:]], minlength=TERMS)
    words = text.split()
    stutter = sum(len(w) + 1 for w in compress(words, map(eq, words, islice(words, 1, None))))
    return np.append(total, stutter)


def _lengths_to_one(rows: np.ndarray) -> np.ndarray:
    """Scale each row to length one, in place; zero rows stay."""
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, norms, out=rows, where=norms > 0)


@dataclass
class Voters:
    """Labelled examples in the latent space, and the way there."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        """Learn the latent space from examples' term counts (rows) and labels 0 or 1."""
        rare = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
        roots = np.sqrt(counts)
        rows = _lengths_to_one(roots * rare.astype(roots.dtype))
        common = (rows.T @ rows).astype(float)
        del rows
        basis = rare[:, None] * np.linalg.eigh(common)[1][:, ::-1][:, :TOPICS]
        return cls(basis, _lengths_to_one(roots @ basis.astype(roots.dtype)).astype(float), labels.astype(float))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest examples; for texts like none of
        them, empty ones included, the share among all examples; 0.5 without examples."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        likeness = _lengths_to_one(np.sqrt(counts) @ self.basis) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(likeness, nearest, axis=1), 0, None) ** 4
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.divide(votes, total, out=np.full(len(total), self.labels.mean()), where=total > 0)


def held_out(id_col: str | Column) -> Column:
    """A fifth of all ids, never used for learning."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", examples: int = EXAMPLES) -> Voters:
    """Fit on at most ``examples`` documents of each label, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and the label; held-out ids and NULL labels are skipped.
    Without any labelled document the voters are undecided: every text scores 0.5.
    """
    usable = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(~held_out("doc_id"))
    drawn = [
        usable.filter(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for y in (0, 1)
    ]
    for_python(docs.sparkSession)
    # The chosen ids are few by construction, so every executor may hold them.
    chosen = texts(docs).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [term_counts(t).astype("<f4").tobytes() for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "counts"]
            )

    kind = chosen.schema["doc_id"].dataType.simpleString()
    table = chosen.mapInArrow(count, f"doc_id {kind}, label int, counts binary").toArrow().sort_by("doc_id")
    counts = np.empty((len(table), TERMS + 1), dtype=np.float32)
    for row, value in zip(counts, table.column("counts")):
        row[:] = np.frombuffer(value.as_buffer(), "<f4")
    labelled = table.column("label").to_numpy()
    del table
    return Voters.fit(counts, labelled)


def _block_scores(batch: pa.RecordBatch, voters: Voters) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch with a ``text`` column, and their scores."""
    for at in range(0, batch.num_rows, BLOCK):
        part = batch.slice(at, BLOCK)
        yield part, voters.scores(np.array([term_counts(t or "") for t in part.column("text").to_pylist()]))


def score(docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``score``, 0 to 1. NULL texts count as empty;
    repeated ids keep a row each."""
    spark = for_python(docs.sparkSession)
    shared = spark.sparkContext.broadcast(voters)
    kind = docs.schema[id_col].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, scores in _block_scores(b, shared.value):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return texts(docs, id_col, text_col).mapInArrow(vote, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, voters: Voters, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, which has a column ``text``, that score ``threshold`` or more."""
    spark = for_python(docs.sparkSession)
    shared = spark.sparkContext.broadcast(voters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, scores in _block_scores(b, shared.value):
                yield part.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
