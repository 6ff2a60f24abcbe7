"""From raw documents to token ids, stage by stage.

Poor documents go, then passages of repeated lines, then all but one of each group of
near-duplicates. What is left is put in an order that mixes the sources and is encoded.
Each stage takes (spark, docs, data_dir) and returns a table; all but the last return the
columns of ``documents``. Run as ``run(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.functions.texts import stripped
from fleetindex.llm import byte_bpe, jaccard_join, line_dedup, quality_votes, source_mixing
from fleetindex.llm.inputs import read_table
from fleetindex.session import job_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose most similar labelled documents are of low quality."""
    voters = quality_votes.learn(docs, read_table(spark, data_dir, "labels"))
    return quality_votes.keep_good(docs, voters)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of lines that occurred earlier, and documents of nothing else."""
    rest = line_dedup.drop_repeated_lines(docs, count_col="_lines_removed")
    something_left = (F.col("_lines_removed") == 0) | (stripped("text") != "")
    columns = [F.length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in docs.columns]
    return rest.filter(something_left).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most five-word shingles."""
    groups = jaccard_join.similar_groups(docs, words=5, percent=80)
    others = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents so that any stretch holds the sources by their target weights."""
    return source_mixing.mix_sources(docs, position_col="_place").orderBy("_place").select(docs.columns)


def written_order(docs: DataFrame) -> Column:
    """A number that grows in the order in which the rows of ``docs`` were written.

    Reading packs files into tasks by size, so the rows themselves come in another order.
    Spark numbers the files it writes. A table that isn't in files has its rows in order.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    task, part = (
        F.coalesce(F.regexp_extract("_metadata.file_name", p, 1).try_cast("bigint"), F.lit(0))
        for p in (r"^part-(\d+)", r"-c(\d+)\.[^-]*$")
    )
    return F.shiftleft(task, 43) + F.shiftleft(part, 33) + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id, position, n_tokens, ids``.

    Sorted by ``position``, which keeps the order of the mix when the table is read again.
    """
    placed = docs.select("doc_id", "text", written_order(docs).alias("position")).orderBy("position")
    keyed = placed.select(F.struct("doc_id", "position").alias("key"), "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        encoded = byte_bpe.encode_texts(keyed, f.read(), id_col="key")
    return encoded.select("doc_id.doc_id", "doc_id.position", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", drop_poor_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is saved and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
