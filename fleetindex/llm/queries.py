"""The text operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.llm import (
    byte_bpe,
    filter_audit,
    jaccard_join,
    line_dedup,
    pivot_index,
    quality_votes,
    repeated_bytes,
    secret_scan,
    source_mixing,
    token_counts,
    word_paths,
)
from fleetindex.llm.inputs import for_python, read_table


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """Content of a tokenizer's file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit``."""
    definition = _tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), definition, limit)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return byte_bpe.encoding_digests(read_table(spark, data_dir, "documents"), ranks)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials or strings that look like them."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents less the passages of three or more lines that occurred earlier."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's position in a mix that gives small sources more than their share."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Each document's quality score and whether it passes; learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    voters = quality_votes.learn(docs, read_table(spark, data_dir, "labels"))
    return quality_votes.score(docs, voters).select(
        "doc_id",
        quality_votes.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings: links per vector and the group it belongs to."""
    return pivot_index.link_vectors(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred earlier."""
    return repeated_bytes.drop_repeats(read_table(spark, data_dir, "documents"), digest=True)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from the documents of each language, in any order."""
    for_python(spark)
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere too."""
    return word_paths.drop_passages(read_table(spark, data_dir, "documents"), digest=True)
