"""Removing passages of repeated lines, found through windows of three lines.

Three lines in a row are hashed together, at every line. A window that occurs
more than once anywhere stays where it occurs first, in order of document id and line;
elsewhere its lines are covered. Covered lines of overlapping windows merge, and what
is covered goes. A single common line or pair is no repeat. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import let

WINDOW = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``line`` (from 0) and ``window`` (hash) of each window with a word in it."""
    lines = docs.select(
        F.col(id_col).alias("doc"),
        F.transform(F.split(text_col, "\n"), lambda x: F.xxhash64(F.rtrim(x))).alias("hashes"),
    ).filter(F.size("hashes") >= WINDOW)
    blank = F.xxhash64(F.lit(""))
    window = F.transform(
        F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)), lambda i: F.slice("hashes", i, WINDOW)
    )
    rows = lines.select("doc", F.posexplode(window).alias("line", "three"))
    return rows.filter(F.exists("three", lambda h: h != blank)).select(
        "doc", "line", F.xxhash64("three").alias("window")
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``covered``, the numbers of its lines that repeat earlier ones."""
    windows = line_windows(docs, id_col, text_col).filter(F.col("doc").isNotNull())
    place = F.struct("doc", "line")
    firsts = (
        windows.groupBy("window")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
        .filter("times > 1")
        .select("window", "first")
    )
    later = windows.join(firsts, "window").filter(place != F.col("first"))
    covered = later.select("doc", F.explode(F.sequence("line", F.col("line") + (WINDOW - 1))).alias("line"))
    return covered.groupBy("doc").agg(F.collect_set("line").alias("covered"))


def _without(lines: Column, covered: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_lines_removed"
) -> DataFrame:
    """``docs`` with the repeated lines taken out of the text, and their number in ``count_col``.

    Every row stays, if need be with an empty text; other columns are untouched, but for
    one named ``count_col``, which is replaced. NULL
    and empty texts and rows without an id stay as they are. Rows of one id are taken
    as one document listed twice: a passage repeated only between them stays in both.
    """
    repeats = repeated_lines(docs, id_col, text_col).select(
        F.col("doc").alias("_repeat_doc"), F.col("covered").alias("_repeat_lines")
    )
    joined = docs.join(repeats, F.col(id_col) == F.col("_repeat_doc"), "left")
    text = let(F.split(F.col(text_col), "\n"), lambda lines: _without(lines, F.col("_repeat_lines")))
    return joined.select(
        *[
            F.when(F.col("_repeat_lines").isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else c
            for c in docs.columns
            if c != count_col
        ],
        F.coalesce(F.size("_repeat_lines"), F.lit(0)).cast("bigint").alias(count_col),
    )
