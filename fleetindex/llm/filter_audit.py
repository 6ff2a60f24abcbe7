"""How document filters interact: what each removes after any of the others.

A filter's toll depends on those before it, as they often reject the same documents. Each
document's failures become one combination of bits. Counting the combinations once is
enough to state, for every order of the filters, what each step removes, what it would
have removed had earlier ones not, and its fair share over all orders (Shapley value).

A copy of an earlier document is found by a semi-join of the documents with themselves:
same hash, same text, smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.llm.hot_keys import join_spread, with_shares
from fleetindex.llm.inputs import let

COPY = "E"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


#: Failure conditions on a text: short, repetitive, loud, with symbols of markup or code.
CHECKS: Mapping[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 100,
    "B": lambda text: let(_words(text), lambda w: F.size(F.array_distinct(w)) * 100 < F.size(w) * 80),
    "C": lambda text: F.regexp_count(text, F.lit("[A-Z]")) * F.lit(100).cast("bigint") > F.length(text) * 10,
    "D": lambda text: text.rlike("[#$%&*|]"),
}


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``doc_id``, ``text``, ``hash``, ...) whose text a smaller id has too."""
    repeated = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").checkpoint()
    # Only texts with a repeated hash are compared; copies of one text are dealt over tasks.
    alike = join_spread(texts, repeated, "hash", "_rows", F.col("doc_id")).checkpoint()
    firsts = with_shares(alike.groupBy("hash", "text", "_shares").agg(F.min("doc_id").alias("_first")))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("hash", "_share", "text")]
    return (
        alike.alias("x")
        .join(firsts.alias("y"), [*same, F.col("x.doc_id") > F.col("y._first")], "left_semi")
        .select(texts.columns)
    )


def combinations(docs: DataFrame, part_col: str, checks: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """``doc_id``, ``part``, ``fails`` (a bit for each filter, in order) and ``n``, the rows
    that are equal in id, text and part."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(
        "doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash")
    )
    bits = [F.when(check(F.col("text")), 1 << i).otherwise(0) for i, check in enumerate(checks.values())]
    alone = texts.select("doc_id", "hash", "part", sum(bits, F.lit(0)).alias("fails"), F.lit(1).alias("n"))
    copies = later_copies(texts).select("doc_id", "hash", "part", F.lit(1 << len(checks)).alias("fails"), F.lit(0).alias("n"))
    return (
        alone.union(copies)
        .groupBy("doc_id", "hash", "part")
        .agg(F.bit_or("fails").alias("fails"), F.sum("n").alias("n"))
        .drop("hash")
    )


def steps(spark: SparkSession, filters: str) -> DataFrame:
    """For every combination of failures, order and step: whether such documents are left
    after it (``stay``), go in it (``go``), failed but went before (``late``) or fail nothing
    else (``only``), and in how many orders this filter removes them (``orders``)."""
    rows = []
    for fails in range(1 << len(filters)):
        for order in permutations(filters):
            before = 0
            for step, name in enumerate(order, 1):
                bit = 1 << filters.index(name)
                hit, gone = bool(fails & bit), bool(fails & before)
                orders = factorial(len(filters)) // fails.bit_count() if hit else 0
                rows.append(
                    (fails, "".join(order), step, int(not hit and not gone), int(hit and not gone), int(hit and gone), int(fails == bit), orders)
                )
                before |= bit
    return spark.createDataFrame(rows, "fails int, filter_order string, step int, stay int, go int, late int, only int, orders int")


def audit(
    docs: DataFrame,
    labels: DataFrame,
    part_col: str = "lang",
    checks: Mapping[str, Callable[[Column], Column]] = CHECKS,
) -> DataFrame:
    """One row per part of the documents, order of the filters and step.

    ``kept`` documents are left after the step and ``removed`` ones go in it, of which
    ``good_lost`` are labelled of good quality and ``toxic_lost`` toxic. ``redundant`` ones
    fail its filter but went earlier, ``unique_fails`` fail no other filter, and ``shapley``
    is what the filter removes, summed over all orders.

    ``docs`` has ``doc_id``, ``text`` and the part, ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. A NULL text is empty, a NULL part is "". Rows with a repeated id count
    singly and are no copies of each other; without an id they have no copies at all. A
    document is good or toxic if any of its labels says so. No documents give no rows.
    """
    filters = "".join(checks) + COPY
    known = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    counts = (
        combinations(docs, part_col, checks)
        .join(known, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.coalesce(F.col("good") * F.col("n"), F.lit(0))).alias("good"),
            F.sum(F.coalesce(F.col("toxic") * F.col("n"), F.lit(0))).alias("toxic"),
        )
    )
    sums = {
        "kept": F.col("stay") * F.col("n"),
        "removed": F.col("go") * F.col("n"),
        "redundant": F.col("late") * F.col("n"),
        "unique_fails": F.col("only") * F.col("n"),
        "good_lost": F.col("go") * F.col("good"),
        "toxic_lost": F.col("go") * F.col("toxic"),
        "shapley": F.col("orders") * F.col("n"),
    }
    # Combinations, orders and steps depend on the number of filters alone.
    return (
        counts.join(F.broadcast(steps(docs.sparkSession, filters)), "fails")
        .groupBy("part", "filter_order", "step")
        .agg(*[F.sum(v).alias(c) for c, v in sums.items()])
    )


#: ``audit`` over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
with words as (
    select doc_id, coalesce(lang, '') as part, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
failed as (
    select w.doc_id, part,
        len(words) < 100 as a,
        100 * len(list_distinct(words)) < 80 * len(words) as b,
        100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text) as c,
        regexp_matches(text, '[#$%&*|]') as d,
        doc_id > min(doc_id) over (partition by text) as e,
        coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic
    from words w left join labels using (doc_id)
),
letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as x),
orders as (
    select p.x || q.x || r.x || s.x || t.x as filter_order
    from letters p, letters q, letters r, letters s, letters t
    where len(list_distinct([p.x, q.x, r.x, s.x, t.x])) = 5
),
fails as (
    select *, concat(if(a, 'A', ''), if(b, 'B', ''), if(c, 'C', ''), if(d, 'D', ''), if(e, 'E', '')) as names from failed
),
placed as (
    select part, filter_order, step, names, good, toxic, filter_order[step] as name,
        contains(names, filter_order[step]) as hit,
        names <> '' and regexp_matches(names, '[' || filter_order[1:step - 1] || '.]') as gone
    from fails, orders, range(1, 6) as steps(step)
)
select part, filter_order, cast(step as integer) as step,
    count(*) filter (not hit and not gone) as kept,
    count(*) filter (hit and not gone) as removed,
    count(*) filter (hit and gone) as redundant,
    count(*) filter (names = name) as unique_fails,
    count(*) filter (hit and not gone and good) as good_lost,
    count(*) filter (hit and not gone and toxic) as toxic_lost,
    cast(coalesce(sum(120 // nullif(length(names), 0)) filter (hit), 0) as bigint) as shapley
from placed
group by all
"""
