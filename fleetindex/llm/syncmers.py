"""Document fingerprints from closed syncmers of words.

Of all runs of ``K`` words, those are anchors whose least inner pair (by hash) is the
first or the last one. Whether a run is chosen depends on its own words only, so a
passage gives the same anchors wherever it stands, and an edit changes only the anchors
that touch it. A fingerprint lists all anchors in order with the distance between them.
Two texts agree where neighbouring anchors stand at the same distance in both. Only SQL
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import let

#: Words of a run. It has ``K - 1`` inner pairs, a power of two, so that their minimum is
#: found by doubling. Anchors are at most ``K - 2`` words apart, four words on average.
K = 9


def anchors(text: Column) -> Column:
    """The text's anchors in order: ``array<struct<step: bigint, hash: bigint>>``.

    ``step`` is the distance in words from the anchor before, or from the start. ``hash``
    has 32 bits. The text is padded with ``K - 1`` marks on either side, so that one of a
    few words has anchors too. A text without words has none.
    """
    pad = F.array_repeat(F.lit(0).cast("bigint"), K - 1)
    hashed = F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    padded = let(hashed, lambda h: F.when(F.size(h) > 0, F.concat(pad, h, pad)).otherwise(h))
    return let(padded, lambda h: let(_inner_pairs(h), lambda pairs: let(_starts(h, pairs), lambda at: _steps(h, at))))


def _later(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _inner_pairs(h: Column) -> Column:
    return F.zip_with(h, _later(h, 1), lambda a, b: F.xxhash64(a, b))


def _starts(h: Column, pairs: Column) -> Column:
    """First words of the runs whose least pair is at an edge."""
    least, span = pairs, 1
    while span < K - 1:
        # The last runs are cut short here; they are left out below.
        least = let(least, lambda m: F.zip_with(m, _later(m, span), lambda a, b: F.least(a, b)))
        span *= 2
    chosen = F.zip_with(
        least, F.zip_with(pairs, _later(pairs, K - 2), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda m, ends: m.isin(ends["a"], ends["b"]),
    )
    runs = F.filter(F.sequence(F.lit(0), F.size(h)), lambda i: i <= F.size(h) - K)
    return let(chosen, lambda c: F.filter(runs, lambda i: F.get(c, i)))


def _steps(h: Column, at: Column) -> Column:
    before = F.concat(F.array(F.lit(0)), at)
    return F.zip_with(
        at, F.slice(before, 1, F.size(at)),
        lambda i, last: F.struct(
            (i - last).cast("bigint").alias("step"), F.xxhash64(F.slice(h, i + 1, K)).bitwiseAND(0xFFFFFFFF).alias("hash"),
        ),
    )


def links(found: Column) -> Column:
    """A hash of every two neighbouring anchors and the distance between them."""
    but_last = F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))
    return F.zip_with(but_last, _later(found, 1), lambda a, b: F.xxhash64(a["hash"], b["hash"], b["step"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of common links among those of two texts' anchors, 0 to 1; 1 if neither has any."""

    def of_links(x: Column, y: Column) -> Column:
        either = F.size(F.array_union(x, y))
        return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / either)

    return let(links(a), lambda x: let(links(b), lambda y: of_links(x, y)))


def written(found: Column) -> Column:
    """Anchors as a string: a digit for the distance and eight hexadecimal ones for the hash."""
    return F.array_join(F.transform(found, lambda x: F.concat(x["step"], F.lpad(F.lower(F.hex(x["hash"])), 8, "0"))), "")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``fingerprint``. Equal texts have equal ones; NULL and
    texts without words have the empty one; repeated ids keep a row each."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), written(anchors(text)).alias("fingerprint"))


def compare_edits(texts: DataFrame) -> DataFrame:
    """How much of each text's fingerprint survives an edit, next to a foreign text.

    ``texts`` holds ``doc_id``, ``text``, ``edited`` and ``following``, a foreign text.
    NULL texts count as empty. Each row is compared by itself.
    """
    text, edited, following = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited", "following"))
    found = F.struct(*[anchors(t).alias(c) for t, c in ((text, "own"), (edited, "other"), (following, "next"))])
    compared = let(
        found,
        lambda f: F.struct(
            written(f["own"]).alias("fingerprint"),
            written(f["other"]).alias("edited_fingerprint"),
            likeness(f["own"], f["other"]).alias("near_edited"),
            likeness(f["own"], f["next"]).alias("near_next"),
        ),
    )
    return texts.select(
        "doc_id", F.length(text).cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), F.inline(F.array(compared))
    )
