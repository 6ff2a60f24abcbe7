"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to password-like names, access keys and long
hexadecimal runs. For the rest, a window slides over each long unbroken string;
the counts of its characters are kept up by one arrival and one departure per step,
and so is the Shannon entropy. Strings on the allow list are never reported; fillers
and sample words are cut out of a string and the rest of it is searched.
Positions count code points from 0, ends exclusive. Only SQL functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import texts

#: Kind, pattern, the group whose length counts, and the least length. Matches of
#: ``access`` and ``hex`` that are too short consume nothing a longer one could use,
#: so their least length stands in the pattern.
KNOWN_SHAPES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)


@dataclass(frozen=True)
class RandomString:
    """A character class whose strings are searched for windows of high entropy."""

    kind: str
    pattern: str
    bits: float


#: Bits per character that a window must reach. Twenty random hexadecimal digits have
#: about 3.3, twenty random letters and digits about 4.1, long words about 3.4.
CLASSES = (
    RandomString("upper_hex", r"[0-9A-F]{20,}", 3.0),
    RandomString("base64", r"[A-Za-z0-9+/_=-]{20,}", 3.8),
)
#: Strings that are no secrets as a whole: letters only, UUIDs.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)
#: What is cut out of strings: runs of one character, and samples, which are the letters
#: and digits around a sample word up to the next sign, with the signs beside them.
FILLERS = (
    r"(.)\1{7,}"
    r"|(?:(?<![/_=+-])[/_=+-]++)?+(?<![A-Za-z0-9])"
    r"(?=[A-Za-z0-9]*?(?i:example|placeholder|changeme))[A-Za-z0-9]+[/_=+-]*"
)
WINDOW = 20

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, pattern: str, measured: int) -> Column:
    """Each match in order: the text before it since the last one, the match, and
    the length of the group ``measured``."""
    return F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(measured)), F.length).alias("size"),
    )


def _located(matches: Column, span, keep) -> Column:
    """Spans of the matches to keep, by adding up the lengths of gaps and matches."""

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        found = F.when(keep(m), F.array(span(start, m))).otherwise(F.array().cast(_SPAN))
        return F.struct(
            (start + F.coalesce(F.length(m["match"]), F.lit(0))).alias("at"),
            F.concat(state["spans"], found).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(matches, begin, step, lambda s: s["spans"])


def _span(start: Column, rank: int, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))


def known_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of one known shape that are long enough."""
    spans = _located(
        _matches(text, pattern, group),
        lambda start, m: _span(start, rank, kind, start + F.length(m["match"])),
        lambda m: F.coalesce(m["size"] >= least, F.lit(False)),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def random_stretch(string: Column, bits: float, window: int = WINDOW) -> Column:
    """Where the first window of at least ``bits`` bits per character starts in an
    ASCII string and where the last one ends; NULL fields if there is none."""
    codes = F.transform(F.split(string, ""), F.ascii)
    steps = F.arrays_zip(codes.alias("comes"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("leaves"))
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    table = F.array(*map(F.lit, weight))
    # Entropy is log2(window) less the mean of n * log2(n), so the sum must stay below:
    most = window * (math.log2(window) - bits) + 1e-9

    def step(s: Column, now: Column) -> Column:
        code, leaves = now["comes"], now["leaves"]
        came = F.get(s["counts"], code)
        left = F.get(s["counts"], leaves)
        total = F.when(code == leaves, s["total"]).otherwise(
            s["total"] + F.get(table, came + 1) - F.get(table, came)
            + F.coalesce(F.get(table, left - 1) - F.get(table, left), F.lit(0.0))
        )
        counts = F.transform(
            s["counts"], lambda n, i: n + (i == code).cast("int") - (i == leaves).cast("int")
        )
        end = s["at"] + 1
        random = (end >= window) & (total <= most)
        return F.struct(
            end.alias("at"),
            counts.alias("counts"),
            total.alias("total"),
            F.coalesce(s["start"], F.when(random, end - window)).alias("start"),
            F.when(random, end).otherwise(s["end"]).alias("end"),
        )

    begin = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("start"),
        F.lit(None).cast("int").alias("end"),
    )
    return F.aggregate(F.slice(steps, 1, F.length(string)), begin, step, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _between(string: Column, fillers: str) -> Column:
    """What is left of a string between its fillers, in the form of ``_matches``."""
    cut = F.transform(F.regexp_extract_all(string, F.lit(fillers), F.lit(0)), F.length)
    return F.arrays_zip(F.concat(F.array(F.lit(0)), cut).alias("gap"), F.split(string, fillers, -1).alias("match"))


def random_spans(text: Column, rank: int, of: RandomString, allowed: tuple[str, ...], fillers: str) -> Column:
    """Stretches of high entropy in the strings of one character class."""

    def strings(matches: Column, before: Column) -> Column:
        return _located(
            matches,
            lambda start, m: _span(before + start, rank, m["match"], before + start + F.length(m["match"])),
            lambda m: F.coalesce((F.length(m["match"]) >= WINDOW) & ~_any_match(m["match"], allowed), F.lit(False)),
        )

    whole = strings(_matches(text, of.pattern, 0), F.lit(0))
    found = F.transform(
        F.flatten(F.transform(whole, lambda s: strings(_between(s["kind"], fillers), s["start"]))),
        lambda s: F.struct(s["start"].alias("from"), random_stretch(s["kind"], of.bits).alias("in")),
    )
    spans = F.transform(
        F.filter(found, lambda s: s["in"]["start"].isNotNull()),
        lambda s: _span(s["from"] + s["in"]["start"], rank, of.kind, s["from"] + s["in"]["end"]),
    )
    return F.when(text.rlike(of.pattern), spans).otherwise(F.array().cast(_SPAN))


def _any_match(string: Column, patterns: tuple[str, ...]) -> Column:
    hit = F.lit(False)
    for p in patterns:
        hit = hit | string.rlike(p)
    return hit


def find_secrets(
    docs: DataFrame,
    classes: tuple[RandomString, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
    fillers: str = FILLERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``known`` and ``random``, arrays of spans.

    A span has ``start``, ``rank`` (order of its kind), ``kind`` and ``end``; each
    array is sorted by start, then rank. ``allowed`` and ``fillers`` hold for random strings only.
    NULL and empty texts have none; repeated ids keep a row each.
    """
    text = F.col("text")
    known = [known_spans(text, i, *shape) for i, shape in enumerate(KNOWN_SHAPES)]
    more = [random_spans(text, len(known) + i, c, allowed, fillers) for i, c in enumerate(classes)]
    return texts(docs, id_col, text_col).select(
        "doc_id",
        F.array_sort(F.concat(*known)).alias("known"),
        F.array_sort(F.concat(F.array().cast(_SPAN), *more)).alias("random"),
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts by known kind, a digest of their spans, and all spans."""
    found = find_secrets(docs, id_col=id_col, text_col=text_col)
    return found.select(
        "doc_id",
        *[
            F.size(_of_kind("known", kind)).cast("bigint").alias(f"n_{kind}")
            for kind, *_ in KNOWN_SHAPES
        ],
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
