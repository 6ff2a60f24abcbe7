"""Secrets, line windows, mixing and fingerprints on small made-up rows."""

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetindex.llm import line_dedup, secret_scan, source_mixing

DOCS = "doc_id bigint, text string, source string, lang string"

# Credentials here are made up for the test.
TEXTS = [
    None,
    "",
    "Señor 😀 Password = 'abcDEF123456' then token=short: abcdefghijklmnop",
    "api-key: zzzzzzzzzzzzzzzz apikey:zzzzzzzzzzzzzz API_KEY=\"AKIAABCDEFGHIJKLMN\" AKIA AKIAB",
    "deadbeefdeadbeef0 0123456789abcde x0123456789abcdef0123456789abcdefg",
    "key Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MA4kT7xWq2 and aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1",
    "secret=" + "a1" * 3000 + " end " + "tokentoken=abcabcabcabc " * 50,
]


def expected_spans(text):
    text, found = text or "", []
    shapes = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    for rank, (kind, pattern, group, least) in enumerate(shapes):
        for m in re.finditer(pattern, text):
            if len(m.group(group)) >= least:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_known_secrets_equal_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(TEXTS)], DOCS)
    rows = {r["doc_id"]: r for r in secret_scan.secret_report(docs).collect()}
    for i, t in enumerate(TEXTS):
        want = expected_spans(t)
        assert rows[i]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest(), (i, want, rows[i]["spans"])
        assert rows[i]["n_hex"] == want.count("hex:")
        assert set(filter(None, want.split(","))) <= set(rows[i]["spans"].split(","))


def test_entropy_windows_equal_a_recount(spark):
    strings = ["Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MA4kT7xWq2", "a" * 15 + "Zm9vYmFyQmF6UXV4MTIz" + "b" * 15, "abab" * 9, "x" * 5]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = [tuple(r[0]) for r in df.select(secret_scan.random_stretch(F.col("s"), 3.7)).collect()]
    for s, (start, end) in zip(strings, got):
        hits = []
        for i in range(len(s) - 19):
            n = Counter(s[i : i + 20]).values()
            if -sum(c / 20 * math.log2(c / 20) for c in n) >= 3.7:
                hits.append(i)
        assert (start, end) == ((hits[0], hits[-1] + 20) if hits else (None, None))


def test_allow_list_and_random_strings(spark):
    docs = spark.createDataFrame([(1, TEXTS[5], "s", "x"), (2, "see Zm9vYmFyEXAMPLEV4MTIzNDU2Nzg5MA4kT7xWq2", "s", "x")], DOCS)
    rows = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(docs).collect()}
    assert rows[1] == "base64:4:42,hex:47:78"
    assert rows[2] == ""


def test_fillers_and_samples_hide_no_secret_beside_them(spark):
    # Keys here are made up for the test.
    key = "Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MA4kT7xWq2"
    texts = [f"{key}AAAAAAAAAAAA{key}", f"________{key}", f"example/{key}", f"________example_{key}", f"example-{'ab' * 20}"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["random"]] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [(0, 38), (50, 88)], 1: [(8, 46)], 2: [(8, 46)], 3: [(16, 54)], 4: []}


def plain_line_dedup(docs):
    seen, out = {}, {}
    for i, t in sorted((i, t) for i, t, *_ in docs if t is not None):
        lines, covered = t.split("\n"), set()
        for at in range(len(lines) - 2):
            three = tuple(x.rstrip(" ") for x in lines[at : at + 3])
            if any(three) and seen.setdefault(three, (i, at)) != (i, at):
                covered |= {at, at + 1, at + 2}
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in covered)
    return out


def test_line_dedup_equals_a_plain_scan(spark):
    rows = [
        (1, "a\nb\nc\nd\nown", "s", "x"), (2, "x\na\nb\nc\nd\ny", "s", "x"), (3, "a\nb", "s", "x"), (4, None, "s", "x"),
        (5, "", "s", "x"), (6, "\n\n\n\n\n", "s", "x"), (7, "\n\n\n\n\n", "s", "x"), (8, "a\nb\nc\nd\nown", "s", "x"),
        (9, "r\nr\nr\nr\nr\nr", "s", "x"), (10, "b\nc \nd\nq\nb\nc\nd", "s", "x"),
    ]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert out.columns == ["doc_id", "text", "source", "lang", "n_lines_removed"]
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert len(got) == len(rows) and got[4] is None
    assert {k: v for k, v in got.items() if k != 4} == plain_line_dedup(rows)
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_stays_within_a_block_of_the_target(spark):
    sizes, weights, block = {"a": 4000, "b": 2500, "c": 3000, None: 600}, {"a": 5.0, "b": 3.0, "c": 2.0, "": 1.0}, 4
    rows = [(k * 10000 + i, "t", s, "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS)
    out = source_mixing.mix_sources(
        docs, spark.createDataFrame(list(weights.items()), "source string, weight double"), block_rows=block
    )
    got = sorted((r["position"], r["source"] or "") for r in out.collect())
    assert len(got) == len(rows) == len({p for p, _ in got})
    count = Counter()
    for at in range(0, 4000, block):
        slot = [s for _, s in got[at : at + block]]
        assert len(set(slot)) == 1
        count[slot[0]] += 1
        slots = at // block + 1
        assert all(abs(11 * count[s] - slots * w) < 11 for s, w in weights.items())
    assert source_mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_keeps_to_exact_weights_however_long_it_gets(spark):
    weights = {"a": 66666.0, "b": 33333.0, "tiny": 1.0}
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "tiny").when(F.col("id") % 3 == 0, "b").otherwise("a").alias("source")
    )
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    out = source_mixing.mix_sources(docs, given, block_rows=1)
    count = Counter()
    for position, source in sorted((r["position"], r["source"]) for r in out.collect())[:29_000]:
        count[source] += 1
        assert all(abs(count[s] - (position + 1) * w / 100_000) < 1 for s, w in weights.items())


def test_tempered_weights_are_whole_and_repeat_their_pattern(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "few").otherwise("many").alias("source"))
    weights = {r["source"]: r["weight"] for r in source_mixing.tempered_weights(docs).collect()}
    assert weights == {"few": 8192, "many": 57344}
    count = Counter()
    for position, source in sorted((r["position"], r["source"]) for r in source_mixing.mix_sources(docs, block_rows=1).collect())[:6000]:
        count[source] += 1
        assert all(abs(count[s] - (position + 1) * w / 65536) < 1 for s, w in weights.items())
    assert source_mixing.whole_parts([0.5, 0.25, None, -1.0]) == [2, 1, 1, 1]
    assert sum(source_mixing.whole_parts([2**0.5, 1.0, 1e-9])) == 65537
