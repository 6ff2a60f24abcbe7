"""The audit of document filters against reference SQL and a plain recount."""

import os
import random
import re
from itertools import permutations

import duckdb
import pytest

from fleetindex.llm import filter_audit
from fleetindex.llm.queries import document_filter_audit


def test_audit_equals_reference_sql(spark, sf001):
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.sql(f"create view {t} as select * from read_parquet('{os.path.join(sf001, t)}.parquet')")
    expected = con.sql(filter_audit.FILTER_AUDIT_SQL)
    got = document_filter_audit(spark, sf001)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect())) == sorted(expected.fetchall())


def plain_audit(rows, labels):
    fails, seen = [], {}
    for i, text, _ in rows:
        if i is not None:
            seen.setdefault(text or "", set()).add(i)
    for i, text, part in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j < i for j in seen[text]),
        }
        fails.append((part or "", {f for f, hit in failed.items() if hit}, *labels.get(i, (0, 0))))
    out = {}
    orders = ["".join(p) for p in permutations("ABCDE")]
    taken = {part: dict.fromkeys("ABCDE", 0) for part, *_ in fails}
    for part, failed, _, _ in fails:
        for order in orders:
            if failed:
                taken[part][next(f for f in order if f in failed)] += 1
    for part in taken:
        own = [f[1:] for f in fails if f[0] == part]
        for order in orders:
            for k, name in enumerate(order):
                gone = [f for f in own if name in f[0] and not f[0] & set(order[:k])]
                out[part, order, k + 1] = (
                    sum(not f[0] & set(order[: k + 1]) for f in own),
                    len(gone),
                    sum(name in f[0] for f in own) - len(gone),
                    sum(f[0] == {name} for f in own),
                    sum(f[1] == 1 for f in gone),
                    sum(f[2] == 1 for f in gone),
                    taken[part][name],
                )
    return out


def test_audit_equals_a_plain_recount_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("fleetindex.llm.hot_keys.HOT_SHARE", 0.2)
    rng = random.Random(3)
    long = " ".join(f"w{i}" for i in range(150))
    kinds = [None, "", "SHOUT " * 120, long, long + " $", "\x1c".join("ab") + " x", "é " * 99 + "é", "a\x0bb c " * 60]
    rows = [(i, rng.choice(kinds[:2] + kinds[3:4] * 5 + kinds), rng.choice(["en", None, "", "de"])) for i in range(80)]
    rows += [(5, long, "en"), (5, long, "en"), (None, long, "en"), (200, "word " * 300_000, "de")]
    labels = {i: (i % 2, i % 3 == 0 and 1 or None) for i in range(0, 80, 3)}
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id bigint, text string, lang string, part string, hash string")
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(docs, known).collect()}
    assert got == plain_audit(rows, labels)


@pytest.mark.parametrize("n", [0, 1])
def test_audit_of_hardly_any_documents(spark, n):
    docs = spark.createDataFrame([(1, None, None)][:n], "doc_id bigint, text string, lang string")
    got = filter_audit.audit(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).collect()
    assert len(got) == 600 * n
    assert all(r["part"] == "" and r["unique_fails"] == (r["filter_order"][r["step"] - 1] == "A") for r in got)
