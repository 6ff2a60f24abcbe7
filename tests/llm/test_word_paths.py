"""Removal of repeated passages against a plain scan of all windows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from fleetindex.llm import hot_keys, word_paths
from fleetindex.llm.word_paths import WINDOW


def plain(rows):
    words = [(i, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in rows]
    windows = lambda w: [tuple(w[k : k + WINDOW]) for k in range(len(w) - WINDOW + 1)]
    seen = Counter(x for _, w in words for x in windows(w))
    out = []
    for i, w in words:
        gone = {k + j for k, x in enumerate(windows(w)) if seen[x] > 1 for j in range(WINDOW)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), kept))
    return sorted(out)


def removed(spark, rows, digest=False):
    df = spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id bigint, text string, doc string, mark string")
    return sorted(map(tuple, word_paths.drop_passages(df, digest).collect()))


def made_up_rows():
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "B", "b", "é", "🚀"]) + str(rng.randrange(40))
    some = lambda n: [word() for _ in range(n)]
    long, short, exact, loop = some(900), some(WINDOW - 1), some(WINDOW), some(3) * 40
    texts = [None, "", " \n", "one", " ".join(long), "\t".join(long)]
    for _ in range(30):
        cut = rng.randrange(800)
        middle = rng.choice([long[cut : cut + rng.randrange(30, 90)], short, exact, loop[: rng.randrange(30, 120)], some(50)])
        texts.append(" ".join(some(rng.randrange(60)) + middle + some(rng.randrange(60))))
    texts += [" ".join(long[:500] + ["new"] + long[500:]), "same " * 34, "same " * 35, "same " * 80, " ".join(exact), " ".join(exact).upper()]
    return list(enumerate(texts))


@pytest.mark.parametrize("hot,piece", [(1 / 1000, 1 << 20), (0.001, 50), (0.0, 7)])
def test_removal_equals_a_plain_scan(spark, monkeypatch, hot, piece):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", hot)
    monkeypatch.setattr(word_paths, "PIECE", piece)
    rows = made_up_rows()
    assert removed(spark, rows) == plain(rows)


def test_removal_from_the_table_equals_a_plain_scan(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    rows = [tuple(r) for r in docs]
    expected = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain(rows)]
    assert removed(spark, rows, digest=True) == expected
    assert sum(r[2] for r in expected)


def test_a_very_long_repeated_text_is_followed_to_its_end(spark):
    text = " ".join(f"w{i * i % 100_003}" for i in range(60_000))
    assert [r[1:3] for r in removed(spark, [(1, text), (2, text), (3, "x " + text[:2000])])][:2] == [(60_000, 60_000)] * 2


def test_no_documents_and_equal_rows(spark):
    text = " ".join(map(str, range(40)))
    assert removed(spark, []) == []
    assert removed(spark, [(1, text), (1, text)]) == [(1, 40, 40, "")] * 2
    missing = spark.createDataFrame([(None, text), (1, "a")], "doc_id bigint, text string")
    assert {r["n_removed"] for r in word_paths.drop_passages(missing).collect()} == {0}
