"""The similarity join against brute force over all pairs."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from fleetindex.llm import hot_keys, jaccard_join
from fleetindex.llm.shingles import Bands, shingle_set


def plain_set(text, words):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(words, len(found))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()


def plain_groups(rows, words, percent):
    sets = {i: plain_set(t, words) for i, t in rows}
    group, order = {i: i for i in sets}, sorted(sets)
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            x, y = sets[i], sets[j]
            if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)) or not x or group[i] == group[j]:
                continue
            common = len(x & y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                low, high = sorted((group[i], group[j]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def groups(spark, rows, words, percent):
    df = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id bigint, text string, key string")
    got = jaccard_join.similar_groups(df, words, percent).collect()
    assert len(got) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}


def made_up_rows():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(9))
    rows = [None, "", "  \n", "One", "one", "ONE two", "one two", "one two three", " ", "É one", "é one"]
    passage = " ".join(word() for _ in range(60))
    for n in (4, 6, 9, 14, 22, 40, 90, 250, 900):
        for _ in range(3):
            base = [word() for _ in range(n)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 9):
                new = list(base)
                for _ in range(edits):
                    new[rng.randrange(n)] = word()
                rows.append(" ".join(new) + (" " + passage if n > 30 and edits < 3 else ""))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 70)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_rows()
    assert groups(spark, rows, words, percent) == plain_groups(rows, words, percent)


def test_packed_signatures_take_little_room_and_meet_as_plain_ones(spark):
    rng, bands = random.Random(8), Bands(80, 100, 60)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = {i * 1000 - 9000: " ".join(base[rng.randrange(40) :] + [str(rng.random())]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = jaccard_join._meetings(docs, 5, bands, 7).collect()

    holders = {}
    for i, text in texts.items():
        for key in bands.signatures(shingle_set(text, 5)).tolist():
            holders.setdefault(key, []).append(i)
    assert sorted((r["id"], r["leader"]) for r in got) == sorted((i, min(h)) for h in holders.values() if len(h) > 1 for i in h)
    assert len({r["key"] for r in got}) == sum(len(h) > 1 for h in holders.values())

    ids = np.repeat(np.arange(10**12, 10**12 + 900, 3), 20)
    steps = jaccard_join.packed(np.diff(ids, prepend=0), 8)
    assert (np.cumsum(jaccard_join.unpacked(steps, 8)) == ids).all()
    assert len(zlib.compress(steps, 1)) < len(ids) / 4


@pytest.mark.parametrize("hot_share", [1e-4, 0.01, 1])
def test_ends_of_keys_equal_plain_ones(spark, monkeypatch, hot_share):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", hot_share)
    rng = random.Random(3)
    rows = [(0 if rng.random() < 0.3 else rng.randrange(1, 900), rng.randrange(10**6)) for _ in range(5000)]
    values = {}
    for k, v in rows:
        values.setdefault(k, []).append(v)
    got = hot_keys.with_ends(spark.createDataFrame(rows, "key bigint, id bigint"), "key", "id").select("key", "id", "least", "most", "n")
    assert sorted(map(tuple, got.collect())) == sorted((k, v, min(values[k]), max(values[k]), len(values[k])) for k, v in rows)


def test_frequent_signatures_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", 1e-4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    rows = made_up_rows()
    assert groups(spark, rows, 3, 90) == plain_groups(rows, 3, 90)


def test_groups_of_the_table_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert groups(spark, [tuple(r) for r in docs], 3, 90) == plain_groups([tuple(r) for r in docs], 3, 90)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("n_docs", [10**3, 10**7, 10**12])
@pytest.mark.parametrize("percent", [70, 80, 90])
def test_similar_sets_always_share_a_signature(n_docs, percent):
    rng, bands, ways = random.Random(percent), Bands(percent, 100, n_docs), set()
    for _ in range(1500):
        n = rng.choice([1, 2, 3, 5, 8, 12, 20, 50, 130])
        words = [str(rng.random()) for _ in range(2 * n)]
        x = shingle_set(" ".join(words[:n]), 1)
        gone = rng.randrange(n + 1)
        y = shingle_set(" ".join(words[gone : n + rng.randrange(n + 1)]), 1)
        common = len(set(x.tolist()) & set(y.tolist()))
        if common and 100 * common >= percent * (len(x) + len(y) - common):
            assert set(bands.signatures(x).tolist()) & set(bands.signatures(y).tolist())
    assert {a.deletions for a in bands.chosen.values()} <= {0, 1}


def test_pieces_of_a_long_text_join_up():
    text = " ".join(f"w{i % 977}x{i % 13}" for i in range(300_000))
    assert len(shingle_set(text, 3)) == len(plain_set(text, 3))
