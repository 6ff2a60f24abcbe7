"""Fingerprints and their likeness against plain loops over all runs of words."""

import hashlib
import random
import re
import struct

import pytest
import xxhash

from fleetindex.llm import syncmers
from fleetindex.llm.syncmers import K

SCHEMA = "doc_id bigint, text string, edited string, following string, own string, hash string"


def chained(*numbers):
    """The hash of several 64-bit numbers, each seeded by the one before."""
    seed = 42
    for n in numbers:
        seed = xxhash.xxh64(struct.pack("<q", n), seed=seed).intdigest()
    return struct.unpack("<q", struct.pack("<Q", seed))[0]


def plain_anchors(text):
    words = [struct.unpack("<q", struct.pack("<Q", xxhash.xxh64(w.encode(), seed=42).intdigest()))[0]
             for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    if not words:
        return []
    h = [0] * (K - 1) + words + [0] * (K - 1)
    found, last = [], 0
    for i in range(len(h) - K + 1):
        pairs = [chained(*h[j : j + 2]) for j in range(i, i + K - 1)]
        if min(pairs) in (pairs[0], pairs[-1]):
            found.append((i - last, chained(*h[i : i + K]) & 0xFFFFFFFF))
            last = i
    return found


def plain_likeness(a, b):
    x, y = ({(s[1], t[1], t[0]) for s, t in zip(found, found[1:])} for found in (a, b))
    return len(x & y) / len(x | y) if x | y else 1.0


def compared(spark, rows):
    df = spark.createDataFrame([(i, *r, "own", "own") for i, r in enumerate(rows)], SCHEMA)
    return sorted(map(tuple, syncmers.compare_edits(df).collect()))


def made_up_rows():
    rng = random.Random(3)
    some = lambda n: [rng.choice(["é", "b", "C"]) + str(rng.randrange(500)) for _ in range(n)]
    shared = some(60)
    texts = [None, "", " \n", "one", "two", "one two", "same " * 50] + [" ".join(some(n)) for n in (5, 9, 200)]
    texts += [" ".join(some(1500) + shared + some(1500)) for _ in range(2)]
    return [(t, (t or "")[: len(t or "") * 2 // 3] + "new", texts[i - 1]) for i, t in enumerate(texts)]


def test_every_column_equals_a_plain_version(spark):
    rows = made_up_rows()
    for got, (text, edited, following) in zip(compared(spark, rows), rows):
        own, other, foreign = map(plain_anchors, (text, edited, following))
        written = ["".join(f"{step}{h:08x}" for step, h in a) for a in (own, other)]
        assert got[1:5] == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest(), *written)
        assert got[5:] == pytest.approx((plain_likeness(own, other), plain_likeness(own, foreign)))
    # The last two texts share 60 of 3,000 words.
    assert 0 < got[6] < 0.05


def test_a_text_is_like_itself_and_an_edit_changes_little(spark):
    base = " ".join(f"w{i}" for i in range(600))
    ((_, _, _, own, same, near, foreign),) = compared(spark, [(base, base, base.replace("w300 ", "new "))])
    assert own == same and near == 1 and 0.9 < foreign < 1


def test_no_texts(spark):
    assert compared(spark, []) == []
    assert syncmers.fingerprints(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
