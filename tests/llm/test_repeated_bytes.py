"""Removal of repeated byte strings against a plain scan of all windows."""

import os
import random
from collections import Counter

import pytest

from fleetindex.llm import byte_windows, repeated_bytes


def plain(rows):
    seen, out = set(), {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out[i] = (len(data), len(data) - len(kept), spans, kept)
    return out


def made_up_rows():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared, long = text(130), text(900)
    rows = [None, "", "x" * 99, "x" * 100, "x" * 101, "y" * 500, "ab" * 300, long, long, long[:400] + "!" + long[400:]]
    rows += [text(rng.randrange(80)) + shared[rng.randrange(20) :] + text(rng.randrange(80)) for _ in range(60)]
    rows += [text(50) + long[k : k + n] + text(50) for k, n in ((0, 99), (10, 100), (20, 101), (300, 350), (500, 400))]
    return list(enumerate(rows))


@pytest.mark.parametrize("piece,together", [(byte_windows.PIECE, repeated_bytes.TOGETHER), (150, 7)])
def test_removal_equals_a_plain_scan(spark, monkeypatch, piece, together):
    monkeypatch.setattr(byte_windows, "PIECE", piece)
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, doc int")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_bytes.drop_repeats(docs).collect()}
    assert {i: (*r[:3], bytes(r[3])) for i, r in got.items()} == plain(rows)
    assert repeated_bytes.drop_repeats(docs.limit(0)).count() == 0


def test_no_task_gets_all_of_a_common_anchor(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", 20)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(95)
    docs = spark.createDataFrame([(i, (text(90) + passage + text(90)).encode()) for i in range(400)], "doc_id bigint, text binary")
    edges = repeated_bytes._cut(docs).select("anchor", "doc", "place")
    rows = repeated_bytes.to_compare(edges, docs).collect()
    covered = lambda r: len(r["bytes"]) if r["bytes"] else r["end"] - r["start"] if r["end"] else 100
    windows = [(r["doc"], r["start"] + k) for r in rows for k in range(covered(r) - 99)]
    assert len(windows) == len(set(windows)) == 400 * 176
    most = edges.groupBy("anchor").count().agg({"count": "max"}).first()[0]
    assert most > 100 and max(Counter(r["task"] for r in rows).values()) < len(windows) / 10


def test_removal_on_the_table(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_bytes.drop_repeats(docs).collect()}
    assert {i: (*r[:3], bytes(r[3])) for i, r in got.items()} == plain([tuple(r) for r in docs.collect()])
