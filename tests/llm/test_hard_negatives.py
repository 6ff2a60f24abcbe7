"""Hard negatives against brute force, and the tiled product against Python's integers."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetindex.llm import hard_negatives as hn


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 129, 67), (130, 35, 300), (40, 0, 50)])
@pytest.mark.parametrize("top", [300, 2**40])
def test_product_is_exact(shape, top):
    rng = random.Random(sum(shape))
    n, k, m = shape
    a, b = ([[rng.randrange(-top, top) for _ in range(w)] for _ in range(h)] for h, w in ((n, k), (k, m)))
    got = hn.product(np.array(a, dtype=np.int64).reshape(n, k), np.array(b, dtype=np.int64).reshape(k, m))
    expected = [[sum(x * y for x, y in zip(row, column)) for column in zip(*b)] if k else [0] * m for row in a]
    wrap = lambda x: (x + 2**63) % 2**64 - 2**63
    assert got.tolist() == [[wrap(x) for x in row] for row in expected]


def plain(rows, anchors, positives=5, negatives=10):
    """Every anchor against every row."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, v in rows:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2]][:positives]:
            hard = [s for s in scored if not s[2] and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out |= {(a, p, k, i, -ps, -s) for k, (s, i, _) in enumerate(hard[:negatives], 1)}
    return out


def mined(spark, rows, **kw):
    df = spark.createDataFrame([(*r, "own") for r in rows], "vec_id bigint, embedding array<float>, label int, id string")
    got = [tuple(r) for r in hn.mine(df, F.col("vec_id") % 10 == 0, **kw).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_mining_equals_brute_force(spark, monkeypatch):
    for name, value in {"ANCHORS": 8, "CANDIDATES": 64, "TILE": 24}.items():
        monkeypatch.setattr(hn, name, value)
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.7))) for x in centres[i % 4]], rng.randrange(3)) for i in range(400)]
    rows += [(i, rows[0][1], i % 3) for i in range(400, 520)]  # a large group of copies
    rows += [(520, None, 1), (521, [None] * 40, 1), (530, [math.nan] * 40, 1), (531, [math.inf] * 40, 1), (540, rows[0][1], None)]
    rows += [(550, [0.0] * 40, 1), (560, [], 2), (570, [1.0, 2.0], 9)]
    assert mined(spark, rows) == plain(rows, lambda i: i % 10 == 0)


def test_mining_the_table_equals_brute_force(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    got = {tuple(r) for r in hn.mine(df, F.col("vec_id") % 100 == 0).collect()}
    assert got == plain([tuple(r) for r in df.collect()], lambda i: i % 100 == 0)
    assert got


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = [(10, [1.0], 1), (10, [1.0], 1), (11, [1.0], 1), (12, [0.5], 2), (12, [0.5], 2)]
    assert mined(spark, rows) == {(10, 11, 1, 12, 65536, 32768)}
    assert mined(spark, []) == mined(spark, rows[:1]) == set()
