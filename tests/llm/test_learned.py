"""Embedding links against brute force; quality votes on held-out documents."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetindex.llm import pivot_index, quality_votes, queries


def brute_force(ids, rows, least):
    good = [i for i, r in enumerate(rows) if r and all(x is not None and np.isfinite(x) for x in r) and any(r)]
    width = max(len(rows[i]) for i in good)
    m = np.array([rows[i] + [0.0] * (width - len(rows[i])) for i in good], dtype=float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= least
    np.fill_diagonal(near, False)
    links, group = dict.fromkeys(ids, 0), {i: i for i in ids}
    for k, i in enumerate(good):
        links[ids[i]] = int(near[k].sum())
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(good):
            low = min([group[ids[i]], *(group[ids[good[j]]] for j in np.flatnonzero(near[k]))])
            changed |= low != group[ids[i]]
            group[ids[i]] = low
    return {i: (links[i], group[i]) for i in ids}


@pytest.mark.parametrize("block", [pivot_index.BLOCK, 16])
def test_links_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    rows = [(c + rng.normal(size=24) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    rows += [(centres[0] + rng.normal(size=24) * 0.1).tolist() for _ in range(120)]
    rows += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 3, [2.0] * 3]
    ids = list(range(100, 100 + len(rows)))
    df = spark.createDataFrame(list(zip(ids, rows, ["x"] * len(ids))), "vec_id bigint, embedding array<double>, id string")
    got = {r["vec_id"]: r for r in pivot_index.link_vectors(df).collect()}
    want = brute_force(ids, rows, 0.95)
    assert sorted(got) == ids
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert all(got[i]["n_links"] <= want[i][0] for i in ids)
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([got[i]["component_id"] == want[i][1] for i in ids]) > 0.97
    assert pivot_index.link_vectors(df.limit(0)).count() == 0


def test_links_within_large_groups_of_near_copies(spark):
    rng = np.random.default_rng(6)
    of = np.repeat([0, 1, 2], [3000, 1500, 500])
    noise = rng.normal(size=(len(of), 64)) * rng.uniform(0.1, 0.24, size=(len(of), 1))
    rows = np.concatenate([rng.normal(size=(3, 64))[of] + noise, rng.normal(size=(4000, 64))])
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in pivot_index.link_vectors(df).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert want.sum() > 5_000_000 and all(got[i] <= n for i, n in enumerate(want))
    for group in range(3):
        members = np.flatnonzero(of == group)
        assert sum(got[i] for i in members.tolist()) >= 0.97 * want[members].sum()


def test_embedding_links_of_the_table(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding").collect()
    want = brute_force([r[0] for r in rows], [r[1] for r in rows], 0.95)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.linked_embeddings(spark, sf001).collect()}
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)


def test_quality_votes_hold_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = queries.document_quality(spark, folder).cache()
    assert scores.count() == 10000 and scores.filter("score is null or score < 0 or score > 1").count() == 0
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    seen = scores.filter("held_out").join(labels, "doc_id")
    right = seen.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    clean = seen.filter("quality = 1").agg(F.avg("predicted")).first()[0]
    assert right > 0.95 and clean > 0.98


def test_votes_equal_a_plain_loop(spark):
    """Each text against each example, one by one."""
    rng = random.Random(8)
    some = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randrange(2, 40)))
    rows = [(i, some("abcdef" if i % 2 else "defghi")) for i in range(300)] + [(300, ""), (301, None), (302, "\U0001f600")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    voters = quality_votes.learn(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int"))
    got = {r["doc_id"]: r["score"] for r in quality_votes.score(docs, voters).collect()}
    share = sum(voters.labels) / len(voters.labels)
    for i, text in rows:
        place = np.sqrt(quality_votes.term_counts(text or "")) @ voters.basis
        length = np.linalg.norm(place)
        near = sorted(((float(place @ v) / length if length else 0.0, y) for v, y in zip(voters.vectors, voters.labels)), reverse=True)
        votes = [(max(c, 0) ** 4, y) for c, y in near[: quality_votes.NEIGHBOURS]]
        total = sum(w for w, _ in votes)
        assert got[i] == pytest.approx(sum(w * y for w, y in votes) / total if total else share, abs=1e-6)
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(200, 300)]) > 0.9
