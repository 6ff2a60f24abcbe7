"""Every text operator and pipeline stage on empty tables, odd rows and clashing columns."""

import pytest

import corpus_pipeline
from fleetindex.llm import (
    jaccard_join,
    line_dedup,
    quality_votes,
    repeated_bytes,
    secret_scan,
    source_mixing,
    syncmers,
)

# The other columns are made up to clash with names that operators use themselves.
CLASHING = [
    "id", "doc", "line", "covered", "label", "score", "key", "position", "size", "hash", "start",
    "component_id", "n_lines_removed", "source_1", "slot", "period", "weight", "n_tokens", "ids", "window",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(
    f"{c} string" for c in CLASHING
)
PASSAGE = "\n".join(f"line {i} of a passage that is found in two texts" for i in range(6))
ROWS = [
    (1, PASSAGE), (2, PASSAGE), (3, f"before\n{PASSAGE}\nafter it"), (4, ""), (5, None), (None, None), (None, "no id at all"),
    (6, "one"), (6, "one"), (7, "   \n\n\t"), (8, "long words " * 200_000), (9, "é😀\x00\x1c"),
]


def odd_docs(spark, rows=ROWS):
    extra = [f"own {c}" for c in CLASHING]
    made = [(i, t, None, None if k % 2 else "web", None if t is None else len(t), *extra) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(made, SCHEMA)


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    rows = [(1, 1), (2, 1), (3, 1), (4, 0), (6, None), (None, 1), (99, 0)]
    spark.createDataFrame(rows, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("rows", [ROWS, [], ROWS[4:6]], ids=["odd", "empty", "null"])
def test_stages_keep_the_columns_of_odd_documents(spark, labels_dir, rows):
    docs = odd_docs(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, labels_dir)
        assert out.columns == docs.columns, name
        for r in out.collect():
            assert [r[c] for c in CLASHING] == [f"own {c}" for c in CLASHING], name
    encoded = corpus_pipeline.encode(spark, docs, labels_dir).collect()
    assert len(encoded) == len(rows)
    assert all(r["n_tokens"] == len(r["ids"]) for r in encoded)


@pytest.mark.parametrize(
    "operator",
    [
        jaccard_join.similar_groups,
        line_dedup.drop_repeated_lines,
        repeated_bytes.drop_repeats,
        secret_scan.secret_report,
        source_mixing.mix_sources,
        syncmers.fingerprints,
    ],
)
def test_operators_return_a_row_for_each_odd_document(spark, operator):
    ids = lambda rows: sorted(str(r["doc_id"]) for r in rows)
    assert ids(operator(odd_docs(spark)).collect()) == sorted(str(i) for i, _ in ROWS)


def test_quality_without_examples_is_undecided(spark):
    docs = odd_docs(spark)
    voters = quality_votes.learn(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r["score"] for r in quality_votes.score(docs, voters).collect()} == {0.5}
    assert quality_votes.keep_good(docs, voters).count() == len(ROWS)
