"""The corpus pipeline keeps columns, and each stage's decisions take effect."""

import os

import corpus_pipeline
from fleetindex.llm.byte_bpe import PrefixBpe, read_ranks


def test_stages_and_round_trip(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = [docs.count()]
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, sf001).checkpoint()
        assert table.columns == docs.columns and table.schema.names == docs.schema.names
        kept.append(table.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > 0.6 * kept[0]
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.RANK_FILE), "rb") as f:
        bpe = PrefixBpe(read_ranks(f.read()))
    rows = corpus_pipeline.encode(spark, table, sf001).collect()
    assert {r["doc_id"]: bpe.decode(r["ids"]).decode() for r in rows} == texts


def test_encoding_keeps_the_order_of_several_files(spark, scratch_dir):
    rows = [(i * 7919 % 600, "word " * (1 + i)) for i in range(600)]
    mixed = spark.createDataFrame(spark.sparkContext.parallelize(rows, 12), "doc_id bigint, text string")
    mixed.write.parquet(f"{scratch_dir}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/mixed"), scratch_dir)
    assert [r["doc_id"] for r in encoded.select("doc_id").collect()] == [i for i, _ in rows]
    encoded.write.parquet(f"{scratch_dir}/encoded")
    again = spark.read.parquet(f"{scratch_dir}/encoded").orderBy("position").select("doc_id").collect()
    assert [r["doc_id"] for r in again] == [i for i, _ in rows]


def test_documents_of_repeated_lines_and_blank_ones_go(spark, scratch_dir):
    passage = "\n".join(f"line {i} of a passage" for i in range(5))
    texts = [passage, f"{passage}\n\n \t\n", f"own line\n{passage}", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, scratch_dir).collect()}
    assert left == {0: passage, 2: "own line", 3: " \n"}
