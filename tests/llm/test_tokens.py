"""Token counts and byte-level BPE against the public libraries."""

import hashlib
import os
import random

import tiktoken

from fleetindex.llm import byte_bpe, token_counts
from fleetindex.llm.byte_bpe import SPLIT_PATTERN, PrefixBpe, TextEncoder, read_ranks
from fleetindex.llm.token_counts import WordCounter, count_tokens

SIGNS = "abcthe \n\té😀日本語 ing'sdr12..,  \x1c\x85　ABC"


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def made_up_texts(n):
    rng = random.Random(1)
    return ["", "x" * 3000, *("".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(n))]


def test_encoding_equals_the_library_and_edits_are_exact():
    ranks = read_ranks(content("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, rng = PrefixBpe(ranks), random.Random(2)
    encoder = TextEncoder(bpe)
    for text in made_up_texts(3000):
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text) and bpe.decode(ids) == text.encode()
        piece = text.encode()[:200]
        start, end = sorted(rng.choices(range(len(piece) + 1), k=2))
        edited, last = bpe.edit(piece, bpe.last_tokens(piece), start, end, b"hex")
        assert last == bpe.last_tokens(edited)


def test_counts_equal_the_library(spark):
    definition = content("word_bpe_49k.json").decode()
    texts = [*made_up_texts(500), "a <|endoftext|> b<|startoftext|>c"]
    counter = WordCounter(definition)
    want = [len(counter.tok.encode(t, add_special_tokens=False)) for t in texts]
    assert counter.count(texts) == want
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(rows, definition).collect()}
    assert got == {-1: 0, **dict(enumerate(want))}


def test_forgotten_words_are_encoded_again(spark, monkeypatch):
    """Long strings without a blank fill the memory for words many times over."""
    texts = [*made_up_texts(60), *(f"{i}abc" * 700 + " a b" for i in range(40))]
    definition, ranks = content("word_bpe_49k.json").decode(), content("byte_bpe_multi_50k.tiktoken")
    counter, encoder = WordCounter(definition), TextEncoder(PrefixBpe(read_ranks(ranks)))
    want, ids = counter.count(texts), [encoder.encode(t) for t in texts]
    monkeypatch.setattr(token_counts, "REMEMBERED", 5000)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5000)
    counter, encoder = WordCounter(definition), TextEncoder(PrefixBpe(read_ranks(ranks)))
    assert [counter.count([t])[0] for t in texts] == want and [encoder.encode(t) for t in texts] == ids
    assert sum(map(len, counter.known)) < 10_000 and sum(map(len, encoder.known)) < 10_000


def test_digests_are_those_of_ids_and_text(spark):
    ranks = content("byte_bpe_multi_50k.tiktoken")
    texts = [None, *made_up_texts(20)]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    encoder = TextEncoder(PrefixBpe(read_ranks(ranks)))
    for r in byte_bpe.encoding_digests(rows, ranks).collect():
        ids, text = encoder.encode(texts[r["doc_id"]] or ""), texts[r["doc_id"]] or ""
        coded = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(coded).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_no_texts_have_no_counts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, n_bytes string")
    assert count_tokens(empty, content("word_bpe_49k.json").decode()).collect() == []
