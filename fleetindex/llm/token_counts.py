"""Token counts of whole texts, as the ``tokenizers`` library gives them.

Only lengths leave the executors. A tokenizer that drops white space encodes
each word on its own, so a blank is a safe boundary: texts of any length are cut
there, the words not met before in this task are encoded in batches of bounded
bytes, and a text's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.llm.inputs import for_python, texts

#: Memory for the words that a Python worker remembers, in letters, of which every word
#: counts for ``WORD_COST`` more. Beyond that it starts anew; no word is miscounted.
REMEMBERED, WORD_COST = 60_000_000, 90
#: Bytes of words handed to the library at once.
ENCODE_BYTES = 1 << 20


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding.

    Raises ValueError if it doesn't encode words independently of blanks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(definition)
    tok.no_truncation()
    tok.no_padding()
    probe = ["Ab", "it's", "12", "."]
    apart = [i for w in probe for i in tok.encode(w, add_special_tokens=False).ids]
    if tok.encode("  ".join(probe), add_special_tokens=False).ids != apart:
        raise ValueError("this tokenizer's tokens span blanks; texts can't be cut there")
    return tok


class WordCounter:
    """Counts tokens word by word and remembers the counts of words met before."""

    def __init__(self, definition: str):
        self.tok = load_tokenizer(definition)
        self.known: dict[str, int] = {"": 0}
        self.size = 0

    def _learn(self, words: list[str]) -> None:
        batch, size = [], 0
        for w in words:
            batch.append(w)
            size += len(w)
            if size >= ENCODE_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        coded = self.tok.encode_batch_fast(batch, add_special_tokens=False)
        self.known.update(zip(batch, map(len, coded)))
        self.size += sum(map(len, batch)) + WORD_COST * len(batch)

    def count(self, batch: list[str]) -> list[int]:
        """Tokens of each text."""
        if self.size > REMEMBERED:
            self.known, self.size = {"": 0}, 0
        split = [t.replace("\n", " ").split(" ") for t in batch]
        self._learn(list(set().union(*split) - self.known.keys()))
        get = self.known.__getitem__
        return [sum(map(get, words)) for words in split]


@lru_cache(maxsize=1)
def word_counter(definition: str) -> WordCounter:
    """This process's counter, kept from task to task with what it has learnt."""
    return WordCounter(definition)


def count_tokens(
    docs: DataFrame,
    definition: str,
    limit: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``definition`` is the content of a tokenizer's JSON file; it travels to the
    executors once. NULL and empty texts have no tokens; repeated ids keep a row each.
    """
    spark = for_python(docs.sparkSession)
    shared = spark.sparkContext.broadcast(definition)
    kind = docs.schema[id_col].dataType.simpleString()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(shared.value)
        for b in batches:
            counts = counter.count(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    sized = texts(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    counted = sized.mapInArrow(lengths, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
