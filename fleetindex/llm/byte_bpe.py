"""Byte-level BPE by dynamic programming over prefixes.

BPE gives every byte string one encoding, and the encoding of a prefix ends in
one token that depends on that prefix alone. Storing this last token for each
prefix is enough to read off the encoding backwards, to append bytes exactly, and
to encode anew only near an edit. A token ``b`` may follow ``a`` if no merge
across their border would have come before the merges that made them; the last
token of a prefix is the one that fits the last token of what precedes it.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetindex.llm.inputs import for_python, texts

#: How texts fall into pieces that are encoded separately: contractions, then runs
#: of letters, digits or other signs with a blank before them, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Memory for the words that a Python worker remembers, in letters, of which every word
#: counts for ``WORD_COST`` more. Beyond that it starts anew.
REMEMBERED, WORD_COST = 40_000_000, 90


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file's content: base64 and rank per line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PrefixBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        white = pattern.replace(r"\s", r"\p{White_Space}").replace(r"(?!\S)", r"(?!\P{White_Space})")
        self.pieces = regex.compile(white).findall
        self.fits: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for single bytes."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                least = min(merged)
                if least >= token:
                    break
                at = merged.index(least)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 2
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if whole else None
        return self.halves[token]

    def _made(self, token: int) -> bool:
        """Whether merges can make the token; some tables hold others too."""
        return len(self.tokens[token]) == 1 or self._halves(token) is not None

    def _follows(self, a: int, b: int) -> bool:
        """Whether ``b`` can stand right after ``a`` in an encoding.

        Takes the two apart, latest merge first. A merge across the border that
        ranks before the merge last undone would have been made instead of it;
        at equal rank the left one of two merges comes first.
        """
        undone: tuple[float, int] = (math.inf, 0)
        left, right = a, b
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and (across, 1) < undone and self._halves(across) == (left, right):
                return False
            split_left, split_right = self._halves(left), self._halves(right)
            if split_left is None and split_right is None:
                return True
            if split_right is None or (split_left is not None and left > right):
                undone, left = (left, 0), split_left[1]
            else:
                undone, right = (right, 2), split_right[0]

    def extend(self, piece: bytes, last: list[int], until: int) -> None:
        """Add to ``last``, the last tokens of some prefixes, those up to ``until`` bytes."""
        get, fits, longest = self.ranks.get, self.fits, self.longest
        for end in range(len(last) + 1, until + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = get(piece[start:end])
                if token is None:
                    continue
                pair = (last[start - 1] if start else -1, token)
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._made(token) and (not start or self._follows(*pair))
                if fit:
                    last.append(token)
                    break
            else:
                raise ValueError("the ranks lack a single byte")

    def last_tokens(self, piece: bytes) -> list[int]:
        """For each prefix of ``piece``, its encoding's last token."""
        last: list[int] = []
        self.extend(piece, last, len(piece))
        return last

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]`` by ``new``; returns the piece and its last tokens.

        Everything before the edit stays. After it, prefixes are encoded anew until
        as many in a row as the longest token has bytes end as they did before: from
        there on the old values hold.
        """
        edited = piece[:start] + new + piece[end:]
        out, moved, same = last[:start], len(edited) - len(piece), 0
        for at in range(start, len(edited)):
            self.extend(edited, out, at + 1)
            same = same + 1 if at >= start + len(new) and out[at] == last[at - moved] else 0
            if same >= self.longest:
                return edited, out + last[at + 1 - moved :]
        return edited, out

    def read_off(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, at = [], len(last)
        while at:
            ids.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece. A piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.read_off(self.last_tokens(piece))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, piece by piece."""
        return [i for piece in self.pieces(text) for i in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


#: Between two signs that aren't white space, a single blank always starts a piece.
_BORDER = re.compile(r"(?<=\S)(?= \S)")


class TextEncoder:
    """Encodes whole texts and remembers the words met before."""

    def __init__(self, bpe: PrefixBpe):
        self.bpe = bpe
        self.known: dict[str, list[int]] = {}
        self.pieces: dict[str, list[int]] = {}
        self.size = 0

    def _encode_word(self, word: str) -> list[int]:
        """Words that differ in their punctuation only have pieces in common."""
        ids: list[int] = []
        for piece in self.bpe.pieces(word):
            coded = self.pieces.get(piece)
            if coded is None:
                coded = self.pieces[piece] = self.bpe.encode_piece(piece.encode())
            ids += coded
        return ids

    def encode(self, text: str) -> list[int]:
        known, ids = self.known, []
        for word in _BORDER.split(text):
            coded = known.get(word)
            if coded is None:
                self.size += len(word) + WORD_COST
                if self.size > REMEMBERED:
                    self.size = 0
                    for learnt in (known, self.pieces, self.bpe.fits):
                        learnt.clear()
                coded = known[word] = self._encode_word(word)
            ids += coded
        return ids


@lru_cache(maxsize=1)
def text_encoder(rank_file: bytes, pattern: str) -> TextEncoder:
    """This process's encoder, kept from task to task with what it has learnt."""
    return TextEncoder(PrefixBpe(read_ranks(rank_file), pattern))


def encode_texts(
    docs: DataFrame,
    rank_file: bytes,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (token ids) and ``decoded`` (their bytes).

    ``rank_file`` is the content of a rank file. No special tokens are added or
    recognised. NULL and empty texts have no ids.
    """
    return _map_texts(docs, rank_file, pattern, id_col, text_col, "ids array<int>, decoded binary", _plain)


def encoding_digests(
    docs: DataFrame,
    rank_file: bytes,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    The first digest is over the ids as little-endian unsigned 32-bit integers, the
    second over the bytes decoded from them. Both are taken where the text is
    encoded, so the ids themselves needn't travel.
    """
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _map_texts(docs, rank_file, pattern, id_col, text_col, columns, _digests)


def _plain(ids: list[list[int]], decoded: list[bytes]) -> list[pa.Array]:
    return [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]


def _digests(ids: list[list[int]], decoded: list[bytes]) -> list[pa.Array]:
    import numpy as np

    return [
        pa.array(map(len, ids), pa.int64()),
        pa.array([hashlib.sha256(np.array(x, "<u4").tobytes()).hexdigest() for x in ids], pa.string()),
        pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
    ]


def _map_texts(docs, rank_file, pattern, id_col, text_col, columns, finish) -> DataFrame:
    spark = for_python(docs.sparkSession)
    shared = spark.sparkContext.broadcast(rank_file)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value, pattern)
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
                decoded = [encoder.bpe.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *finish(ids, decoded)], names)

    return texts(docs, id_col, text_col).mapInArrow(encode, f"doc_id {kind}, {columns}")
