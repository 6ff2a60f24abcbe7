"""Sets of word shingles as 64-bit hashes, and their signatures for a similarity join."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE = 1 << 20
#: Cells of the counts that rule out pairs without looking at their sets.
CELLS = 256

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: A number for each byte; in ``ANY_CASE`` those of A to Z are those of a to z.
AS_WRITTEN = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
ANY_CASE = np.concatenate([AS_WRITTEN[:65], AS_WRITTEN[97:123], AS_WRITTEN[91:]])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, letters: np.ndarray = ANY_CASE) -> np.ndarray:
    """A hash of each word; words lie between ASCII white space."""
    data, found, at = text.encode(), [], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        found.append(_piece_hashes(np.frombuffer(data[at:end], dtype=np.uint8), letters))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _piece_hashes(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    space = np.concatenate(([True], _SPACE[data], [True]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), _STEP | np.uint64(1)))
    codes = letters[data[~_SPACE[data]]]
    firsts = np.cumsum(lengths) - lengths
    codes *= powers[np.arange(len(codes)) - np.repeat(firsts, lengths)]
    return mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct shingles of ``words`` words; all words as one if they are fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    total = np.zeros(len(hashes) - words + 1, dtype=np.uint64)
    for i in range(words):
        total = mix(total + hashes[i : len(hashes) - words + 1 + i] + _STEP)
    return np.unique(total)


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles by cell, at most 255. Sets differ by no less than these counts do."""
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8)


@dataclass(frozen=True)
class Allocation:
    """How sets of one size band are cut: segments, differences tolerated in each, and
    in how many segments similar sets agree at least."""

    segments: int
    deletions: int
    agree: int


class Bands:
    """Size bands and segments for sets whose similarity is ``num / den`` or more.

    The bounds of a band differ by that ratio, so that similar sets lie in one band or in
    neighbouring ones, and each set is signed for its own band and the next. Similar sets
    of a band differ in at most H shingles. Hashing shingles into more than H segments
    leaves one segment equal; with more than H / 2, one differs by a single shingle and is
    found by deleting each shingle in turn. The cheaper way is chosen for each band.
    """

    def __init__(self, num: int, den: int, n_docs: int):
        self.num, self.den, self.n_docs = num, den, n_docs
        self.tops = [0]
        while self.tops[-1] < 1 << 40:
            self.tops.append((self.tops[-1] + 1) * den // num)
        self.chosen: dict[int, Allocation] = {}

    def most_different(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """The largest difference of similar sets, by the sum of their sizes."""
        return sizes * (self.den - self.num) // (self.den + self.num)

    def _allocate(self, band: int) -> Allocation:
        """The cheaper of both ways, by signatures to write and chance meetings.

        Sets meet by chance where a segment is nearly empty; how often follows from the
        number of documents, of which one in 10,000 pairs is taken to hold the same rest.
        """
        top = self.tops[band]
        most = int(self.most_different(2 * top))

        def cost(segments: int, deletions: int) -> float:
            mean = self.tops[band - 1] / segments
            sparse = sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(deletions + 2))
            return segments + deletions * top + 1e-4 * self.n_docs * segments * sparse**2

        single, double = most + 1, most // 2 + 1
        # Segments that are empty say nothing; with some to spare they can be left out.
        spare = math.ceil(1.5 * single * math.exp(-self.tops[max(band - 2, 0)] / single)) if most > 3 else 0
        if most and cost(double, 1) < cost(single + spare, 0):
            return Allocation(double, 1, double - most // 2)
        return Allocation(single + spare, 0, spare + 1)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of which similar sets have at least one in common."""
        if not len(shingles):
            return shingles
        band = int(np.searchsorted(self.tops, len(shingles)))
        return np.unique(np.concatenate([self._sign(shingles, b) for b in (band, band + 1)]))

    def _sign(self, shingles: np.ndarray, band: int) -> np.ndarray:
        if band not in self.chosen:
            self.chosen[band] = self._allocate(band)
        how = self.chosen[band]
        m = how.segments
        hashed = mix(shingles + _STEP)
        segment = ((hashed >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        filled, firsts = np.unique(segment[order], return_index=True)
        sums = np.zeros(m, dtype=np.uint64)
        sums[filled] = np.add.reduceat(hashed[order], firsts)
        keys = sums if how.deletions or m - len(filled) >= how.agree else sums[filled]
        places = np.arange(m) if len(keys) == m else filled
        if how.deletions:
            keys, places = np.concatenate([keys, sums[segment] - hashed]), np.concatenate([places, segment])
        return mix(mix(keys) + places.astype(np.uint64) * _STEP + np.uint64(band))
