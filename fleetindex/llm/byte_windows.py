"""Windows of bytes and the anchors that stand for them.

Every window of ``LENGTH`` bytes is assigned to the least of its inner strings of
``ANCHOR`` bytes, by hash. Neighbouring windows mostly share their anchor, so a text
falls into few stretches of windows; equal windows have equal anchors in any text.
"""

from __future__ import annotations

import numpy as np

LENGTH = 100
ANCHOR = 32
#: Windows worked on at once, so that very long texts stay within memory.
PIECE = 1 << 20

_INNER = LENGTH - ANCHOR + 1
BYTE_CODES = np.random.default_rng(4).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, put together from runs of 1, 2, 4, ..."""
    have, span, out, done = values, 1, np.zeros(len(values), dtype=np.uint64), 0
    while True:
        if length & span:
            n = len(values) - done - span + 1
            out = out[:n] + have[done : done + n] * np.uint64(pow(_STEP, done, 1 << 64))
            done += span
        if done == length:
            return out
        have = have[:-span] + have[span:] * np.uint64(pow(_STEP, span, 1 << 64))
        span *= 2


def least_within(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of each run of ``length`` values."""
    span = 1
    while span * 2 <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray) -> np.ndarray:
    """The runs of windows with a common anchor, one per column: number of the first
    window, number of windows, hash of the anchor, hash of all bytes they cover."""
    found = [np.zeros((4, 0), dtype=np.uint64)]
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        codes = BYTE_CODES[data[at : at + PIECE + LENGTH - 1]]
        anchors = mix(rolling(codes, ANCHOR))
        # Upper half of the hash, then the position: the first of equal anchors wins.
        half = np.uint64(32)
        least = least_within(anchors >> half << half | np.arange(len(anchors), dtype=np.uint64), _INNER)
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        count = np.diff(np.append(start, len(least)))
        anchor = anchors[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        # The first and the last window overlap, so both together fix all bytes.
        whole = rolling(codes, LENGTH)
        content = mix(mix(whole[start]) + whole[start + count - 1] * np.uint64(3) + count.astype(np.uint64))
        found.append(np.stack([(start + at).astype(np.uint64), count.astype(np.uint64), anchor, content]))
    return np.concatenate(found, axis=1)
