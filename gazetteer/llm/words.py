"""Words and word shingles as 64-bit hashes."""

from __future__ import annotations

import re
from functools import cache, lru_cache

import numpy as np

WORD = re.compile(r"\w+")
SHINGLE = 5
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it belongs to a word."""
    return np.fromiter((c.isalnum() or c == "_" for c in map(chr, range(0x110000))), bool, 0x110000)


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``_BASE`` and of its inverse, modulo 2**64."""
    factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, 1))


def word_spans(lowered: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of a text, and where each of its words (runs of letters, digits and ``_``) starts and ends."""
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = _letters()[points]
    turns = np.flatnonzero(np.diff(inside))
    return points, turns[::2], turns[1::2]


def word_ids(text: str) -> np.ndarray:
    """A hash for each word of the lower-cased text."""
    points, start, end = word_spans(text.lower())
    if not len(start):
        return np.zeros(0, np.uint64)
    # Sums up to each letter give every word's polynomial as a difference, moved to the first power.
    up, down = _powers(1 << max(len(points).bit_length(), 16))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * up[: len(points)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingle_ids(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one shingle, a text without words has none."""
    if not len(words):
        return words
    n, size = max(len(words) - SHINGLE + 1, 1), min(len(words), SHINGLE)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _ODD[k]
    return mixed(total)
