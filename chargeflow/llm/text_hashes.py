"""Vectorised 64-bit hashes of byte ranges, words and word runs of one text.

A polynomial hash modulo 2**64 of every prefix is one running sum; the hash of any range
is the difference of two prefixes, shifted back by the inverse power of the base.
"""

from __future__ import annotations

import numpy as np

from chargeflow._shipping import ship_by_value

ship_by_value(__name__)

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Separators of words without punctuation: ASCII other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least n powers of the base modulo 2**64, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        row = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        row[0] = 1
        known = _powers[base] = np.multiply.accumulate(row)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits, so that low and high bits are equally good."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values))[: len(values)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal contents anywhere."""
    inverse = powers(pow(BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: bytes, separators: np.ndarray = SPACE) -> np.ndarray:
    """Hashes of the words of a UTF-8 text in order, with A-Z in lower case."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[codes]
    edges = np.flatnonzero(np.diff(inside))
    return range_hashes(prefix_hashes(CODES[LOWER[codes]]), edges[0::2], edges[1::2])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` words; the whole text as one run if it has fewer."""
    length = min(length, len(words))
    if not length:
        return words
    starts = np.arange(len(words) - length + 1)
    return range_hashes(prefix_hashes(words), starts, starts + length)
