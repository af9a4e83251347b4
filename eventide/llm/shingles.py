"""Hashed word shingles of whole texts, for work inside Spark's Python workers."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in order; a shorter text is one run of all its words."""
    width = min(size, len(words))
    if not width:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _MIX[k]
    return mixed(total)
