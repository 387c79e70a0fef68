"""Word shingles and min-max signatures of texts, computed for a whole Arrow batch at a time.

A word is a run of bytes other than the space and the five ASCII control
spaces; ``bytes.split`` without an argument cuts exactly there.  A shingle is
named by a 64-bit hash of its words, so a text becomes a NumPy array of
numbers and every later step works on arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with the letters A-Z in lower case; none for a missing text."""
    return text.translate(LOWER).split() if text else []


def word_hashes(tokens: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, count)


def rolling_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order; a shorter text is one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(width, n)
    out = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * _ODD + hashes[i:n - width + 1 + i])
    return out


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The distinct shingles of a text, ascending."""
    tokens = words(text)
    return np.unique(rolling_shingles(word_hashes(tokens, len(tokens)), width))


class MinMaxHasher:
    """Min-max hashing: each permutation gives two signature values, its smallest and its largest.

    Half as many permutations are evaluated as a signature has values.  Both
    values agree between two sets with a probability equal to their Jaccard
    similarity, and since they are negatively correlated the estimate varies
    less than with as many independent minima.
    """

    def __init__(self, permutations: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 2**63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = rng.integers(0, 2**63, permutations, dtype=np.uint64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of ``2 * permutations`` values for each non-empty set."""
        flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        starts = np.cumsum([0] + [len(s) for s in sets])[:-1]
        out = np.empty((len(sets), 2 * len(self.factors)), np.uint64)
        if sets:
            for i, (a, b) in enumerate(zip(self.factors, self.offsets)):
                values = flat * a + b
                values ^= values >> np.uint64(32)
                out[:, 2 * i] = np.minimum.reduceat(values, starts)
                out[:, 2 * i + 1] = np.maximum.reduceat(values, starts)
        return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring signature values; the band's number is part of it."""
    bands = signatures.shape[1] // rows
    out = np.empty((len(signatures), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(signatures), band + 1, np.uint64)
        for row in range(band * rows, (band + 1) * rows):
            key = mix(key * _ODD + signatures[:, row])
        out[:, band] = key
    return out
