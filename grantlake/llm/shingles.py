"""Hashed words and word shingles of whole texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240)
_BYTE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            grow = lambda b: np.concatenate(
                [[np.uint64(1)], np.cumprod(np.full(size - 1, b, dtype=np.uint64), dtype=np.uint64)]
            )
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:n], self.down[:n]


_POWERS = Powers(int(_STEP))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word in order; A-Z count as a-z.

    Words are runs of anything but ASCII white space. The sum of byte values
    times powers of a base is taken for all words at once.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    word = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.get(len(raw) + 1)
    values = _BYTE[_LOWER[raw]] * up[: len(raw)]
    values[~word] = 0
    return mix(np.add.reduceat(values, starts) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle of all its words; a text without words has
    none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    k = min(words, len(h))
    total = h[: len(h) - k + 1].copy()
    for j in range(1, k):
        total = total * _STEP + h[j : len(h) - k + 1 + j]
    return np.unique(mix(total + np.uint64(k)))
