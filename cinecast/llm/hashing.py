"""Hashes of all words of a text at once."""

from __future__ import annotations

import hashlib

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors for the words of a sequence, by their place in it.
ODD = _RANDOM.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: Bytes hashed at once, and the length from which a word is hashed on its own.
STRETCH, LONG_WORD = 1 << 15, 1 << 12
_UP = _powers(STRETCH + LONG_WORD, BASE)
_DOWN = _powers(STRETCH, np.uint64(pow(int(BASE), -1, 1 << 64)))
_ZERO = np.zeros(1, np.uint64)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; spaces and the controls tab to CR lie between words."""
    inside = np.concatenate([[False], ~((raw == 32) | ((raw >= 9) & (raw <= 13))), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of the UTF-8 bytes ``raw``."""
    out = np.zeros(len(start), np.uint64)
    long = end - start > LONG_WORD
    for i in np.flatnonzero(long):
        digest = hashlib.blake2b(raw[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    # A word's hash is a difference of running sums, over stretches that the power tables cover.
    for first in range(0, len(raw), STRETCH):
        here = np.arange(*np.searchsorted(start, [first, first + STRETCH]))
        here = here[~long[here]]
        if len(here):
            part = raw[first : end[here[-1]]]
            sums = np.concatenate([_ZERO, np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)])])
            a, b = start[here] - first, end[here] - first
            out[here] = mix((sums[b] - sums[a]) * _DOWN[a])
    return out
