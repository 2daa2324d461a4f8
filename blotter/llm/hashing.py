"""Vectorized hashes of words and word windows, the same on every executor."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A-Z lower-cased; every other ASCII character that is no letter or digit becomes a space.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    return (text or "").encode().translate(_TO_TERMS).split()


class WordHashes(dict):
    """64-bit hashes of words, remembering up to ``limit`` of them."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; null has none."""
    return (text or "").encode().lower().split()


def word_hashes(words: list) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=len(words) > 64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words, in text order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for j in range(width):
        out = mix(out * _ODD + hashes[j : j + n])
    return out
