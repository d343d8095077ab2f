"""64-bit hashes of words and of runs of adjacent words."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word of UTF-8 text, words being cut at ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of each 64-bit value spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` adjacent words; of fewer words the whole run; of none nothing."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        runs = runs * _STEP + words[i : len(words) - width + 1 + i]
    return mixed(runs + np.uint64(width))
