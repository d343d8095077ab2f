"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs, weighted by how often each occurs.  For each of
64 samples every pair draws two gamma values and a uniform one, fixed by the
pair's 64-bit hash, and the pair with the smallest resulting key is the sample.
Two texts agree on a sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller over the sum of the larger weights.

The draws are made of exponential values: the sum of two is a Gamma(2, 1) value,
and the share of one in that sum is uniform and independent of it.  They are
chosen so that the key of a pair that occurs once is the first of them, which
grows with the pair's hash.  So among those pairs the smallest hash wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.hashing import mixed, shingle_hashes, word_hashes
from sentiframe.llm.held import held
from sentiframe.llm.tasks import text_tasks

SAMPLES = 64
SHINGLE_WORDS = 2
#: Distinct word pairs handled at once, which bounds memory on long texts.
_BLOCK = 256
_SECOND, _THIRD = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    """An odd factor per sample: its product with a pair's hash is the pair's own hash in that sample."""
    rng = np.random.Generator(np.random.PCG64(7))
    return rng.integers(0, 1 << 63, (SAMPLES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed values that grow with the hashes."""
    return -np.log1p(-((hashes >> np.uint64(12)) + 0.5) / 2.0**52)


def _weighted(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of each term's key at its weight, and the step of the weight that it stands for."""
    first = _exponential(hashes)
    log_c = np.log(first + _exponential(mixed(hashes ^ _SECOND)))
    rest = _exponential(mixed(hashes ^ _THIRD))
    r = log_c - np.log(first) + rest
    beta = rest / r
    step = np.floor(np.log(weights) / r + beta)
    return log_c - r * (step - beta) - r, step


def sample(text: str) -> np.ndarray:
    """The text's 64 samples as 16-bit hashes; zeros for a text without words."""
    terms = shingle_hashes(word_hashes(text.encode("utf-8", "replace").lower()), SHINGLE_WORDS)
    if not len(terms):
        return np.zeros(SAMPLES, np.uint16)
    terms, weights = np.unique(terms, return_counts=True)
    least, chosen = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64)

    def take(keys: np.ndarray, values: np.ndarray) -> None:
        lower = keys < least
        least[lower], chosen[lower] = keys[lower], values[lower]

    once = terms[weights == 1]
    if len(once):
        lowest = np.min([(once[i : i + _BLOCK] * _factors()).min(axis=1) for i in range(0, len(once), _BLOCK)], axis=0)
        take(np.log(_exponential(lowest)), lowest)
    terms, weights = terms[weights > 1], weights[weights > 1]
    for i in range(0, len(terms), _BLOCK):
        hashes = terms[i : i + _BLOCK] * _factors()
        keys, steps = _weighted(hashes, weights[i : i + _BLOCK])
        at = np.arange(SAMPLES), keys.argmin(axis=1)
        take(keys[at], hashes[at] + steps[at].astype(np.uint64) * _SECOND)
    return (mixed(chosen) >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: str | None) -> str:
    """The samples as 256 hexadecimal digits; null counts as the empty text."""
    text = text or ""
    texts: dict[bytes, str] = held("fingerprints", "texts", dict)  # by digest, as one text often comes several times in a row
    key = xxhash.xxh3_128_digest(text.encode("utf-8", "replace"))
    found = texts.get(key)
    if found is None:
        if len(texts) >= 30_000:
            texts.clear()
        found = texts[key] = sample(text).astype(">u2").tobytes().hex()
    return found


def with_fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text; equal texts have equal ones.  A column named ``into`` is replaced."""
    text_tasks(df.sparkSession)

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())

    return df.withColumn(into, of(F.col(f"`{text}`")))


def likeness(a: str, b: str) -> Column:
    """Share of samples that two fingerprint columns have in common, from 0 to 1: an estimate of the texts' similarity."""
    same = [(F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4)).cast("int") for i in range(SAMPLES)]
    total = same[0]
    for one in same[1:]:
        total = total + one
    return total / F.lit(float(SAMPLES))
