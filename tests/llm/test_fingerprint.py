"""Fingerprint agreement follows generalised Jaccard similarity; edited copies and successors are right."""

import hashlib
import os
from collections import Counter

import numpy as np

from sentiframe.llm.fingerprint import fingerprint, sample
from sentiframe.llm.ordering import with_next
from sentiframe.llm.queries import fingerprints


def similarity(a: str, b: str) -> float:
    """Sum of smaller over sum of larger weights of word pairs."""
    x, y = (Counter(zip(t.split(), t.split()[1:])) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_agreement_estimates_similarity():
    # Texts made up for the test: word sequences that share a growing part, with repeated pairs.
    rng = np.random.default_rng(5)
    errors = []
    for shared in np.linspace(0, 1, 41):
        words = [f"w{x}" for x in rng.integers(0, 30, 400)]
        cut = int(400 * shared)
        a, b = " ".join(words), " ".join(words[:cut] + [f"w{x}" for x in rng.integers(0, 30, 400 - cut)])
        errors.append(np.mean(sample(a) == sample(b)) - similarity(a, b))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25


def test_long_unrelated_texts_differ():
    # Texts made up for the test: 200,000 words each, without a word in common; then half of one in the other's place.
    a, b = ([f"{name}{i}" for i in range(200_000)] for name in "ab")
    assert np.mean(sample(" ".join(a)) == sample(" ".join(b))) < 0.05
    half = a[:100_000] + b[:100_000]
    assert abs(np.mean(sample(" ".join(a)) == sample(" ".join(half))) - 1 / 3) < 0.2


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    got = {r.doc_id: r for r in fingerprints(spark, folder).collect()}
    assert len(got) == len(texts)
    for k, (i, text) in enumerate(texts):
        after = texts[(k + 1) % len(texts)][1]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprint(text) and got[i].edited_fingerprint == fingerprint(edited)
        assert got[i].near_next == np.mean(sample(text) == sample(after))
    assert np.mean([r.near_edited for r in got.values()]) > 0.5 > 0.2 > np.mean([r.near_next for r in got.values()])


def test_odd_texts():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == "0" * 256
    assert fingerprint("A  b") == fingerprint("a b") != fingerprint("b a")
    assert len(fingerprint("word " * 100_000)) == 256


def test_successors_of_odd_keys(spark):
    rows = [(5, "e"), (None, "z"), (1, "b"), (1, "a"), (-3, "m"), (2**62, "y")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.v: r.next for r in with_next(df, "k", "v").collect()}
    assert got == {"m": "a", "a": "b", "b": "e", "e": "y", "y": "z", "z": "m"}
    assert with_next(df.filter("k = 5"), "k", "v").first().next == "e"
    assert with_next(df.filter("false"), "k", "v").count() == 0
