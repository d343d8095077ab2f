"""Cross-parsing agrees with a direct parse and names the language of held-out documents."""

import os
import random

import numpy as np

from sentiframe.llm import language
from sentiframe.llm.language import CrossParser, language_samples, suffix_automaton, with_language
from sentiframe.llm.queries import languages


def phrases_directly(text: str, sample: str) -> int:
    n, i = 0, 0
    while i < len(text):
        length = 1
        while i + length < len(text) and text[i : i + length + 1] in sample:
            length += 1
        i, n = i + length, n + 1
    return n


def test_automaton_accepts_exactly_the_substrings():
    moves = suffix_automaton([ord(c) for c in "abcbcabb"])

    def accepts(word):
        state = 0
        for c in word:
            state = moves[state].get(ord(c))
            if state is None:
                return False
        return True

    rng = random.Random(1)
    for _ in range(500):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 5)))
        assert accepts(word) == (word in "abcbcabb")


def test_phrases_match_a_direct_parse():
    # Texts made up for the test.
    samples = {"x": "the cat sat on the mat and the hat", "y": "der hund und die katze an der wand"}
    texts = ["the hat sat", "und der hund", "zebra the", "", "q", "a cat and a hund"]
    parser = CrossParser(samples)
    found, lettered = parser.phrases(texts)
    assert found.tolist() == [[phrases_directly(t, samples[k]) for k in ("x", "y")] for t in texts]
    assert lettered.tolist() == [True, True, True, False, True, True]


def test_many_languages_of_many_letters_keep_their_samples():
    # Languages made up for the test: 50 of them share 400 letters and differ in their words.
    rng = random.Random(6)
    letters = [chr(0x4E00 + i) for i in range(400)]
    words = {f"l{n:02}": ["".join(rng.choices(letters, k=3)) for _ in range(60)] for n in range(50)}
    samples = {k: " ".join(rng.choices(w, k=500)) for k, w in words.items()}
    parser = CrossParser(samples)
    assert not parser._dense
    held_out = [" ".join(rng.choices(w, k=12)) for w in words.values()]
    assert parser.identify(held_out)[0] == parser.languages
    found = parser.phrases(held_out[:3] + [samples["l07"][-400:]])[0]
    assert found[:3].tolist() == [[phrases_directly(t, samples[k]) for k in parser.languages] for t in held_out[:3]]
    assert found[3][7] == 1


def test_searched_transitions_give_the_same_phrases(monkeypatch):
    rng = random.Random(8)
    samples = {k: "".join(rng.choices("abcde ", k=300)) for k in "xyz"} | {"w": ""}
    texts = ["".join(rng.choices("abcdef .", k=rng.randrange(3000))) for _ in range(20)]
    dense = CrossParser(samples)
    monkeypatch.setattr(language, "_CELLS", 0)
    searched = CrossParser(samples)
    assert dense._dense and not searched._dense
    assert np.array_equal(dense.phrases(texts)[0], searched.phrases(texts)[0])


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, folder).filter("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, "guten tag und auf wiedersehen", "de", 0), (2, "good day and see you again", "en", 0)] * 5
    odd = [(None, None, None, 1), (3, "", "en", 1), (4, "12 34 !!", "de", 1), (5, "good day " * 40_000, None, 1)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language int")
    got = {r.doc_id: r.language for r in with_language(df, language_samples(df)).collect()}
    assert got[1].lang_pred == "de" and got[2].lang_pred == got[5].lang_pred == "en"
    assert [tuple(got[k]) for k in (None, 3, 4)] == [("und", 0.0)] * 3
    none = df.filter("false")
    assert language_samples(none) == {}
    assert {r.language.lang_pred for r in with_language(df, {}).collect()} == {"und"}
    assert with_language(none, {}).count() == 0
