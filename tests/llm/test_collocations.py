"""Phrases, counts and scores equal those of a direct count over all texts."""

import os
import random
import re
from collections import Counter

from sentiframe.llm.collocations import best_collocations, collocations

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, least, limit=2000):
    """Count every phrase of every text, then score as defined."""
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        counts = f.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        absorbed = {
            p[i : i + k]
            for p, a in frequent.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * a >= 80 * counts[p[i : i + k]]
        }
        best = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:limit])]
    return sorted(out)


def found(df, least=30, limit=2000):
    return sorted(tuple(r) for r in best_collocations(collocations(df, least), limit).collect())


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
        want = direct([(r.lang, r.text) for r in docs.collect()], 30)
        assert want and found(docs) == want


def test_few_words_many_phrases(spark):
    # Texts made up for the test: few words, so that phrases overlap, tie and absorb each other.
    rng = random.Random(5)
    words = ["a", "B", "b", "Ä", "ä", "c\x85d", "e ", "\x00", "x\x1c"]
    gaps = [" ", " ", "  ", "\t", " ", ". ", "\r\n", "!"]
    rows = [(rng.choice(["x", "y", None, "und"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(90)))) for _ in range(150)]
    rows += [("x", None), (None, ""), ("z", " \t"), ("long", "one two three four five " * 40_000)] + [("same", "to be or not to be")] * 50
    df = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, f int")
    for least, limit in ((30, 2000), (2, 7)):
        assert found(df, least, limit) == direct(rows, least, limit)


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "lang string, text string")) == []
