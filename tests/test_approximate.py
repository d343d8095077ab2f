"""Approximate jobs within their stated error bounds, against exact DuckDB counts."""

import os

import numpy as np
import pytest

import oracle
from sentiframe.plans import corpus, corpus_sql, lexicon, profiles

SCALES = ["sf0.001", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _exact_freqs(con, src):
    sql = "WITH " + src + corpus_sql.TOKENS_CTE + "SELECT token, n FROM freq"
    return dict(con.sql(sql).fetchall())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tokens_within_five_percent(spark, scale):
    d = _dir(scale)
    con = oracle.duck(d)
    exact = {
        "A": _exact_freqs(con, corpus_sql.MESSAGES_SRC),
        "B": _exact_freqs(con, "src AS (SELECT line_no AS row_id, topic || ' ' || text AS text FROM topic_messages),"),
    }
    for r in lexicon.approx_distinct_tokens(spark, d).collect():
        assert abs(r.distinct_tokens - len(exact[r.task])) <= 0.05 * len(exact[r.task])
        assert r.tokens == sum(exact[r.task].values())


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_within_bounds(spark, scale):
    d = _dir(scale)
    exact = _exact_freqs(oracle.duck(d), corpus_sql.MESSAGES_SRC)
    n = sum(exact.values())
    got = {r.token: r.n_est for r in lexicon.approx_top_tokens(spark, d).collect()}
    for t, c in exact.items():
        if c > 0.001 * n:
            assert t in got
    for t, e in got.items():
        assert exact[t] >= 0.0005 * n and abs(exact[t] - e) <= 0.0005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_length_quantiles_rank_error(spark, scale):
    d = _dir(scale)
    con = oracle.duck(d)
    lengths = {
        "A": np.array([x for (x,) in con.sql("SELECT length(text) FROM messages WHERE text IS NOT NULL").fetchall()]),
        "B": np.array([x for (x,) in con.sql("SELECT length(text) FROM topic_messages WHERE text IS NOT NULL").fetchall()]),
    }
    for r in profiles.approx_text_length_quantiles(spark, d).collect():
        v = lengths[r.task]
        assert r.chars in set(v.tolist())
        below, upto = int((v < r.chars).sum()), int((v <= r.chars).sum())
        target = r.q * len(v)
        assert below - 0.01 * len(v) <= target <= upto + 0.01 * len(v)


def test_vector_text_round_trip(spark, tmp_path):
    d = _dir("sf0.001")
    lines = corpus.export_word_vectors(spark, d, str(tmp_path / "vectors")).orderBy("line_no").collect()
    con = oracle.duck(d)
    stored = {t: (n, v) for t, n, v in con.sql("SELECT token, n, vector FROM word_vectors").fetchall()}
    assert lines[0].line == f"{len(stored)} 100"
    counts = []
    for r in lines[1:]:
        tok, *vals = r.line.split(" ")
        assert np.array_equal(np.array(vals, dtype=np.float32), np.array(stored[tok][1], dtype=np.float32))
        counts.append(stored[tok][0])
    assert counts == sorted(counts, reverse=True)
    written = [x.value for x in spark.read.text(str(tmp_path / "vectors")).collect()]
    assert written == [r.line for r in lines]


def test_word_vectors_cover_every_token(spark, tmp_path):
    from sentiframe.operators.word_vectors import train_word_vectors

    toks = corpus.message_token_table(spark, _dir("sf0.001"))
    vecs = train_word_vectors(toks, dim=16, min_count=2, epochs=2)
    exact = {r.token: r.n for r in corpus.token_frequencies(spark, _dir("sf0.001")).collect()}
    got = {r.token: (r.n, np.array(r.vector)) for r in vecs.collect()}
    assert set(got) == {t for t, n in exact.items() if n >= 2}
    for t, (n, v) in got.items():
        assert n == exact[t] and v.shape == (16,) and np.isfinite(v).all() and np.abs(v).sum() > 0
