"""Hand-written cases with known answers, built from small invented rows."""

import pytest
from pyspark.sql import functions as F

from sentiframe.functions.arrays import one_hot, pad_sequence
from sentiframe.functions.html import decode_html
from sentiframe.functions.text import label_index, message_tokens, model_text
from sentiframe.operators import evaluation as ev
from sentiframe.operators import history, lexicon, sketches, splits, upsert, vocab
from sentiframe.presets import POLARITY_CLASSES, TOPIC_CLASSES
from sentiframe.sources import feeds


def test_tokenizer_example(spark):
    df = spark.createDataFrame([("The team's WIN!!",), ("Été über ΟΔΟΣ",), (None,), ("",)], "text string")
    out = [r.t for r in df.select(F.array_join(message_tokens("text"), " ").alias("t")).collect()]
    assert out == ["the team win ! !", "été über οδος", "", ""]


def test_labels_are_exact(spark):
    df = spark.createDataFrame([("positive",), ("Positive",), (" neutral",), ("neutral",), (None,), ("negative",)], "s string")
    a = [r.l for r in df.select(label_index("s", POLARITY_CLASSES).alias("l")).collect()]
    b = [r.l for r in df.select(label_index("s", TOPIC_CLASSES).alias("l")).collect()]
    assert a == [2, None, None, 1, None, 0]
    assert b == [1, None, None, None, None, 0]


def test_model_text_keeps_empty_and_nulls(spark):
    df = spark.createDataFrame([("city rovers", "what a win"), ("x", ""), (None, "t"), ("y", None)], "topic string, text string")
    assert [r.m for r in df.select(model_text("topic", "text").alias("m")).collect()] == [
        "city rovers what a win", "x ", None, None
    ]


def _fixture_tokens(spark):
    rows = [(0, ["good", "game", "good"]), (1, ["bad", "game", "'", "s", "end"]), (2, []), (3, ["end", "of", "a", "bad", "bad", "game"])]
    df = spark.createDataFrame(rows, "row_id long, raw array<string>")
    return df.select("row_id", F.filter("raw", lambda t: ~t.isin("s", "'")).alias("tokens"))


def test_vocabulary_by_first_appearance(spark):
    toks = _fixture_tokens(spark)
    freqs = vocab.token_frequencies(toks)
    v = {r.token: r.token_id for r in vocab.build_vocab(freqs).collect()}
    assert v == {"good": 1, "game": 2, "bad": 3, "end": 4, "of": 5, "a": 6}
    top = [(r.token, r.n) for r in vocab.top_tokens(freqs, 30).collect()]
    assert top == [("game", 3), ("bad", 3), ("good", 2), ("end", 2), ("of", 1), ("a", 1)]
    stats = vocab.corpus_stats(toks).collect()[0]
    assert (stats.tokens, stats.distinct_tokens, stats.empty_rows) == (12, 6, 1)


@pytest.mark.parametrize("vectors, expected", [
    (["good", "game", "bad", "end", "of", "a"], {0: [0, 1, 2, 1], 1: [0, 3, 2, 4], 2: [0, 0, 0, 0], 3: [4, 5, 6, 3]}),
    (["good", "game", "bad", "end"], {0: [0, 1, 2, 1], 1: [0, 3, 2, 4], 2: [0, 0, 0, 0], 3: [4, 3, 3, 2]}),
])
def test_encoded_and_padded(spark, vectors, expected):
    toks = _fixture_tokens(spark)
    v = vocab.build_vocab(vocab.token_frequencies(toks))
    vec = spark.createDataFrame([(t,) for t in vectors], "token string")
    padded = vocab.padded_sequences(vocab.encode_tokens(toks, v, vec), 4)
    assert {r.row_id: list(r.seq) for r in padded.collect()} == expected


def test_pad_keeps_first_ids(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6],), ([],), ([7],)], "ids array<bigint>")
    assert [list(r.s) for r in df.select(pad_sequence("ids", 4).alias("s")).collect()] == [[1, 2, 3, 4], [0, 0, 0, 0], [0, 0, 0, 7]]


def test_split_order_and_sizes(spark):
    rows = spark.range(10).withColumnRenamed("id", "row_id")
    s = splits.validation_split(rows).orderBy("rank").collect()
    assert [r.row_id for r in s] == [0, 6, 1, 7, 9, 5, 3, 2, 8, 4]
    by = {r.row_id: r.split for r in s}
    assert by[0] == "test" and by[8] == by[4] == "validation"
    assert sum(1 for v in by.values() if v == "fit") == 7


def test_split_sizes_are_exact_for_multiples_of_ten(spark):
    rows = spark.range(30).withColumnRenamed("id", "row_id")
    counts = {r.split: r["count"] for r in splits.train_test_split(rows).groupBy("split").count().collect()}
    assert counts == {"test": 3, "train": 27}


def test_ranks_do_not_depend_on_partitioning(spark):
    base = spark.range(5000).withColumnRenamed("id", "row_id")
    one = {r.row_id: r.rank for r in splits.shuffle_rows(base.coalesce(1)).collect()}
    many = {r.row_id: r.rank for r in splits.shuffle_rows(base.repartition(7)).collect()}
    assert one == many and sorted(one.values()) == list(range(5000))


PRED = [(0, [0.7, 0.2, 0.1]), (0, [0.3, 0.5, 0.2]), (1, [0.1, 0.8, 0.1]), (1, [0.2, 0.6, 0.2]), (1, [0.4, 0.4, 0.2]), (2, [0.1, 0.6, 0.3])]


def _pred(spark):
    df = spark.createDataFrame([("r", l, p) for l, p in PRED], "run_id string, label int, probs array<double>")
    return ev.scored(df)


def test_argmax_first_wins(spark):
    assert [r.prediction for r in _pred(spark).collect()] == [0, 1, 1, 1, 0, 1]


def test_three_class_metrics(spark):
    s = _pred(spark)
    cm = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(s, ["run_id"]).collect()}
    assert [[cm[(i, j)] for j in range(3)] for i in range(3)] == [[1, 1, 0], [1, 2, 0], [0, 1, 0]]
    m = ev.macro_metrics(s, ["run_id"]).collect()[0]
    assert (round(m.accuracy, 6), round(m.precision, 6), round(m.recall, 6), round(m.f1, 6)) == (0.5, 0.333333, 0.388889, 0.357143)
    rep = {r.name: r for r in ev.classification_report(s, ["run_id"]).collect()}
    assert round(rep["weighted avg"].f1, 6) == 0.452381
    assert rep["2"].precision == 0.0 and rep["accuracy"].support == 6
    assert round(ev.cross_entropy(s, ["run_id"]).collect()[0].loss, 6) == 0.735813
    t = ev.threshold_metrics(s, ["run_id"]).collect()[0]
    assert (t.precision, t.recall) == (0.75, 0.5)
    assert ev.roc_auc(s, ["run_id"]).collect()[0].auc_logits == pytest.approx(0.875)


def test_binary_metrics(spark):
    rows = [(1, [0.2, 0.8]), (1, [0.1, 0.9]), (1, [0.7, 0.3]), (0, [0.4, 0.6]), (0, [0.3, 0.7])]
    s = ev.scored(spark.createDataFrame([("r", l, p) for l, p in rows], "run_id string, label int, probs array<double>"))
    b = ev.binary_metrics(s, ["run_id"]).collect()[0]
    assert (b.accuracy, b.precision, round(b.recall, 6), round(b.f1, 6)) == (0.4, 0.5, 0.666667, 0.571429)


def test_auc_squashing_quirk(spark):
    rows = [(0, [0.5027, 0.4973]), (1, [0.4973, 0.5027])]
    s = ev.scored(spark.createDataFrame([("r", l, p) for l, p in rows], "run_id string, label int, probs array<double>"))
    r = ev.roc_auc(s, ["run_id"]).collect()[0]
    assert r.auc == 1.0 and r.auc_logits == 0.5


def test_one_hot(spark):
    df = spark.createDataFrame([(0,), (2,)], "label int")
    assert [list(r.t) for r in df.select(one_hot("label", 3).alias("t")).collect()] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0]]


def test_history_resolution_and_f1(spark):
    from datetime import datetime

    t0, t1 = datetime(2026, 4, 1), datetime(2026, 4, 2)
    rows = [
        ("r", "A", 1, "train", "precision", 0.1, t0), ("r", "A", 1, "train", "precision", 0.75, t1),
        ("r", "A", 1, "train", "recall", 0.5, t0),
        ("r", "A", 1, "validation", "precision", 0.0, t0), ("r", "A", 1, "validation", "recall", 0.0, t0),
        ("r", "A", 2, "validation", "accuracy", 0.5, t0), ("r", "A", 2, "validation", "accuracy", None, t1),
    ]
    h = spark.createDataFrame(rows, "run_id string, task string, epoch int, split string, metric string, value double, logged_at timestamp")
    final = history.final_history(h)
    latest = {(r.epoch, r.split, r.metric): (r.value, r.logs) for r in final.collect()}
    assert latest[(1, "train", "precision")] == (0.75, 2)
    assert latest[(2, "validation", "accuracy")] == (None, 2)
    curve = {r.epoch: r for r in history.learning_curves(final).collect()}
    assert curve[1].train_f1 == pytest.approx(0.6) and curve[1].val_f1 is None


def test_html_decoded_once(spark):
    cases = [
        ("fish &amp; chips", "fish & chips"), ("&amp;amp;", "&amp;"), ("&lt;b&gt;", "<b>"), ("&#39;x&#x1F525;", "'x🔥"),
        ("&unknown; &amp no", "&unknown; &amp no"), ("&#0; &#xD800;", "&#0; &#xD800;"), ("a&nbsp;b", "a\u00a0b"), (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string")
    assert [r.d for r in df.select(decode_html("t").alias("d")).collect()] == [b for _, b in cases]


def test_hashtags_and_mentions(spark):
    df = spark.createDataFrame([("#GoodGame #win2026 a#b ##x #_",), ("@Sam mail jo@example.com @a.b (@x_1)",)], "t string")
    r = df.select(lexicon.hashtags("t").alias("h"), lexicon.mentions("t").alias("m")).collect()
    assert list(r[0].h) == ["goodgame", "win2026", "x", "_"]
    assert list(r[1].m) == ["sam", "a", "x_1"]


def test_dictionary_replacement_both_paths(spark, monkeypatch):
    # Made-up messages with emoticons, for the test only.
    df = spark.createDataFrame([(1, ["won", ":)", "lost", ":("]), (2, []), (3, ["x:)"])], "row_id long, toks array<string>")
    d = spark.createDataFrame([(":)", "<happy>"), (":(", "<sad>")], "emoticon string, tag string")
    want = {1: (["won", "<happy>", "lost", "<sad>"], 2), 2: ([], 0), 3: (["x:)"], 0)}
    lit = lexicon.replace_tokens(df, "row_id", "toks", d, "emoticon", "tag")
    assert {r.row_id: (list(r.replaced_tokens), r.replaced) for r in lit.collect()} == want
    monkeypatch.setattr(lexicon, "MAX_LITERAL_DICTIONARY", 1)
    joined = lexicon.replace_tokens(df, "row_id", "toks", d, "emoticon", "tag")
    assert {r.row_id: (list(r.replaced_tokens or []), r.replaced or 0) for r in joined.collect()} == want


def test_feed_lines(spark):
    # Made-up landed lines covering every validation outcome.
    lines = [
        (1, "polarity/b.tsv", 1, "101\tpositive\tgood game\t"),
        (2, "polarity/b.tsv", 2, '102\tnegative\t"open quote\t'),
        (3, "polarity/b.tsv", 3, "102\tneutral\tNA"),
        (4, "polarity/b.tsv", 4, "104\tPositive\twrong case\t\r"),
        (5, "polarity/b.tsv", 5, "﻿105\tneutral\t\t"),
        (6, "polarity/b.tsv", 6, "106\tneutral\ta\tb\tc"),
        (7, "polarity/b.tsv", 7, "\r"),
        (8, "topic/c.tsv", 1, "201\tcity rovers\tpositive\twhat a win\t"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_in_file int, line string")
    res = feeds.ingest(df, feeds.POLARITY)
    rows = {r.row_id: (r.id, r.sentiment, r.text, r.label) for r in res.rows.collect()}
    assert rows == {
        1: ("101", "positive", "good game", 2), 2: ("102", "negative", '"open quote', 0), 3: ("102", "neutral", "NA", 1),
        4: ("104", "Positive", "wrong case", None), 5: ("105", "neutral", None, 1),
    }
    assert [(q.line_id, q.fields) for q in res.quarantine.collect()] == [(6, 5)]
    c = res.counts.collect()[0]
    assert (c.read, c.valid, c.skipped, c.quarantined) == (7, 5, 1, 1)
    rep = {r.file_name: r for r in feeds.file_report(df).collect()}
    p = rep["polarity/b.tsv"]
    assert (p.lines, p.blank, p.valid, p.malformed, p.unknown_label, p.crlf) == (7, 1, 5, 1, 1, 2)
    t = feeds.ingest(df, feeds.TOPIC).rows.collect()[0]
    assert (t.topic, t.label, t.model_text) == ("city rovers", 1, "city rovers what a win")


def test_merge_is_batch_independent_and_idempotent(spark, tmp_path):
    rows = [("a", 1, "x"), ("b", 2, "y"), ("a", 3, "z"), (None, 4, "n"), ("b", 5, "w"), ("c", 6, "v")]
    df = spark.createDataFrame(rows, "msg_id string, line_no long, text string").where(F.col("msg_id").isNotNull())
    whole = upsert.VersionedTable(spark, str(tmp_path / "whole"))
    whole.merge(df, ["msg_id"], "line_no")
    parts = upsert.VersionedTable(spark, str(tmp_path / "parts"))
    for lo, hi in ((0, 2), (3, 4), (5, 6)):
        batch = df.where(F.col("line_no").between(lo, hi))
        parts.merge(batch, ["msg_id"], "line_no")
        if lo == 3:
            parts.merge(batch, ["msg_id"], "line_no")
    got = lambda t: sorted(tuple(r) for r in t.read().select("msg_id", "line_no", "text", "versions").collect())
    assert got(whole) == got(parts) == [("a", 3, "z", 2), ("b", 5, "w", 2), ("c", 6, "v", 1)]


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id as key", "id as at", "'first' as text")
    table = upsert.VersionedTable(spark, str(tmp_path / "t"), buckets=16)
    table.merge(rows, ["key"], "at")
    before = table.files()
    first = table.merge(rows.where("key in (3, 5)").selectExpr("key", "at + 5000 as at", "'second' as text"), ["key"], "at")
    after = table.files()
    changed = {b for b in before if before[b] != after[b]}
    assert before.keys() == after.keys() == set(range(16)) and 1 <= len(changed) <= 2
    assert sorted(r.key for r in table.read().where("text = 'second'").collect()) == [3, 5]
    assert table.read().count() == table.read(first - 1).count() == 1000 and table.read(0).where("text = 'second'").isEmpty()
    # A merge onto the first version leaves the second merge out; an empty batch changes no bucket.
    table.merge(rows.where("key = 7").selectExpr("key", "at + 1 as at", "'third' as text"), ["key"], "at", onto=0)
    assert [r.text for r in table.read().where("text != 'first'").collect()] == ["third"]
    files = table.files()
    table.merge(rows.where("false"), ["key"], "at")
    assert table.files() == files


def test_merge_null_key_is_its_own_value(spark, tmp_path):
    df = spark.createDataFrame([("m", None, 1), ("m", None, 2), ("m", "k", 3)], "msg_id string, topic_key string, line_no long")
    t = upsert.VersionedTable(spark, str(tmp_path / "t"))
    t.merge(df.where("line_no < 2"), ["msg_id", "topic_key"], "line_no")
    t.merge(df.where("line_no >= 2"), ["msg_id", "topic_key"], "line_no")
    assert sorted((r.topic_key or "", r.line_no, r.versions) for r in t.read().collect()) == [("", 2, 2), ("k", 3, 1)]


def test_heavy_hitters_bounds(spark):
    import random

    rnd = random.Random(7)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(6)
    n = len(words)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    est = {r.token: r.n_est for r in sketches.heavy_hitters(df, support=0.001, error=0.0005).collect()}
    for w, c in exact.items():
        if c > 0.001 * n:
            assert w in est
    for w, e in est.items():
        assert exact[w] >= 0.0005 * n and abs(exact[w] - e) <= 0.0005 * n


def test_prefix_max_matches_running_max(spark):
    from sentiframe.operators.ranking import exclusive_prefix_max

    import random

    rnd = random.Random(3)
    vals = [rnd.randint(0, 1000) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(vals)), "k long, v long").repartition(5)
    got = {r.k: r.p for r in exclusive_prefix_max(df, "k", "v", "p", buckets=16).collect()}
    best, want = None, {}
    for k, v in enumerate(vals):
        want[k] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_rank_with_ties(spark):
    df = spark.createDataFrame([("A", "r1", 0.5), ("A", "r2", 0.7), ("A", "r3", 0.5), ("B", "r4", 0.1)], "task string, run_id string, accuracy double")
    got = {r.run_id: r.rank for r in history.rank_desc(df, ["task"], "accuracy").collect()}
    assert got == {"r2": 1, "r1": 2, "r3": 2, "r4": 1}


def test_sorted_ranks_with_many_ties(spark, monkeypatch):
    from sentiframe.operators import ranking

    monkeypatch.setattr(ranking, "RANGE_ROWS", 90)
    rows = [(1 if i % 3 else i, f"t{(i * 37) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "n long, token string").repartition(7)
    ranked = ranking.rank_sorted(df, [F.desc("n"), F.asc("token")])
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 300
    expected = {token: k for k, (_, token) in enumerate(sorted((-n, token) for n, token in rows))}
    assert {r.token: r["rank"] for r in ranked.collect()} == expected
    assert ranking.rank_sorted(df.where("false"), ["n"]).count() == 0


def test_checkpointed_ranks_equal_plain_ranks_and_a_sort(spark):
    from sentiframe.operators.ranking import rank_by_numeric

    # Ties in the lead column, a negative value and several input partitions.
    rows = [(i, (i * 37) % 11 - 3, f"t{i % 5}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, lead long, tag string").repartition(7)
    plain = rank_by_numeric(df, "lead", ["lead", "id"], buckets=6)
    cut = rank_by_numeric(df, "lead", ["lead", "id"], buckets=6, checkpoint=True)
    a = {r.id: r["rank"] for r in plain.collect()}
    b = {r.id: r["rank"] for r in cut.collect()}
    expected = {i: k for k, (_, i) in enumerate(sorted((lead, i) for i, lead, _ in rows))}
    assert a == b == expected
