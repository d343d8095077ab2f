"""Physical plans: JVM-only jobs run no Python, and scans read only the columns they need."""

import os
import re

import pytest

from sentiframe.plans import corpus, evaluation, feeds, lexicon, profiles, splits

JVM_ONLY = [
    corpus.tokenize_messages, corpus.token_frequencies, corpus.build_vocab, corpus.encode_tokens,
    corpus.pad_sequences, corpus.embed_sequences, corpus.top_tokens_per_topic, profiles.late_landing_report,
    profiles.daily_sentiment_trend, splits.validation_split, splits.split_distribution, evaluation.roc_auc,
    evaluation.classification_report, evaluation.learning_curves, feeds.feed_file_report, lexicon.fix_html,
    lexicon.hashtag_counts, lexicon.replace_emoticons,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(evaluation.binary_metrics(spark, d))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas and all("line_no" not in s for s in schemas)
    assert "EqualTo(task,B)" in plan and "EqualTo(split,test)" in plan
    plan = _plan(corpus.token_frequencies(spark, d))
    assert set(re.findall(r"ReadSchema: struct<([^>]*)>", plan)) == {"line_no:bigint,text:string"}


def test_spread_shuffles_only_inputs_with_fewer_splits_than_cores(spark):
    from sentiframe.sources import tables

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    spread = tables.spread(one, "id")
    assert spread.rdd.getNumPartitions() == cores
    assert "hashpartitioning(id" in _plan(spread)
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(100).repartition(cores)
    assert tables.spread(many, "id") is many


def test_encoding_broadcasts_the_vocabulary_only_within_its_bound(spark):
    from sentiframe.operators import vocab

    tokens = spark.createDataFrame(
        [(1, ["a", "b", "zz", "a"]), (2, []), (3, None), (4, ["b"])], "row_id long, tokens array<string>"
    )
    v = spark.createDataFrame([("a", 1), ("b", 2), ("zz", 3)], "token string, token_id long")
    vectors = spark.createDataFrame([("a",), ("b",)], "token string")
    small = vocab.encode_tokens(tokens, v, vectors)
    assert "BroadcastHashJoin" in _plan(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = vocab.encode_tokens(tokens, v, vectors, max_broadcast_bytes=0)
        large.collect()
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        got = {r.row_id: (list(r.ids), r.n_tokens, r.dropped) for r in large.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == {r.row_id: (list(r.ids), r.n_tokens, r.dropped) for r in small.collect()}
    assert got[1] == ([1, 2, 1], 4, 1) and got[2] == ([], 0, 0) and got[4] == ([2], 1, 0)


def test_lookup_broadcasts_the_vector_table_only_within_its_bound(spark):
    from sentiframe.operators import embeddings

    padded = spark.createDataFrame([(1, [0, 0, 2, 1]), (2, [0, 0, 0, 0]), (3, [2, 2, 2, 2])], "row_id long, seq array<bigint>")
    table = spark.createDataFrame(
        [(0, [0.0, 0.0]), (1, [1.0, 0.5]), (2, [0.25, 2.0])], "token_id long, vector array<float>"
    )

    def rows(df):
        return sorted((r.row_id, r.pos, r.token_id, tuple(r.vector)) for r in df.collect())

    small = embeddings.embed_sequences(padded, table, 2)
    assert "BroadcastHashJoin" in _plan(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = embeddings.embed_sequences(padded, table, 2, max_broadcast_bytes=0)
        got = rows(large)
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == rows(small) and len(got) == 12
    assert (1, 3, 1, (1.0, 0.5)) in got and (2, 0, 0, (0.0, 0.0)) in got


def test_equal_vectors_stand_together(spark):
    from pyspark.sql import functions as F

    from sentiframe.operators import embeddings

    padded = spark.createDataFrame([(i, [0, 1 + i % 7, 1 + i % 5]) for i in range(400)], "row_id long, seq array<long>").coalesce(1)
    table = spark.createDataFrame([(i, [float(i), 0.5]) for i in range(8)], "token_id long, vector array<float>")
    rows = embeddings.embed_sequences(padded, table, 2).withColumn("part", F.spark_partition_id()).collect()
    runs = sum(a.token_id != b.token_id for a, b in zip(rows, rows[1:]))
    assert len(rows) == 1200 and runs < 8 * len({r.part for r in rows})
