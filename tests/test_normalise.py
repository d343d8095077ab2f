"""Each normalisation kind on a case that changes and the chain end to end."""

import pytest

import oracle
from sentiframe.operators import lexicon
from sentiframe.operators.preprocess import preprocess

# Made-up social messages, for the test only.
CASES = [
    ("fish &amp; chips", "fish & chips"),
    ("see https://example.com/a?b=1", "see <url>"),
    ("@sam mail jo@example.com", "<user> mail <email>"),
    ("50% off $20 for 3", "<percent> off <money> for <number>"),
    ("call 202-555-0143", "call <phone>"),
    ("10:30 on 2024-01-05", "<time> on <date>"),
    ("#goodgame", "<hashtag> good game </hashtag>"),
    ("I am VERY glad", "i am <allcaps> very </allcaps> glad"),
    ("sooooo good", "soo <elongated> good"),
    ("yes!!! no!", "yes ! <repeated> no !"),
    ("a *great* day", "a great <emphasis> day"),
    ("oh d**n", "oh d**n <censored>"),
    ("we can't, they won't", "we can not , they will not"),
    ("won :) lost :(", "won <happy> lost <sad>"),
    ("the team's win", "the team win"),
    ("Été über", "été über"),
    ("plain words stay", "plain words stay"),
]


@pytest.fixture(scope="module")
def result(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "row_id long, text string")
    ws = spark.createDataFrame([("good", 500), ("game", 300), ("Game", 20), ("night", 200)], "word string, n long")
    emo = spark.createDataFrame([(":)", "<happy>"), (":(", "<sad>"), (":D", "<laugh>")], "emoticon string, tag string")
    out = preprocess(df, "row_id", "text", ws, emo)
    return {r.row_id: " ".join(r.tokens) for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(result, i):
    assert result[i] == CASES[i][1]


def test_every_emoticon_of_the_dictionary_gives_its_tag(spark):
    emo = spark.read.parquet(oracle.data_dir("sf0.001") + "/emoticon_map.parquet")
    pairs = [tuple(r) for r in emo.collect()]
    df = spark.createDataFrame([(i, f"well {face} ok") for i, (face, _) in enumerate(pairs)], "row_id long, text string")
    want = {i: ["well", tag, "ok"] for i, (_, tag) in enumerate(pairs)}
    assert {r.row_id: list(r.tokens) for r in preprocess(df, "row_id", "text", None, emo).collect()} == want


def test_large_dictionaries_give_the_same_tokens(spark, monkeypatch):
    # Made-up messages, one with an emoticon written onto a word.
    df = spark.createDataFrame([(1, "x B) y"), (2, "fine:) 8)"), (3, None)], "row_id long, text string")
    emo = spark.createDataFrame([("B)", "<happy>"), (":)", "<happy>"), ("8)", "<happy>")], "emoticon string, tag string")
    small = {r.row_id: list(r.tokens) for r in preprocess(df, "row_id", "text", None, emo).collect()}
    monkeypatch.setattr(lexicon, "MAX_LITERAL_DICTIONARY", 1)
    assert {r.row_id: list(r.tokens or []) for r in preprocess(df, "row_id", "text", None, emo).collect()} == small
    assert small == {1: ["x", "<happy>", "y"], 2: ["fine", "<happy>", "<happy>"], 3: []}


def test_null_and_empty_text(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "row_id long, text string")
    out = {r.row_id: list(r.tokens) for r in preprocess(df, "row_id", "text", None, None).collect()}
    assert out == {1: [], 2: []}


def test_segmentation_keeps_every_row_and_its_columns(spark):
    from sentiframe.operators.segment import segment_hashtags

    # Made-up messages: a null text, no hashtag, one hashtag, two, a bare '#', a repeated hashtag.
    rows = [(1, None, "a"), (2, "no tags here", "b"), (3, "#goodgame tonight", "c"),
            (4, "#goodnight and #goodgame", "d"), (5, "just # sign", "e"), (6, "#goodgame #goodgame", "f")]
    df = spark.createDataFrame(rows, "row_id long, text string, extra string")
    ws = spark.createDataFrame([("good", 500), ("game", 300), ("night", 200)], "word string, n long")
    out = segment_hashtags(df, "row_id", "text", ws)
    assert out.columns == df.columns
    got = {r.row_id: (r.text, r.extra) for r in out.collect()}
    assert out.count() == len(rows) and set(got) == {r[0] for r in rows}
    assert got[1] == (None, "a") and got[2] == ("no tags here", "b") and got[5] == ("just # sign", "e")
    assert got[3] == (" <hashtag> good game </hashtag>  tonight", "c")
    assert got[4][0] == " <hashtag> good night </hashtag>  and  <hashtag> good game </hashtag> "
    assert got[6][0] == " <hashtag> good game </hashtag>   <hashtag> good game </hashtag> "


def test_numeric_references_with_leading_zeros_and_byte_order_mark(spark):
    from pyspark.sql import functions as F

    from sentiframe.functions.html import decode_html

    # References made up for the test.
    df = spark.createDataFrame([("a&#65279;b &#000000065; &#x00000041; &#0; &#99999999;",)], "t string")
    assert df.select(decode_html(F.col("t"))).first()[0] == "a﻿b A A &#0; &#99999999;"
