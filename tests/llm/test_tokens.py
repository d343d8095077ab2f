"""Token counts, ids and decoded texts agree with the tokenizers library."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentiframe.llm.bpe import with_decoded_text, with_token_ids
from sentiframe.llm.token_count import with_token_counts
from sentiframe.llm.vocabulary import default_path

# Texts made up for the test, odd ones included.
TEXTS = [
    None, "", " \n\t ", "Hello World, it's 42 o'clock!!", "I'LL we'Re they'd  x'", "the " * 3000,
    "<|startoftext|>a photo<|endoftext|>of<|endoftext|", "<|STARTOFTEXT|>", "é É é ñandú ÀÉ Straße ΑΣ σς İstanbul",
    "a\x1cb\x1fc d\x85e\xa0f g᠎h​i\x00j", "日本語のテキスト 한국어 ½ ²³ ٣٤ Ⅷ", "🙂🙂👍🏽 ạ̀ 가", "z" * 30_000,
    "ab" * 4000, "!" * 250 + "...", "snake_case__x 3.14 1,000", "﻿start", "ͅx ǅ ŉ ﬁ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path())


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_and_ids_match_the_library(texts, library):
    df = with_token_counts(with_token_ids(texts))
    rows = with_decoded_text(df).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids, r.text[:50]
        assert r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_documents_match_the_library(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for r in with_token_counts(with_token_ids(docs)).select("text", "token_ids", "n_tokens").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)


def test_empty_table(texts):
    none = texts.filter(F.lit(False))
    assert with_decoded_text(with_token_ids(with_token_counts(none))).count() == 0
