"""Places of known phrases equal those of a direct search; usual notices are named, also with changed words."""

import os
import re

from sentiframe.llm.licences import PHRASES, with_licences

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def check(df):
    rows = with_licences(df).collect()
    for r in rows:
        assert tuple(r.licence)[:5] == direct(r.text)
        assert set(r.licence.base_labels.split(",")) <= {"", *r.licence.labels.split(",")} and 0 <= r.licence.score <= 1
        assert (r.licence.score > 0) == (r.licence.labels != "")
    return rows


def test_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        rows = check(spark.read.parquet(os.path.join(data_root, name, "documents.parquet")))
        assert any(r.licence.n_base for r in rows)


def test_notices(spark):
    # Texts made up for the test.
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this thing": "mit",
        "Redistribution and use in source and binary forms, with or without changes, are permitted": "bsd",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "licensed under the GNU General Public Licence": "gpl",
        "redistribution in binary source forms": "",
        "MIT License MIT license apache\nLICENSE cc-by cc cc by": "apache,cc-by,mit",
        "mit " * 50_000 + "license": "mit",
        "K CC BY": "",
        "license": "",
        "": "",
        None: "",
    }
    df = spark.createDataFrame([(t, "own", 0) for t in texts] * 2, "text string, licence string, start int")
    got = check(df)
    assert len(got) == 2 * len(texts)
    for r in got:
        assert r.licence.labels == texts[r.text]
    assert check(df.filter("false")) == []
    assert {r.licence.labels for r in check(df.filter("text = 'license' or text is null"))} == {""}
