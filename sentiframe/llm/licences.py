"""Licence notices in texts, found by their rarest words.

Each known statement is a sequence of words with a key phrase that it must
contain.  A first reading counts in how many texts each of these words occurs.
The second looks up only the rarest words of each statement: where one stands in
a text, its place in the statement tells where the statement would begin.  The
key phrase is then checked at its place, and the rest gives the score.  So
common words such as "the" are never looked up, and a notice with a few changed
words is still found.

Everything about a text is computed within its row; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wording of notices, with the licence and the key phrase that must not be missing.
STATEMENTS = (
    ("gpl", "gnu general public", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public", "under the terms of the gnu affero general public license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0", "licensed under cc0 1 0 universal"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
)

#: Rarest words of a statement that are looked up; each phrase has one, as all of its words must be there.
_LOOKED_UP = 3


def text_words(text: str = "text") -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, ASCII capitals made small; none for null."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(small, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many texts each word of the known phrases and statements occurs: one number per such word."""
    known = sorted({w for s in (*PHRASES, *(x[2] for x in STATEMENTS)) for w in s.split()})
    found = docs.select(F.explode(F.array_intersect(text_words(text), _strings(known))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def with_licences(docs: DataFrame, text: str = "text", into: str = "licence", frequencies: Mapping[str, int] | None = None) -> DataFrame:
    """``docs`` with a struct column ``into`` about the licences that each text names.

    ``n_words``; ``n_base`` places of the known phrases, with the first and the
    last word at which one begins, counted from 0; ``base_labels`` of these
    phrases; ``labels``, which adds those of the statements; and ``score``, the
    largest share of a statement's words that stand in place, where a phrase by
    itself gives a half.  Labels are sorted and joined by commas.

    A text that is null, empty or names no licence has no places, empty labels
    and score 0.  ``frequencies`` are counted from ``docs`` unless given.  An
    existing column ``into`` is replaced.
    """
    frequencies = document_frequencies(docs, text) if frequencies is None else frequencies
    notices = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()] + [(*s, False) for s in STATEMENTS]
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, (_, _, wording, base) in enumerate(notices):
        words = wording.split()
        if base and not all(frequencies.get(w) for w in words):
            continue
        rarest = sorted((w for w in set(words) if frequencies.get(w)), key=lambda w: (frequencies[w], w))
        for word in rarest[: 1 if base else _LOOKED_UP]:
            postings.setdefault(word, []).extend((number, i) for i, w in enumerate(words) if w == word)
    if not postings:  # none of the words occurs anywhere
        return docs.withColumn(into, _summary(F.size(text_words(text)), F.array().cast(_PLACES)))

    # A notice and the word at which it begins are one number, as Spark drops repeated numbers faster than structs.
    many = F.lit(len(notices)).cast("long")
    index = F.create_map(*[x for w, found in postings.items() for x in (F.lit(w), F.array(*[F.lit(n - at * len(notices)) for n, at in found]))])
    known = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.lit(base).alias("base"),
                _strings(wording.split()).alias("words"),
                _strings(key.split()).alias("key"),
                F.lit(f" {wording} ".split(f" {key} ")[0].count(" ")).alias("key_at"),
            )
            for label, key, wording, base in notices
        ]
    )
    words = F.col("_words")
    notice = lambda p: F.get(known, F.pmod(p, many).cast("int"))
    start = lambda p: F.floor(p / many).cast("int")
    in_place = lambda expected, begin: F.size(F.filter(expected, lambda w, i: F.get(words, begin + i).eqNullSafe(w)))
    rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*postings), i)), lambda i: i.isNotNull())
    begins = F.flatten(F.transform(rare, lambda i: F.transform(index[F.get(words, i)], lambda p: p + i * many)))
    whole = lambda p: in_place(notice(p)["key"], start(p) + notice(p)["key_at"]) == F.size(notice(p)["key"])
    places = F.array_distinct(F.filter(begins, whole))
    found = F.transform(
        places,
        lambda p: F.struct(
            notice(p)["label"].alias("label"),
            notice(p)["base"].alias("base"),
            start(p).cast("long").alias("start"),
            F.when(notice(p)["base"], 0.5).otherwise(in_place(notice(p)["words"], start(p)) / F.size(notice(p)["words"])).alias("share"),
        ),
    )
    read = docs.drop(into).withColumn("_words", text_words(text)).withColumn("_found", found.cast(_PLACES))
    return read.withColumn(into, _summary(F.size("_words"), F.col("_found"))).drop("_words", "_found")


_PLACES = "array<struct<label:string,base:boolean,start:long,share:double>>"


def _summary(n_words: Column, found: Column) -> Column:
    base = F.filter(found, lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return F.struct(
        n_words.cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(found["share"]), F.lit(0.0)).alias("score"),
    )
