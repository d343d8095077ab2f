"""Lexical profiles: hashtags, mentions and emoticons, and dictionary replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.functions.text import col_of, whitespace_tokens

# '#' at the start or after a character that is not a letter, digit or '_',
# followed by a maximal run of letters, digits and underscores.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
# '@' at the start or after a character that is not an ASCII word character or
# '.', so e-mail addresses do not count, followed by ASCII word characters.
MENTION_PATTERN = r"(?<![A-Za-z0-9_.])@([A-Za-z0-9_]+)"

# Dictionaries up to this many entries are inlined as a map literal; larger
# ones are joined token by token instead.
MAX_LITERAL_DICTIONARY = 10000


def hashtags(text: str | Column) -> Column:
    """Lower-cased hashtag bodies of a text, in order, repeats kept."""
    runs = F.regexp_extract_all(col_of(text), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")), lambda r: F.lower(r))


def mentions(text: str | Column) -> Column:
    runs = F.regexp_extract_all(col_of(text), F.lit(MENTION_PATTERN), 1)
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")), lambda r: F.lower(r))


def dictionary_map(dictionary: DataFrame, key: str, value: str) -> Column | None:
    """The dictionary as a map literal when its size is within the literal limit."""
    pairs = dictionary.select(key, value).limit(MAX_LITERAL_DICTIONARY + 1).collect()
    if len(pairs) > MAX_LITERAL_DICTIONARY:
        return None
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for r in pairs for x in (r[0], r[1])])


def replace_tokens(df: DataFrame, id_col: str, tokens_col: str, dictionary: DataFrame, key: str, value: str) -> DataFrame:
    """Whole-token dictionary replacement: adds ``replaced_tokens`` and ``replaced``.

    Small dictionaries become a map literal applied by ``transform``; large
    ones are joined to the exploded tokens and the rows re-assembled in order.
    """
    m = dictionary_map(dictionary, key, value)
    if m is not None:
        out = df.withColumn("replaced_tokens", F.transform(tokens_col, lambda t: F.coalesce(F.try_element_at(m, t), t)))
        return out.withColumn(
            "replaced", F.size(F.filter(tokens_col, lambda t: F.try_element_at(m, t).isNotNull())).cast("int")
        )
    d = dictionary.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    cells = df.select(id_col, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    j = cells.join(d, cells["_tok"] == d["_k"], "left")
    grouped = j.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.when(F.col("_tok").isNotNull(), F.struct("_pos", F.coalesce("_v", "_tok").alias("t"))))).alias("_p"),
        F.count("_v").cast("int").alias("replaced"),
    )
    fixed = grouped.select(id_col, F.transform("_p", lambda p: p["t"]).alias("replaced_tokens"), "replaced")
    return df.join(fixed, id_col, "left")


def emoticon_tags(df: DataFrame, text_col: str, emoticons: DataFrame) -> DataFrame:
    """Whitespace tokens of ``text_col`` that equal an emoticon, as ``tag`` rows."""
    toks = df.select("*", F.explode(whitespace_tokens(text_col)).alias("_tok"))
    e = emoticons.select(F.col("emoticon").alias("_tok"), "tag")
    return toks.join(e, "_tok")
