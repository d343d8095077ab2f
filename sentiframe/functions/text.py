"""Column expressions for message text.

Everything here is a built-in Spark expression, so it runs inside the JVM and
inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, marks and digits, or any other single
# character that is not white space.  ``(?U)`` makes ``\S`` follow Unicode
# white space rather than ASCII only.
TOKEN_PATTERN = r"(?U)[\p{L}\p{M}\p{N}]+|\S"

# Tokens removed after tokenising: the possessive piece and a bare apostrophe.
DROPPED_TOKENS = ("s", "'")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: str | Column) -> Column:
    """Lower-cased word and symbol tokens, before the possessive drop.

    ``lower`` uses Unicode full case mapping (final sigma, dotted capital I).
    Null text gives an empty array.
    """
    toks = F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def drop_tokens(tokens: str | Column, drop: Sequence[str] = DROPPED_TOKENS) -> Column:
    """Remove exactly the listed tokens, keeping order and repeats."""
    return F.filter(col_of(tokens), lambda t: ~t.isin(*drop))


def message_tokens(text: str | Column) -> Column:
    """The model tokens of a message: ``word_tokens`` then ``drop_tokens``."""
    return drop_tokens(word_tokens(text))


def whitespace_tokens(text: str | Column) -> Column:
    """Split on runs of white space; leading or trailing space gives no empty token."""
    t = col_of(text)
    parts = F.split(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""), r"(?U)\s+")
    return F.when(F.regexp_replace(t, r"(?U)\s+", "") == "", F.array().cast("array<string>")).otherwise(parts)


def label_index(sentiment: str | Column, classes: Sequence[str]) -> Column:
    """Exact, case-sensitive class name to its index; anything else is null."""
    s = col_of(sentiment)
    expr = None
    for i, name in enumerate(classes):
        expr = F.when(s == name, F.lit(i)) if expr is None else expr.when(s == name, F.lit(i))
    return expr.cast("int")


def topic_key(topic: str | Column) -> Column:
    """Topic with white space trimmed at both ends and lower-cased."""
    return F.lower(F.regexp_replace(col_of(topic), r"(?U)^\s+|\s+$", ""))


def model_text(topic: str | Column, text: str | Column) -> Column:
    """``topic + ' ' + text`` verbatim; null if either side is null."""
    return F.concat(col_of(topic), F.lit(" "), col_of(text))


def code_points(text: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(col_of(text))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))
