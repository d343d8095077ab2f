"""Normalisation of social-media text as ordered chains of regex rewrites.

The steps follow the order a message goes through: HTML references are
decoded, entities are masked with kind tags, styles are annotated before
lower-casing, contractions are expanded, and the text is tokenised keeping
tags, emoticons and censored words whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiframe.functions.text import col_of

# Entity kinds in the order they are masked: URLs and e-mails before user
# mentions, money and percents before plain numbers, and numbers last.
ENTITY_PATTERNS: tuple[tuple[str, str], ...] = (
    ("url", r"(?i)\b(?:https?://|www\.)[^\s<>\"]+"),
    ("email", r"(?i)\b[a-z0-9._%+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}\b"),
    ("percent", r"(?<![\w.])\d+(?:[.,]\d+)?\s?%"),
    ("money", r"[$€£¥]\s?\d+(?:[.,]\d+)*(?:\s?[kKmM]\b)?|\b\d+(?:[.,]\d+)*\s?(?:[$€£¥]|(?i:usd|eur|gbp)\b)"),
    ("phone", r"(?<![\w+])(?:\+?\d{1,3}[\s.-])?(?:\(\d{3}\)\s?|\d{3}[\s.-])\d{3}[\s.-]\d{4}\b"),
    ("user", r"(?<![A-Za-z0-9_.])@[A-Za-z0-9_]+"),
    ("time", r"(?i)\b\d{1,2}:\d{2}(?::\d{2})?(?:\s?[ap]\.?m\.?\b)?"),
    ("date", r"\b\d{4}-\d{1,2}-\d{1,2}\b|\b\d{1,2}/\d{1,2}/\d{2,4}\b|\b\d{1,2}\.\d{1,2}\.\d{4}\b"),
    ("number", r"(?<![\w<])[-+]?\d+(?:[.,]\d+)*\b"),
)
ENTITY_KINDS = tuple(k for k, _ in ENTITY_PATTERNS)

# Style annotations, applied in this order before lower-casing.
STYLE_KINDS = ("censored", "emphasis", "allcaps", "elongated", "repeated")

# Contractions and their expansions, irregular forms first.
CONTRACTIONS: tuple[tuple[str, str], ...] = (
    (r"(?i)\b(w)on['’]t\b", "$1ill not"),
    (r"(?i)\b(c)an['’]t\b", "$1an not"),
    (r"(?i)\b(s)han['’]t\b", "$1hall not"),
    (r"(?i)\b(a)in['’]t\b", "$1m not"),
    (r"(?i)\b(l)et['’]s\b", "$1et us"),
    (r"(?i)(\p{L})n['’]t\b", "$1 not"),
    (r"(?i)(\p{L})['’]re\b", "$1 are"),
    (r"(?i)(\p{L})['’]m\b", "$1 am"),
    (r"(?i)(\p{L})['’]ll\b", "$1 will"),
    (r"(?i)(\p{L})['’]ve\b", "$1 have"),
    (r"(?i)(\p{L})['’]d\b", "$1 would"),
)

# Emoticons recognised by the tokenizer without a dictionary: eyes, an
# optional nose, and a mouth; plus a few drawn ones.
EMOTICON_PATTERN = (
    r"(?:[<>]?[:;=8][\-o\*']?[\)\]\(\[dDpPoO/\\:\}\{@\|sS\*3])"
    r"|(?:[\)\]\(\[dDpP/\\:\}\{@\|][\-o\*']?[:;=8][<>]?)"
    r"|(?:</?3)|(?:\^_\^)|(?:-_-)|(?:T_T)|(?:o_O)|(?:[xX]D)|(?:(?<![\p{L}\p{N}])B-?\))"
)
TAG_PATTERN = r"</?[a-z_]+>"
CENSORED_PATTERN = r"\p{L}+\*+\p{L}+"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
PUNCT_RUN_PATTERN = r"([^\s\p{L}\p{M}\p{N}])\1*"


def mask_entities(text: str | Column, kinds: Iterable[str] = ENTITY_KINDS) -> Column:
    """Replace each enabled entity kind with ``<kind>``, in the fixed order."""
    wanted = set(kinds)
    out = col_of(text)
    for kind, pattern in ENTITY_PATTERNS:
        if kind in wanted:
            out = F.regexp_replace(out, pattern, f"<{kind}>")
    return out


def annotate_style(text: str | Column, kinds: Iterable[str] = STYLE_KINDS) -> Column:
    """Tag censored, emphasised, all-caps, elongated words and repeated punctuation."""
    wanted = set(kinds)
    out = col_of(text)
    if "censored" in wanted:
        out = F.regexp_replace(out, r"(?<![\p{L}*])(\p{L}+\*+\p{L}+)(?![\p{L}*])", "$1 <censored>")
    if "emphasis" in wanted:
        out = F.regexp_replace(out, r"(?<![\p{L}*])\*(\p{L}+)\*(?![\p{L}*])", "$1 <emphasis>")
    if "allcaps" in wanted:
        out = F.regexp_replace(out, r"(?<![\p{L}<])(\p{Lu}{2,})(?![\p{L}>])", "<allcaps> $1 </allcaps>")
    if "elongated" in wanted:
        out = F.regexp_replace(out, r"(?<![\p{L}<])(\p{L}*?)(\p{L})\2{2,}(\p{L}*)(?![\p{L}>])", "$1$2$2$3 <elongated>")
    if "repeated" in wanted:
        out = F.regexp_replace(out, r"([!?.,])\1+", " $1 <repeated> ")
    return out


def expand_contractions(text: str | Column) -> Column:
    out = col_of(text)
    for pattern, repl in CONTRACTIONS:
        out = F.regexp_replace(out, pattern, repl)
    return out


def social_token_pattern(emoticons: Sequence[str] = ()) -> str:
    """Tokens: tags, emoticons, censored words, words, or a run of one punctuation mark."""
    extra = "|".join(re.escape(e) for e in sorted(set(emoticons), key=len, reverse=True))
    emo = f"{extra}|{EMOTICON_PATTERN}" if extra else EMOTICON_PATTERN
    return f"(?U){TAG_PATTERN}|(?:{emo})(?![\\p{{L}}\\p{{N}}])|{CENSORED_PATTERN}|{WORD_PATTERN}|{PUNCT_RUN_PATTERN}"


def social_tokens(text: str | Column, emoticons: Sequence[str] = ()) -> Column:
    """Lower-cased social tokens; emoticons keep their case so dictionaries match them."""
    pattern = social_token_pattern(emoticons)
    emo_only = f"^(?:{'|'.join(re.escape(e) for e in emoticons) + '|' if emoticons else ''}{EMOTICON_PATTERN})$"
    toks = F.coalesce(F.regexp_extract_all(col_of(text), F.lit(pattern), 0), F.array().cast("array<string>"))
    return F.transform(toks, lambda t: F.when(t.rlike(emo_only), t).otherwise(F.lower(t)))
