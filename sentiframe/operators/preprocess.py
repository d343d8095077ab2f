"""Raw message text to model tokens: the full normalisation chain.

Steps, in order: HTML references, dictionary replacement of emoticons that
stand alone, entity masks, hashtag segmentation, style tags, contractions,
social tokenising, replacement of emoticons written onto a word, and the
possessive drop.  Emoticons come first so that masks and style tags don't
break those with digits or capitals, such as ``8)`` and ``XD``.  All but
segmentation and replacement are column expressions over one row; those two
are joins with small tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.functions import normalise
from sentiframe.functions.html import decode_html
from sentiframe.functions.text import DROPPED_TOKENS, drop_tokens, whitespace_tokens
from sentiframe.operators import lexicon, segment


@dataclass(frozen=True)
class NormaliseConfig:
    fix_html: bool = True
    mask: tuple[str, ...] = normalise.ENTITY_KINDS
    unpack_hashtags: bool = True
    annotate: tuple[str, ...] = normalise.STYLE_KINDS
    unpack_contractions: bool = True
    dropped: tuple[str, ...] = field(default=DROPPED_TOKENS)


def replace_lone_emoticons(df: DataFrame, id_col: str, text_col: str, emoticons: DataFrame) -> DataFrame:
    """``text_col`` with every emoticon between white space replaced by its tag, and single spaces."""
    words = df.withColumn("_words", whitespace_tokens(text_col))
    replaced = lexicon.replace_tokens(words, id_col, "_words", emoticons, "emoticon", "tag")
    return replaced.withColumn(text_col, F.array_join("replaced_tokens", " ")).select(df.columns)


def normalise_text(
    df: DataFrame,
    id_col: str,
    text_col: str,
    word_stats: DataFrame | None,
    emoticons: DataFrame | None = None,
    config: NormaliseConfig = NormaliseConfig(),
) -> DataFrame:
    """``text_col`` rewritten by every text step before tokenising."""
    out = df
    if config.fix_html:
        out = out.withColumn(text_col, decode_html(text_col))
    if emoticons is not None:
        out = replace_lone_emoticons(out, id_col, text_col, emoticons)
    if config.mask:
        out = out.withColumn(text_col, normalise.mask_entities(text_col, config.mask))
    if config.unpack_hashtags and word_stats is not None:
        out = segment.segment_hashtags(out, id_col, text_col, word_stats)
    if config.annotate:
        out = out.withColumn(text_col, normalise.annotate_style(text_col, config.annotate))
    if config.unpack_contractions:
        out = out.withColumn(text_col, normalise.expand_contractions(text_col))
    return out


def preprocess(
    df: DataFrame,
    id_col: str,
    text_col: str,
    word_stats: DataFrame | None,
    emoticons: DataFrame | None,
    config: NormaliseConfig = NormaliseConfig(),
) -> DataFrame:
    """``(id_col, tokens)``: the model tokens of every row, one output row per input row."""
    text = normalise_text(df.select(id_col, text_col), id_col, text_col, word_stats, emoticons, config)
    toks = text.select(id_col, normalise.social_tokens(text_col).alias("_toks"))
    if emoticons is not None:
        toks = lexicon.replace_tokens(toks, id_col, "_toks", emoticons, "emoticon", "tag").withColumn("_toks", F.col("replaced_tokens"))
    return toks.select(id_col, drop_tokens("_toks", config.dropped).alias("tokens"))
