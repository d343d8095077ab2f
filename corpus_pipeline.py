"""From raw documents to training tokens, in five stages.

Quality filter, language filter, near-duplicate removal, mixing of sources to
their target weights, and byte-pair encoding.  Each stage takes the documents
that the one before it kept.  All but the last return the columns of
``documents``; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.llm.bpe import with_token_ids
from sentiframe.llm.language import UNDETERMINED, language_samples, with_language
from sentiframe.llm.mixture import draw_key, mixing_plan, quality_weight, with_taken, word_count
from sentiframe.llm.near_duplicates import near_duplicates
from sentiframe.llm.quality import fit_quality, with_quality_scores, with_text_stats
from sentiframe.llm.stored import few_or_shuffled, stored
from sentiframe.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of rejected than of accepted quality, by the labels in ``sf_dir``."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").distinct()
    stats = with_text_stats(docs.select("doc_id", "text")).drop("text")
    model = fit_quality(stats.join(labels, "doc_id"))
    return with_quality_scores(with_text_stats(docs, into="_stats"), model, "_stats", "_score").filter("_score >= 0.5").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those for which no labelled language is likelier than all others together."""
    found = with_language(docs, language_samples(docs), into="_language")
    known = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= 0.5)
    return found.filter(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Documents without an id, and those that share one with a different text,
    take a key beyond all ids from id and text.  Of rows that repeat both one
    stays.
    """
    said = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(said).alias("a"), F.max(said).alias("b")).filter("a != b and doc_id is not null")
    shared = few_or_shuffled(stored(shared.select(F.col("doc_id").alias("_shared")), "shared-ids"))
    own = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    keyed = docs.join(shared, F.col("doc_id") == F.col("_shared"), "left").withColumn("_key", F.when(F.col("_shared").isNull(), F.coalesce("doc_id", own)).otherwise(own))
    keyed = keyed.drop("_shared")
    groups = stored(near_duplicates(keyed, doc_id="_key"), "near-duplicates").withColumnRenamed("doc_id", "_key")
    dropped = stored(groups.filter("not kept").select("_key").distinct(), "dropped-ids")
    repeated = stored(groups.filter("kept").groupBy("_key").count().filter("count > 1").select("_key"), "repeated-ids")
    left = keyed.join(few_or_shuffled(dropped), "_key", "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    several = few_or_shuffled(repeated)
    first = F.row_number().over(Window.partitionBy("_key").orderBy("text"))
    one = left.join(several, "_key", "left_semi").withColumn("_first", first).filter("_first = 1")
    return left.join(several, "_key", "left_anti").select(docs.columns).unionByName(one.select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has about its target of words.

    A document at the cut of its source's order comes whole if at least half of it fits.
    """
    named = {"size": word_count(), "key": draw_key("doc_id", quality_weight())}
    sized = stored(docs.select("doc_id", "source", *[c.alias(n) for n, c in named.items()]), "document-sizes")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = with_taken(docs.select("doc_id", "source", *[c.alias(n) for n, c in named.items()], row), mixing_plan(sized))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    encoded = with_token_ids(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir``, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
