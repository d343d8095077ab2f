"""Mixing sources to target weights by weighted sampling without replacement.

A source's target is a number of words.  Whole epochs of the source come first;
what is left of the target is drawn from one more epoch in random order, where
a document's key is exponentially distributed with its quality as the rate, so
that better documents tend to come early.  The order is cut where the running
sum of words reaches the target.

That cut is one key per source, and each document finds its share by comparing
its own key with it.  So texts are never sorted or shuffled, and the running sum
is taken over ranges of keys first and within a single range of each source then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.llm.stored import stored

#: No document is taken more often than this.
EPOCHS = 3
_RANGE_ROWS = 1000


def word_count(text: str = "text") -> Column:
    """Words of a text column, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str = "text") -> Column:
    """From 0.05 to 1.05, the share of a text's characters that are letters or white space."""
    rest = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(1.05 - rest / F.nullif(F.length(text), F.lit(0)), F.lit(0.05))


def draw_key(doc_id: str, weight: str | Column, seed: int = 0) -> Column:
    """An exponential random number with rate ``weight``, fixed by the document's id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / (F.col(weight) if isinstance(weight, str) else weight)


def mixing_plan(sized: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``epochs`` and the cut of the order in one epoch more.

    ``sized`` holds ``doc_id``, ``source``, ``size`` and ``key`` of each
    document and is read several times.  Sources by code point, null last,
    weigh 1, 2, 3, repeating.  Their targets share the words of all documents;
    none exceeds ``EPOCHS`` times its source, and what it can't take goes to
    the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("place", place).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    # Sources fill up in the order of room per weight.  The level, words per weight if all earlier ones are full,
    # rises up to the first source that has room for its share, and falls from there on.
    full = EPOCHS * F.col("source_size")
    everything = Window.partitionBy(F.lit(0))  # one row per source
    filling = everything.orderBy(full / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sources = sources.withColumn("level", left / weights)
    level = F.max("level").over(everything)
    sources = sources.withColumn("target", F.least(full.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = sources.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    sources = stored(sources.drop("weight", "level"), "mixing-targets")

    # exp(-key) falls evenly from 1 to 0 for documents of weight 1, so equal steps of it hold about as many documents.
    ranges = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n") / _RANGE_ROWS))
    placed = _with_source(sized, sources.select("source", "place", "n", "rest").filter("rest > 0"), "inner").withColumn("range", ranges)
    sums = placed.groupBy("place", "rest", "range").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("place").orderBy("range"))
    reached = sums.withColumn("start", so_far - F.col("words")).filter("start < rest and start + words >= rest")
    inside = placed.join(reached.select("place", "range", "start"), ["place", "range"])
    alike = inside.groupBy("place", "rest", "start", _order().alias("cut")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    so_far = F.col("start") + F.sum("words").over(Window.partitionBy("place").orderBy("cut"))
    last = alike.withColumn("until", so_far).filter("until - words < rest and until >= rest").select(
        "place", "cut", F.floor((F.col("rest") - F.col("until") + F.col("words")) / F.col("rows")).alias("cut_words")
    )
    plan = sources.join(last, "place", "left").select("source", "source_size", "target", "epochs", "cut", "cut_words")
    return stored(plan, "mixing-plan")


def _order() -> Column:
    """A document's place in its source's order; equal only for rows that are alike."""
    return F.struct("key", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "size")


def _with_source(df: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    named = sources.withColumnRenamed("source", "_source")
    return df.join(named, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def with_taken(df: DataFrame, plan: DataFrame) -> DataFrame:
    """``df``, which has the columns of ``mixing_plan``'s input, with the plan's columns and the words ``taken``.

    A document without words gives none.  The one at the cut gives the words
    that are missing; rows alike there share them.
    """
    order, cut = _order(), F.col("cut")
    extra = F.when(cut.isNull() | (order > cut), F.lit(0)).when(order < cut, F.col("size")).otherwise(F.col("cut_words"))
    return _with_source(df, plan, "left").withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long"))
