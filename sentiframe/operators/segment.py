"""Hashtag segmentation with corpus word statistics, as Spark jobs.

Each distinct hashtag body is split into the cheapest sequence of pieces,
where a known word costs ``ln(N / n)`` (its unigram surprise) and an unknown
piece of length ``L`` costs ``ln(N / 10) + L ln 10``, the usual unigram rule
for unseen words.  Pieces that are dictionary words are found by a join of
the exploded candidate pieces with the word table; pieces longer than the
longest dictionary word are never words, and unknown pieces of any length
are covered exactly by a running minimum in the dynamic programme.  The
programme itself is an ``aggregate`` fold over positions, evaluated in the
JVM.  Only distinct hashtags are segmented; rows are rewritten by joining
their pieces back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.functions.text import col_of

PIECES_PATTERN = r"(?<![\p{L}\p{N}_])#[\p{L}\p{N}_]+|[^#]+|#"


def word_costs(word_stats: DataFrame) -> tuple[DataFrame, float, int]:
    """``(word, cost)`` over lower-cased words, the corpus total and the longest word."""
    lw = word_stats.groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    stats = lw.agg(F.sum("n").alias("total"), F.max(F.char_length("word")).alias("longest")).collect()[0]
    total = float(stats.total or 1)
    longest = int(stats.longest or 1)
    return lw.select("word", (F.lit(math.log(total)) - F.ln("n")).alias("cost")), total, longest


def _dp_expr(u0: float, u1: float) -> str:
    inf = "CAST('Infinity' AS DOUBLE)"
    known = (
        f"aggregate(coalesce(m[j], CAST(array() AS array<struct<i:int,cost:double>>)), "
        f"named_struct('c', {inf}, 'i', -1), "
        f"(a, p) -> IF(acc.best[p.i] + p.cost < a.c, named_struct('c', acc.best[p.i] + p.cost, 'i', p.i), a))"
    )
    step = (
        f"aggregate(array({known}), acc, (acc2, kb) -> "
        f"aggregate(array(IF(kb.c <= {u0} + {u1} * j + acc2.mval, named_struct('c', kb.c, 'i', kb.i), "
        f"named_struct('c', {u0} + {u1} * j + acc2.mval, 'i', acc2.marg))), acc2, (acc3, ch) -> "
        f"named_struct('best', concat(acc3.best, array(ch.c)), 'back', concat(acc3.back, array(ch.i)), "
        f"'mval', IF(ch.c - {u1} * j < acc3.mval, ch.c - {u1} * j, acc3.mval), "
        f"'marg', IF(ch.c - {u1} * j < acc3.mval, j, acc3.marg))))"
    )
    init = "named_struct('best', array(CAST(0 AS DOUBLE)), 'back', array(0), 'mval', CAST(0 AS DOUBLE), 'marg', 0)"
    return f"aggregate(sequence(1, L), {init}, (acc, j) -> {step})"


_BACKTRACK = (
    "aggregate(sequence(1, L), named_struct('pos', L, 'cuts', CAST(array() AS array<int>)), "
    "(acc, k) -> IF(acc.pos > 0, named_struct('pos', dp.back[acc.pos], 'cuts', concat(array(acc.pos), acc.cuts)), acc)).cuts"
)


def segment_bodies(bodies: DataFrame, word_stats: DataFrame) -> DataFrame:
    """``(body, words)``: the cheapest split of each distinct lower-case hashtag body."""
    costs, total, longest = word_costs(word_stats)
    u1 = math.log(10.0)
    u0 = math.log(total) - u1
    b = bodies.select("body").distinct().withColumn("L", F.char_length("body").cast("int"))
    starts = b.select("body", "L", F.explode(F.sequence(F.lit(0), F.col("L") - 1)).alias("i"))
    cands = starts.select(
        "body", "i", F.explode(F.sequence(F.col("i") + 1, F.least(F.col("i") + longest, F.col("L")))).alias("j")
    ).withColumn("word", F.expr("substring(body, i + 1, j - i)"))
    known = cands.join(costs, "word")
    by_end = known.groupBy("body", "j").agg(
        F.collect_list(F.struct(F.col("i").cast("int").alias("i"), F.col("cost").cast("double").alias("cost"))).alias("ends")
    )
    maps = by_end.groupBy("body").agg(F.map_from_entries(F.collect_list(F.struct(F.col("j").cast("int"), "ends"))).alias("m"))
    solved = b.join(maps, "body", "left").withColumn("dp", F.expr(_dp_expr(u0, u1)))
    cut = solved.withColumn("cuts", F.expr(_BACKTRACK))
    words = F.expr(
        "transform(sequence(1, size(cuts)), k -> substring(body, "
        "IF(k = 1, 0, cuts[k - 2]) + 1, cuts[k - 1] - IF(k = 1, 0, cuts[k - 2])))"
    )
    return cut.select("body", words.alias("words"))


def segment_hashtags(df: DataFrame, id_col: str, text_col: str, word_stats: DataFrame) -> DataFrame:
    """Rewrite every hashtag in ``text_col`` as ``<hashtag> w1 w2 </hashtag>``.

    ``id_col`` identifies a row.  Rows without a hashtag pass through without
    a shuffle; the others are cut into pieces, hashtag pieces are joined to
    their segmentation, the pieces are re-assembled in order, and the two sets
    of rows are unioned.
    """
    has = F.coalesce(col_of(text_col).rlike(r"(?<![\p{L}\p{N}_])#[\p{L}\p{N}_]"), F.lit(False))
    tagged_rows = df.where(has)
    pieces = tagged_rows.select(
        id_col, F.posexplode(F.regexp_extract_all(col_of(text_col), F.lit(PIECES_PATTERN), 0)).alias("pos", "piece")
    )
    tagged = pieces.withColumn(
        "body", F.when(F.col("piece").startswith("#") & (F.char_length("piece") > 1), F.lower(F.expr("substring(piece, 2)")))
    )
    seg = segment_bodies(tagged.where(F.col("body").isNotNull()), word_stats)
    # Plain pieces, which have no body, stay out of the join: as a null key they would all meet in one task.
    plain = tagged.where(F.col("body").isNull())
    found = tagged.where(F.col("body").isNotNull()).join(seg, "body", "left")
    joined = found.unionByName(plain, allowMissingColumns=True).withColumn(
        "out",
        F.when(F.col("words").isNotNull(), F.concat(F.lit(" <hashtag> "), F.array_join("words", " "), F.lit(" </hashtag> "))).otherwise(F.col("piece")),
    )
    rebuilt = joined.groupBy(id_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "out"))), lambda s: s["out"]), "").alias("_seg")
    )
    rewritten = tagged_rows.join(rebuilt, id_col, "left").withColumn(text_col, F.coalesce("_seg", col_of(text_col)))
    return df.where(~has).unionByName(rewritten.select(*df.columns))
