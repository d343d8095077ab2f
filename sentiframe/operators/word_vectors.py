"""Word vectors from the words that stand near each other.

A skip-gram model factorises how much more often two words meet than by chance
(Levy and Goldberg, 2014).  Here that table is counted with Spark and factorised
with the words' vectors split over the cluster: neither vocabulary nor vectors
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.operators.factorisation import factorise
from sentiframe.operators.vocab import build_vocab, encode_tokens, token_frequencies
from sentiframe.session import checkpoint_root

#: Each round solves for all vectors at once, where gradient methods take small steps in every pass.
PASSES_PER_ROUND = 5
#: Root mean square of the vectors' values.
SPREAD = 0.3
#: Number of tokens up to which their totals are broadcast to the pairs.
MAX_BROADCAST_TOKENS = 4_000_000


def associations(ids: DataFrame, window: int = 5) -> DataFrame:
    """``(a, b, weight)``: positive pointwise mutual information of tokens at most ``window`` places apart.

    ``ids`` holds an array column of that name.  Near tokens count more: a pair
    ``k`` places apart counts ``window + 1 - k`` times.  Frequent contexts are
    damped by the power 3/4.
    """
    placed = ids.select("ids", F.posexplode("ids").alias("at", "a"))
    near = placed.select("a", F.posexplode(F.slice("ids", F.col("at") + 2, F.lit(window))).alias("gap", "b"))
    # Both directions of a pair have the same count, so each pair is counted once and then turned round.
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (window - F.col("gap")).alias("n"))
    once = near.groupBy("a", "b").agg(F.sum("n").alias("n"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", (2 * F.col("n")).alias("n")))).otherwise(
        F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    )
    pairs = once.select(F.inline(both))
    pairs = pairs.checkpoint()
    sums = pairs.groupBy("a").agg(F.sum("n").alias("n_a")).checkpoint()
    damped = F.pow("n_b", F.lit(0.75))
    contexts = sums.select(F.col("a").alias("b"), F.col("n_a").alias("n_b"))
    total, size = contexts.agg(F.sum(damped), F.count(F.lit(1))).first()
    total = total or 0.0
    if size <= MAX_BROADCAST_TOKENS:
        sums, contexts = F.broadcast(sums), F.broadcast(contexts)
    known = pairs.join(sums, "a").join(contexts, "b").withColumn("weight", F.log(F.col("n") * F.lit(total) / (F.col("n_a") * damped)))
    return known.where("weight > 0").select("a", "b", "weight")


def train_word_vectors(
    tokens: DataFrame, dim: int = 100, window: int = 5, min_count: int = 1, epochs: int = 100, seed: int = 0
) -> DataFrame:
    """``(token, n, vector)`` for every token seen at least ``min_count`` times.

    ``tokens`` is ``(row_id, tokens)``.  A token without any neighbour, or none
    that it meets more often than by chance, gets small values fixed by its
    spelling.  The result follows from data and ``seed``, not from the cluster.
    """
    checkpoint_root(tokens.sparkSession)
    vocab = build_vocab(token_frequencies(tokens).where(F.col("n") >= min_count)).select("token", "n", "token_id").checkpoint()
    pairs = associations(encode_tokens(tokens, vocab, vocab), window).checkpoint()
    own = F.transform(F.sequence(F.lit(1), F.lit(dim)), lambda i: (F.xxhash64("token", i, F.lit(seed)) / F.lit(2.0**63) * (SPREAD / 10)).cast("float"))
    if pairs.isEmpty():
        return vocab.select("token", "n", own.alias("vector"))
    cells = pairs.select((F.col("a") - 1).alias("row"), (F.col("b") - 1).alias("col"), "weight")
    learnt = factorise(cells, vocab.count(), dim, max(1, epochs // PASSES_PER_ROUND), seed)
    learnt = learnt.select((F.col("id") + 1).alias("token_id"), F.col("vector").alias("features"))
    square = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    scale = SPREAD / ((learnt.agg(F.avg(square)).first()[0] / dim) ** 0.5 or 1.0)
    scaled = F.transform("features", lambda x: (x * F.lit(scale)).cast("float"))
    vector = F.when(F.exists("features", lambda x: x != 0), scaled).otherwise(own)
    return vocab.join(learnt, "token_id", "left").select("token", "n", vector.alias("vector"))
