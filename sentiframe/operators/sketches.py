"""Approximate corpus statistics for corpora too large for exact counts.

``heavy_hitters`` is a Misra-Gries summary per partition (Misra and Gries,
1982; mergeable as shown by Agarwal et al., 2012): each task keeps at most
``k`` counters over its token batches, the summaries are summed by token in
one small shuffle, and every estimate undercounts by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.session import python_tasks


def _misra_gries(k: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf["token"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"token": summary.index.astype(object), "n": summary.values.astype("int64")})
        yield pd.DataFrame({"token": [None], "n": [total]})

    return summarize


def heavy_hitters(tokens: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Tokens whose share of all occurrences may exceed ``support``, with estimates.

    ``tokens`` has one row per occurrence in a string column ``token``.  With
    ``k = ceil(2 / error)`` counters the estimate is within ``error * N / 2``
    below the true count, and the cut at ``support - error / 2`` keeps every
    token above ``support`` and none below ``support - error``.
    """
    python_tasks(tokens.sparkSession)
    k = math.ceil(2 / error)
    summaries = tokens.select("token").mapInPandas(_misra_gries(k), "token string, n long")
    merged = summaries.groupBy("token").agg(F.sum("n").alias("n_est"))
    total = merged.where(F.col("token").isNull()).select(F.col("n_est").alias("_total"), F.lit(1).alias("_k"))
    est = merged.where(F.col("token").isNotNull()).withColumn("_k", F.lit(1))
    cut = support - error / 2
    return (
        est.join(F.broadcast(total), "_k")  # one row
        .where(F.col("n_est") >= F.col("_total") * cut)
        .select("token", F.col("n_est").cast("long").alias("n_est"))
    )


def approx_distinct(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count and exact occurrence count of ``token``."""
    return tokens.agg(
        F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"),
        F.count("token").alias("tokens"),
    )
