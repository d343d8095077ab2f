"""Nearest rows by cosine similarity, computed in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
_STRIP = 512
_SCHEMA = "token string, neighbour string, similarity double"


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest_in_block(k: int):
    def run(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"token": [], "neighbour": [], "similarity": []})
        others = others.sort_values("token", ignore_index=True)
        names = others["token"].to_numpy()
        own = pd.Index(names).get_indexer(queries["token"])
        mine, theirs = _unit_rows(queries["vector"]), _unit_rows(others["vector"])
        found = []
        for start in range(0, len(mine), _STRIP):
            near = np.clip(np.round(mine[start:start + _STRIP] @ theirs.T, 6), -1, 1) + 0.0
            for i, row in enumerate(near, start):
                if own[i] >= 0:
                    row[own[i]] = -np.inf
                # All that reach the k-th similarity, so that ties go to the first tokens.
                least = np.partition(row, -k)[-k] if len(row) > k else -2.0
                at = np.flatnonzero(row >= max(least, -2.0))
                at = at[np.argsort(-row[at], kind="stable")][:k]
                found.append(pd.DataFrame({"token": queries["token"].iat[i], "neighbour": names[at], "similarity": row[at]}))
        return pd.concat(found, ignore_index=True)

    return run


def nearest_tokens(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(token, rank, neighbour, similarity)``: each token's ``k`` nearest others by cosine.

    Similarities are rounded to six decimals; ties go to the smaller token.
    Null and all-zero vectors take no part.  Tokens are cut into blocks of
    about ``block_rows``, and a task compares one block with another, so no
    task or broadcast holds the whole table, and only ``k`` rows per token and
    block are shuffled.
    """
    used = vectors.where(F.exists("vector", lambda x: x != 0)).groupBy("token").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-used.count() // block_rows))
    placed = used.withColumn("_own", F.pmod(F.xxhash64("token"), F.lit(blocks)).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = placed.select("token", "vector", F.col("_own").alias("left_block"), each.alias("right_block"))
    others = placed.select("token", "vector", F.col("_own").alias("right_block"), each.alias("left_block"))
    keys = ["left_block", "right_block"]
    near = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(_nearest_in_block(k), _SCHEMA)
    order = Window.partitionBy("token").orderBy(F.desc("similarity"), "neighbour")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "token", "rank", "neighbour", "similarity"
    )
