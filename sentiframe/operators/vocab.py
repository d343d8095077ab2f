"""Token statistics, vocabulary and id encoding.

Token tables are exploded as ``(row_id, pos, token)`` and aggregated by
token, so Spark combines repeats map-side before the shuffle; a hot token
such as ``.`` never reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.functions.arrays import pad_sequence
from sentiframe.functions.text import message_tokens
from sentiframe.operators.ranking import rank_by_numeric

# The kept vocabulary is broadcast to the encoding join up to this measured size
# (token bytes plus a fixed cost per entry); larger vocabularies are joined by a
# shuffle on the token, where AQE splits hot tokens.
MAX_BROADCAST_VOCAB_BYTES = 256 * 1024 * 1024
_ENTRY_OVERHEAD_BYTES = 48

# Positions are packed below the row id in one decimal so that the least
# (row, position) pair is a plain ``min`` and the aggregate stays hash-based.
_POS_SPAN = 2**31


def tokenized(df: DataFrame, text_col: str = "text", id_col: str = "line_no") -> DataFrame:
    """``(row_id, tokens)`` with the message tokens of ``text_col``."""
    return df.select(F.col(id_col).alias("row_id"), message_tokens(text_col).alias("tokens"))


def _first_key(row_id: Column, pos: Column) -> Column:
    return row_id.cast("decimal(20,0)") * F.lit(_POS_SPAN).cast("decimal(11,0)") + pos.cast("decimal(11,0)")


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of every token and where it first appears.

    Input ``(row_id, tokens)``; output ``(token, n, first_row, first_pos)``.
    """
    exploded = tokens.select("row_id", F.posexplode("tokens").alias("pos", "token"))
    agg = exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_first_key(F.col("row_id"), F.col("pos"))).alias("_first"),
    )
    span = F.lit(_POS_SPAN).cast("decimal(11,0)")
    first_row = F.floor(F.col("_first") / span).cast("long")
    return agg.select(
        "token",
        "n",
        first_row.alias("first_row"),
        (F.col("_first") - first_row.cast("decimal(20,0)") * span).cast("int").alias("first_pos"),
    )


def corpus_stats(tokens: DataFrame) -> DataFrame:
    """Rows, total tokens, distinct tokens and rows with no tokens."""
    per_row = tokens.select(F.size("tokens").alias("k"))
    rows = per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("tokens"),
        F.count_if(F.col("k") == 0).alias("empty_rows"),
    )
    distinct = token_frequencies(tokens).agg(F.count(F.lit(1)).alias("distinct_tokens"))
    # Both sides are single-row aggregates; the join key is a constant.
    return (
        rows.withColumn("_k", F.lit(1))
        .join(distinct.withColumn("_k", F.lit(1)), "_k")
        .select("rows", "tokens", "distinct_tokens", "empty_rows")
    )


def top_tokens(freqs: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the token seen first."""
    top = freqs.orderBy(F.desc("n"), "first_row", "first_pos").limit(k)
    order = Window.orderBy(F.desc("n"), "first_row", "first_pos")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "token", "n")


def build_vocab(freqs: DataFrame) -> DataFrame:
    """Dense ids 1..V in order of first appearance; id 0 is left for padding.

    Output ``(token, token_id, n, first_row, first_pos)``.  The frequencies
    are checkpointed once, so the corpus is tokenised by one pass only.
    """
    ranked = rank_by_numeric(freqs, "first_row", ["first_row", "first_pos"], rank_col="_r", checkpoint=True)
    return ranked.select("token", (F.col("_r") + 1).alias("token_id"), "n", "first_row", "first_pos")


def vocab_bytes(kept: DataFrame) -> int:
    """Measured size of a ``(token, token_id)`` table: token bytes plus a cost per entry."""
    row = kept.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("token")).alias("b")).collect()[0]
    return int(row.b or 0) + _ENTRY_OVERHEAD_BYTES * int(row.n)


def encode_tokens(
    tokens: DataFrame, vocab: DataFrame, vectors: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_VOCAB_BYTES
) -> DataFrame:
    """Token ids of every row in order, leaving out tokens with no word vector.

    ``vocab`` is ``(token, token_id)``; ``vectors`` needs only ``token``.
    Output ``(row_id, ids, n_tokens, dropped)``; rows without tokens keep an
    empty ``ids``.  The kept vocabulary is measured: within
    ``max_broadcast_bytes`` it is broadcast, so token occurrences are never
    shuffled by token; beyond it the join shuffles by token.  Either way one
    shuffle by ``row_id`` regroups the ids.
    """
    kept = vocab.select("token", "token_id").join(vectors.select("token"), "token", "left_semi")
    if vocab_bytes(kept) <= max_broadcast_bytes:
        kept = F.broadcast(kept)
    exploded = tokens.select("row_id", F.posexplode_outer("tokens").alias("pos", "token"))
    joined = exploded.join(kept, "token", "left")
    grouped = joined.groupBy("row_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id")))
        ).alias("_pairs"),
        F.count("token").cast("int").alias("n_tokens"),
        F.count_if(F.col("token").isNotNull() & F.col("token_id").isNull()).cast("int").alias("dropped"),
    )
    return grouped.select(
        "row_id", F.transform("_pairs", lambda p: p["token_id"]).alias("ids"), "n_tokens", "dropped"
    )


def padded_sequences(encoded: DataFrame, maxlen: int) -> DataFrame:
    """``(row_id, seq, truncated)`` from ``encode_tokens`` output."""
    return encoded.select(
        "row_id",
        pad_sequence("ids", maxlen).alias("seq"),
        (F.size("ids") > maxlen).alias("truncated"),
    )


def vector_coverage(freqs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Share of token types and occurrences that have a word vector."""
    vt = vectors.select("token").withColumn("_v", F.lit(True))
    joined = freqs.select("token", "n").withColumn("_c", F.lit(True)).join(vt, "token", "full")
    agg = joined.agg(
        F.count_if(F.col("_c")).alias("distinct_tokens"),
        F.count_if(F.col("_c") & F.col("_v")).alias("covered_tokens"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce(F.sum(F.when(F.col("_v"), F.col("n"))), F.lit(0)).cast("long").alias("covered_occurrences"),
        F.count_if(F.col("_v") & F.col("_c").isNull()).alias("unused_vectors"),
    )
    return agg.select(
        "distinct_tokens",
        "covered_tokens",
        "occurrences",
        "covered_occurrences",
        F.try_divide(F.col("covered_tokens").cast("double"), F.col("distinct_tokens")).alias("type_coverage"),
        F.try_divide(F.col("covered_occurrences").cast("double"), F.col("occurrences")).alias("token_coverage"),
        "unused_vectors",
    )


def document_frequencies(tokens: DataFrame) -> DataFrame:
    """Per token: ``n`` occurrences and ``documents`` = rows containing it.

    Each row contributes one record per distinct token with its count, so
    both numbers come from one aggregate without a distinct count.
    """
    per_row = tokens.select("row_id", F.explode("tokens").alias("token")).groupBy("row_id", "token").agg(
        F.count(F.lit(1)).alias("_k")
    )
    return per_row.groupBy("token").agg(F.sum("_k").cast("long").alias("n"), F.count(F.lit(1)).alias("documents"))
