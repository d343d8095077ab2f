"""Word vectors aligned to vocabulary ids, and the frozen embedding lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.session import shared_folder

# The vector table is broadcast to the lookup join up to this measured size;
# larger tables are joined by a shuffle on the id.
MAX_BROADCAST_TABLE_BYTES = 256 * 1024 * 1024


def zeros(dim: int):
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def embedding_table(vocab: DataFrame, vectors: DataFrame, dim: int = 100) -> DataFrame:
    """One row per id 0..V: ``(token_id, token, vector, has_vector)``.

    Id 0 (padding) and tokens without a vector get ``dim`` zeros; vectors are
    copied unchanged.
    """
    joined = vocab.select("token_id", "token").join(
        vectors.select("token", F.col("vector").alias("_v")), "token", "left"
    )
    rows = joined.select(
        "token_id",
        "token",
        F.coalesce(F.col("_v"), zeros(dim)).alias("vector"),
        F.col("_v").isNotNull().alias("has_vector"),
    )
    pad = vocab.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("token_id"),
        F.lit(None).cast("string").alias("token"),
        zeros(dim).alias("vector"),
        F.lit(False).alias("has_vector"),
    )
    return rows.unionByName(pad)


def embed_sequences(
    padded: DataFrame, table: DataFrame, dim: int = 100, max_broadcast_bytes: int = MAX_BROADCAST_TABLE_BYTES
) -> DataFrame:
    """``(row_id, pos, token_id, vector)`` for every position of every sequence.

    Padding is the hottest id by far, so its rows take the zero vector
    directly and only real ids go through the join.  The table is measured
    (rows times ``dim`` float32 values): within ``max_broadcast_bytes`` it is
    broadcast, so the cells are never shuffled by id.

    Rows of the same id stand together in each partition: stored, their equal
    vectors then take a fraction of the room.
    """
    spark, folder = padded.sparkSession, shared_folder(padded.sparkSession, "embed-sequences")
    padded.select("row_id", "seq").write.parquet(f"{folder}/sequences")
    cells = spark.read.parquet(f"{folder}/sequences").select("row_id", F.posexplode("seq").alias("pos", "token_id"))
    pads = cells.where(F.col("token_id") == 0).select("row_id", "pos", "token_id", zeros(dim).alias("vector"))
    real = cells.where(F.col("token_id") != 0)
    vectors = table.where(F.col("token_id") != 0).select("token_id", "vector")
    if vectors.count() * (4 * dim + 16) <= max_broadcast_bytes:
        vectors = F.broadcast(vectors)
        # Sorted while the rows are small; stored, because Spark leaves out a sort right before a join.
        real.sortWithinPartitions("token_id", "row_id", "pos").write.parquet(f"{folder}/cells")
        real = spark.read.parquet(f"{folder}/cells")
    return pads.unionByName(real.join(vectors, "token_id").select("row_id", "pos", "token_id", "vector"))
