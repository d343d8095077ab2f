"""Global ranks and prefix scans without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` sends every row to one
task.  Instead rows are cut into *buckets* by a column that never decreases
along the sort order.  Only the small table of per-bucket counts (or maxima)
is scanned in order; its running totals are joined back and each bucket is
ranked on its own, so the work is spread over as many tasks as buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.session import checkpoint_root

_BUCKET = "_bucket"
#: Rows of a range, whatever the size of the table or the session's settings.
RANGE_ROWS = 500_000


def md5_order_key(row_id: str | Column, seed: int | str = 0) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<row_id>'``: a seeded, reproducible shuffle key."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.md5(F.concat(F.lit(f"{seed}:"), rid.cast("string")))


def hex_prefix_bucket(h: str | Column, digits: int = 4) -> Column:
    """Bucket of a uniformly distributed hex key by its leading digits."""
    hc = F.col(h) if isinstance(h, str) else h
    return F.conv(F.substring(hc, 1, digits), 16, 10).cast("long")


def _ranges(df: DataFrame, range_rows: int) -> int:
    """Ranges of ``range_rows`` rows; up to one per core for smaller tables, as long as each has some thousand rows."""
    rows = df.count()
    return max(1, -(-rows // range_rows), min(df.sparkSession.sparkContext.defaultParallelism, rows // 5_000))


def rank_sorted(df: DataFrame, order_cols: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Zero-based global rank of each row by ``order_cols``, of any types and however many rows tie in the first ones.

    Rows are sorted in ranges of all order columns and checkpointed; a row's
    rank is its place in its range plus the rows of the ranges before it.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(_ranges(df, RANGE_ROWS), *cols).sortWithinPartitions(*cols).checkpoint()
    # The id holds the range in its upper bits and the place in the range in the lower 33.
    placed = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn(_BUCKET, F.shiftright("_id", 33))
    sizes = placed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = F.broadcast(sizes.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    return placed.join(offsets, _BUCKET).withColumn(rank_col, F.col("_offset") + place).drop("_id", _BUCKET, "_offset")


def quantile_bucket(
    df: DataFrame, column: str, buckets: int | None = None, checkpoint: bool = False, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Add ``_bucket``: equal-count ranges of a numeric column, by default of ``range_rows`` rows.

    Boundaries come from ``approxQuantile`` (a mergeable sketch, one pass), so
    the driver receives at most ``buckets`` numbers whatever the data size.
    The sketch pass and the ranking both read ``df``; with ``checkpoint`` it is
    written once to the shared checkpoint folder, so an expensive upstream
    (tokenising a corpus, say) runs once instead of twice.
    """
    spark = df.sparkSession
    if checkpoint:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    if buckets is None:
        buckets = _ranges(df, range_rows)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(column, probs, 1.0 / (4 * buckets)) if probs else []
    if not cuts:  # a single bucket is asked for, or there are no rows
        return df.withColumn(_BUCKET, F.lit(0).cast("long"))
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    tmp = "_bucket_src"
    with_src = df.withColumn(tmp, F.col(column).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=_BUCKET, handleInvalid="keep").transform(with_src)
    return out.drop(tmp).withColumn(_BUCKET, F.col(_BUCKET).cast("long"))


def rank_within_buckets(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    rank_col: str = "rank",
    total_col: str | None = None,
) -> DataFrame:
    """Zero-based global rank of each row of ``df`` (which carries ``_bucket``).

    ``order_cols`` must give a total order, and ``_bucket`` must never decrease
    along it.  With ``total_col`` the number of rows is carried as a column, so
    callers can cut ranks into splits without another job.
    """
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy()).alias(total_col)] if total_col else []),
    )
    inner = Window.partitionBy(_BUCKET).orderBy(*order_cols)
    ranked = df.join(offsets, _BUCKET).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long")
    )
    return ranked.drop(_BUCKET, "_offset")


def rank_by_hash(
    df: DataFrame, hash_col: str, id_col: str, rank_col: str = "rank", total_col: str | None = None, digits: int = 4
) -> DataFrame:
    """Rank rows by ``(hash_col, id_col)`` where ``hash_col`` is a uniform hex digest."""
    b = df.withColumn(_BUCKET, hex_prefix_bucket(hash_col, digits))
    return rank_within_buckets(b, [hash_col, id_col], rank_col, total_col)


def rank_by_numeric(
    df: DataFrame,
    lead_col: str,
    order_cols: Sequence[str | Column],
    rank_col: str = "rank",
    total_col: str | None = None,
    buckets: int | None = None,
    checkpoint: bool = False,
) -> DataFrame:
    """Rank rows by ``order_cols``, whose first column ``lead_col`` is numeric."""
    return rank_within_buckets(quantile_bucket(df, lead_col, buckets, checkpoint), order_cols, rank_col, total_col)


def exclusive_prefix_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """``out_col`` = greatest ``value_col`` over rows with a smaller ``order_col``.

    Null for the first row of each partition.  ``order_col`` must be unique
    within a partition.  Bucketed like the ranks above.
    """
    b = quantile_bucket(df, order_col, buckets)
    parts = list(partition_cols)
    per_bucket = b.groupBy(*parts, _BUCKET).agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*parts, _BUCKET, F.max("_bmax").over(before).alias("_carry"))
    inner = Window.partitionBy(*parts, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(carried, [*parts, _BUCKET]).withColumn(
        out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inner))
    )
    return out.drop(_BUCKET, "_carry")
