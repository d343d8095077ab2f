"""Reproducible shuffles and exact-size splits.

The order is a seeded MD5 of the row id, so it does not depend on
partitioning, and split sizes are exact (unlike ``randomSplit``).  Ranks come
from ``ranking.rank_by_hash``: buckets by hash prefix, never one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.operators.ranking import hex_prefix_bucket, md5_order_key, rank_by_hash

TEST, FIT, VALIDATION, TRAIN = "test", "fit", "validation", "train"


def _ratio(frac: float) -> Fraction:
    return Fraction(str(round(frac, 12)))


def _ceil_exact(n: Column, frac: float) -> Column:
    """Exact ``ceil(frac * n)`` in integer arithmetic (no float rounding)."""
    q = _ratio(frac)
    return F.floor((n * q.numerator + (q.denominator - 1)) / q.denominator).cast("long")


def _floor_exact(n: Column, frac: float) -> Column:
    """Exact ``floor(frac * n)`` in integer arithmetic."""
    q = _ratio(frac)
    return F.floor(n * q.numerator / q.denominator).cast("long")


def shuffle_rows(df: DataFrame, id_col: str = "row_id", seed: int = 0, total_col: str | None = None) -> DataFrame:
    """Add ``h`` (seeded MD5 of the id) and its zero-based ``rank``."""
    with_h = df.withColumn("h", md5_order_key(id_col, seed))
    return rank_by_hash(with_h, "h", id_col, "rank", total_col=total_col)


def train_test_split(df: DataFrame, id_col: str = "row_id", test_size: float = 0.1, seed: int = 0) -> DataFrame:
    """``split`` is 'test' for the first ``ceil(test_size * N)`` ranks, else 'train'."""
    r = shuffle_rows(df, id_col, seed, total_col="_n")
    n_test = _ceil_exact(F.col("_n"), test_size)
    return r.withColumn("split", F.when(F.col("rank") < n_test, TEST).otherwise(TRAIN)).drop("_n")


def validation_split(
    df: DataFrame, id_col: str = "row_id", test_size: float = 0.1, validation_fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """'test' as in ``train_test_split``; of the rest, the first ``floor((1 - v) M)`` are 'fit'."""
    r = shuffle_rows(df, id_col, seed, total_col="_n")
    t = _ceil_exact(F.col("_n"), test_size)
    m = F.col("_n") - t
    n_fit = _floor_exact(m, 1 - validation_fraction)
    split = F.when(F.col("rank") < t, TEST).when(F.col("rank") < t + n_fit, FIT).otherwise(VALIDATION)
    return r.withColumn("split", split).drop("_n")


def group_split(
    groups: DataFrame, group_col: str = "group_id", size_col: str = "n", test_size: float = 0.1,
    validation_fraction: float = 0.2, seed: int = 0,
) -> DataFrame:
    """``validation_split`` of whole groups: ``(group_id, split)``.

    Groups of ``size_col`` rows are taken in the seeded order of their ids, as
    long as a split has fewer rows than it should; the last one taken may
    exceed that.  Groups of one row are split as ``validation_split`` does.
    """
    keyed = groups.withColumn("_h", md5_order_key(group_col, seed)).withColumn("_bucket", hex_prefix_bucket("_h"))
    sizes = keyed.groupBy("_bucket").agg(F.sum(size_col).alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # at most 65,536 buckets
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_bucket").orderBy("_h", group_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum(size_col).over(inner), F.lit(0))
    placed = keyed.join(offsets, "_bucket").withColumn("_before", before)
    total = F.lit(groups.agg(F.coalesce(F.sum(size_col), F.lit(0))).first()[0])
    in_test = F.col("_before") < _ceil_exact(total, test_size)
    tested = F.lit(placed.agg(F.coalesce(F.sum(F.when(in_test, F.col(size_col))), F.lit(0))).first()[0])
    in_fit = F.col("_before") - tested < _floor_exact(total - tested, 1 - validation_fraction)
    return placed.select(group_col, F.when(in_test, TEST).when(in_fit, FIT).otherwise(VALIDATION).alias("split"))


def split_distribution(split_df: DataFrame, classes: Sequence[int], splits: Sequence[str] = (TEST, FIT, VALIDATION)) -> DataFrame:
    """Rows per ``(split, label)`` over the full grid, zero when empty."""
    counts = split_df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = split_df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in splits])).alias("split")
    ).select("split", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
    return grid.join(counts, ["split", "label"], "left").select(
        "split", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
