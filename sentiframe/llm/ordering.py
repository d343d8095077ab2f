"""Each row's successor in a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.operators.ranking import quantile_bucket

_LAST = 2**63 - 1
#: Texts of one range, which one task sorts.
_RANGE_ROWS = 50_000


def with_next(df: DataFrame, order: str, value: str, into: str = "next") -> DataFrame:
    """``df`` with the ``value`` of the row that follows by ``order`` (a long); the first row follows the last.

    Rows are cut into ranges of ``order``, which are sorted side by side.  The
    first row of each range is also sent to the range before it.  Equal keys
    follow each other by ``value``; null keys come last.  ``df`` is shuffled
    once.  A column named ``into`` is replaced.
    """
    keyed = df.drop(into).withColumn("_order", F.coalesce(F.col(order).cast("long"), F.lit(_LAST)))
    ranges = quantile_bucket(keyed, "_order", range_rows=_RANGE_ROWS)
    firsts = ranges.groupBy("_bucket").agg(F.min("_order").alias("_order"))
    everything = Window.partitionBy(F.lit(0))  # one row per range
    before = F.coalesce(F.lag("_bucket").over(everything.orderBy("_bucket")), F.max("_bucket").over(everything))
    starts = firsts.select("_order", before.alias("_before"))
    lent = ranges.join(F.broadcast(starts), "_order").withColumn("_bucket", F.col("_before")).drop("_before")
    both = ranges.withColumn("_lent", F.lit(False)).unionByName(lent.withColumn("_lent", F.lit(True)))
    in_order = Window.partitionBy("_bucket").orderBy("_lent", "_order", value)
    return both.withColumn(into, F.lead(value).over(in_order)).filter("not _lent").drop("_bucket", "_order", "_lent")
