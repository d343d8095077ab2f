"""Merge batches into a table keyed by id, the row with the latest order winning.

``merge_latest`` is a pure DataFrame function.  ``VersionedTable`` stores its
result in buckets of keys.  A merge rewrites only the buckets that the batch
touches, in a folder of its own, and then adds the new version to a log that
names the folder of every bucket.  So readers only ever see committed versions,
and a failed merge leaves the previous one in place.

Batches are applied in order of ``order_col``.  A batch row only counts when
it is newer than the key's current winner, so applying the same batch twice
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """New table state: per key, the values of the newest row and ``versions``.

    Keys compare null-safely, so a null key is a key value of its own.
    """
    keys = list(keys)
    values = [c for c in batch.columns if c not in keys]
    fresh = batch
    if current is not None:
        last = current.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(order_col).alias("_t_last"))
        cond = [batch[k].eqNullSafe(last[f"_t_{k}"]) for k in keys]
        fresh = (
            batch.join(last, cond, "left")
            .where(F.col("_t_last").isNull() | (F.col(order_col) > F.col("_t_last")))
            .select(*batch.columns)
        )
    latest = fresh.groupBy(*keys).agg(
        F.max_by(F.struct(*values), order_col).alias("_w"), F.count(F.lit(1)).alias("_new")
    ).select(*keys, "_w.*", "_new")
    if current is None:
        return latest.withColumnRenamed("_new", "versions")
    cur = current.select(
        *[F.col(c).alias(f"_c_{c}") for c in [*keys, *values]], F.col("versions").alias("_c_versions")
    )
    j = cur.join(latest, [cur[f"_c_{k}"].eqNullSafe(latest[k]) for k in keys], "full")
    newer = F.col("_new").isNotNull()
    return j.select(
        *[F.when(newer, F.col(c)).otherwise(F.col(f"_c_{c}")).alias(c) for c in [*keys, *values]],
        (F.coalesce(F.col("_c_versions"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))).cast("long").alias("versions"),
    )


class VersionedTable:
    """A merge target: folders ``v=<version>/_bucket=<n>`` with rows, and a ``_log`` of versions.

    ``buckets`` is fixed by the first merge.  More of them let small batches
    rewrite less; each should still hold some MB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"
        self.buckets = buckets

    def _log(self) -> DataFrame | None:
        """Rows ``(version, bucket, folder, schema)``; bucket -1 states the number of buckets as its folder."""
        try:
            return self.spark.read.schema("bucket int, folder int, schema string, version int").parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def current_version(self) -> int | None:
        log = self._log()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def files(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket in a version, by default the current one."""
        return {b: f"{self.path}/v={v:09d}/_bucket={b}" for b, v in self._state(version)[0].items()}

    def _state(self, version: int | None = None) -> tuple[dict[int, int], int, StructType]:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        rows = self._log().where(F.col("version") == version).collect()
        head = next(r for r in rows if r.bucket == -1)
        return {r.bucket: r.folder for r in rows if r.bucket >= 0}, head.folder, StructType.fromDDL(head.schema)

    def read(self, version: int | None = None, only: set[int] | None = None) -> DataFrame:
        """A version's rows, by default the current one's; ``only`` names the buckets to read."""
        schema = self._state(version)[2]
        paths = [p for b, p in self.files(version).items() if only is None or b in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame, keys: Sequence[str], order_col: str, onto: int | None = None) -> int:
        """Merge one batch and commit it as the next version; returns that version.

        The batch is merged with the current version, or with ``onto``, which
        leaves out what was committed after it; -1 stands for an empty table.
        """
        last = self.current_version()
        onto = last if onto is None else None if onto < 0 else onto
        folders, buckets = ({}, self.buckets) if onto is None else self._state(onto)[:2]
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        current = None if onto is None else self.read(onto, touched)
        merged = merge_latest(current, batch, keys, order_col)
        version = 0 if last is None else last + 1
        split = merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
        split.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/v={version:09d}")
        rows = [(-1, buckets, merged.schema.toDDL())] + [(b, v, None) for b, v in (folders | dict.fromkeys(touched, version)).items()]
        log = self.spark.createDataFrame(rows, "bucket int, folder int, schema string").coalesce(1)
        log.write.mode("overwrite").parquet(f"{self.log_path}/version={version}")
        return version
