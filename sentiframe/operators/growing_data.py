"""Training data that grows day by day, under token ids that never change.

A model keeps the ids that it was trained with.  So a new token gets the next
free id, and no id is changed or withdrawn, even when the message that brought
it is corrected later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.arrays import pad_sequence
from sentiframe.operators.ranking import rank_sorted
from sentiframe.operators.upsert import VersionedTable

_VOCABULARY = "token string, token_id long, step int"


class GrowingData:
    """Vocabulary and encoded messages in a folder.  A step commits both together, or nothing."""

    def __init__(self, spark: SparkSession, folder: str, maxlen: int = 64):
        self.spark, self.folder, self.maxlen = spark, folder.rstrip("/"), maxlen
        self._messages = VersionedTable(spark, f"{self.folder}/messages")

    def _committed(self):
        """The last step with its last day, the number of tokens and the version of the messages; None before the first."""
        try:
            steps = self.spark.read.schema("through date, tokens long, messages int, step int").parquet(f"{self.folder}/steps")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise
        return steps.orderBy(F.desc("step")).first()

    def vocabulary(self) -> DataFrame:
        """``(token, token_id)``, ids from 1 in the order in which tokens first appeared."""
        return self._vocabulary(self._committed())

    def _vocabulary(self, last) -> DataFrame:
        if last is None:
            return self.spark.createDataFrame([], _VOCABULARY).drop("step")
        return self.spark.read.schema(_VOCABULARY).parquet(f"{self.folder}/vocabulary").where(F.col("step") <= last.step).drop("step")

    def read(self) -> DataFrame:
        """``(msg_id, row_id, label, seq)`` of the messages whose current row is labelled."""
        last = self._committed()
        if last is None:
            return self.spark.createDataFrame([], "msg_id string, row_id long, label int, seq array<long>")
        rows = self._messages.read(last.messages).where(F.col("label").isNotNull())
        return rows.select("msg_id", F.col("line_no").alias("row_id"), "label", "seq")

    def advance(self, rows: DataFrame) -> None:
        """Add one day or several: ``(day, msg_id, line_no, label, tokens)``.

        The row with the greatest ``line_no`` is a message's current one,
        labelled or not; all labelled rows bring new tokens.  Days up to the
        last one committed are closed: their rows are left out, so running a
        day again changes nothing.
        """
        last = self._committed()
        rows = rows.select("day", "msg_id", "line_no", "label", "tokens")
        if last is not None:
            rows = rows.where(F.col("day") > F.lit(last.through))
        through = rows.agg(F.max("day")).first()[0]
        if through is None:
            return
        step, known = (0, 0) if last is None else (last.step + 1, last.tokens)
        words = rows.where(F.col("label").isNotNull()).select("day", "line_no", F.posexplode("tokens").alias("pos", "token"))
        first = words.groupBy("token").agg(F.min(F.struct("day", "line_no", "pos")).alias("first"))
        fresh = rank_sorted(first.join(self._vocabulary(last), "token", "left_anti"), ["first"])
        added = f"{self.folder}/vocabulary/step={step}"
        fresh.select("token", (F.col("rank") + known + 1).cast("long").alias("token_id")).write.mode("overwrite").parquet(added)
        new = self.spark.read.schema("token string, token_id long").parquet(added)
        ids = self._vocabulary(last).unionByName(new)

        current = rows.groupBy("msg_id").agg(F.max_by(F.struct("line_no", "label", "tokens"), "line_no").alias("r")).select("msg_id", "r.*")
        begun = F.when(F.col("label").isNotNull(), F.slice("tokens", 1, self.maxlen))
        places = current.select("msg_id", F.posexplode(begun).alias("pos", "token")).join(ids, "token")
        encoded = places.groupBy("msg_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("_ids"))
        found = F.coalesce(F.col("_ids.token_id"), F.array().cast("array<long>"))
        batch = current.join(encoded, "msg_id", "left").select(
            "msg_id", "line_no", "label", F.when(F.col("label").isNotNull(), pad_sequence(found, self.maxlen)).alias("seq")
        )
        version = self._messages.merge(batch, ["msg_id"], "line_no", onto=last.messages if last else -1)
        commit = self.spark.createDataFrame([(through, known + new.count(), version)], "through date, tokens long, messages int").coalesce(1)
        commit.write.mode("overwrite").parquet(f"{self.folder}/steps/step={step}")
