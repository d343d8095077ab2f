"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.session import shared_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It cuts the lineage: what follows reads the files, also after an executor
    is lost, and several readers don't compute ``df`` again.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Narrow rows (an id, a digest) that are sent to every task instead of shuffling the texts they are joined to.
BROADCAST_ROWS = 1_000_000


def few_or_shuffled(rows: DataFrame) -> DataFrame:
    """Stored narrow rows, marked for broadcast only if counted to be few enough; beyond that a join shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
