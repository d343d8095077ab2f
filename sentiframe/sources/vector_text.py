"""The plain text word-vector format: a ``count dim`` header, then ``token v1 ... vd``.

Token lines are ordered by falling count.  Values are written as the
shortest decimal that reads back to the same float32, the way NumPy prints
float32 values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sentiframe.operators.ranking import rank_sorted
from sentiframe.session import checkpoint_root, python_tasks


@pandas_udf(StringType())
def float32_text(vectors: pd.Series) -> pd.Series:
    """Space-separated shortest float32 decimals of each vector."""
    return vectors.map(lambda v: " ".join(str(x) for x in np.asarray(v, dtype=np.float32)) if v is not None else None)


def vector_lines(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """``(line_no, line)``: the header as line 0, then tokens by falling ``n``."""
    python_tasks(vectors.sparkSession)
    ranked = rank_sorted(vectors, [F.desc("n"), F.asc("token")], rank_col="_r")
    body = ranked.select((F.col("_r") + 1).alias("line_no"), F.concat_ws(" ", "token", float32_text("vector")).alias("line"))
    width = F.lit(dim) if dim is not None else F.max(F.size("vector"))
    header = vectors.agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), width.cast("string")).alias("line")).select(
        F.lit(0).cast("long").alias("line_no"), "line"
    )
    return header.unionByName(body)


def write_vector_text(lines: DataFrame, path: str) -> str:
    """Write the lines in ``line_no`` order as one file under ``path``; returns the folder.

    Ranges of lines are sorted and stored in parallel; one task then copies them one after another.
    """
    checkpoint_root(lines.sparkSession)
    lines.orderBy("line_no").select("line").checkpoint().coalesce(1).write.mode("overwrite").text(path)
    return path
