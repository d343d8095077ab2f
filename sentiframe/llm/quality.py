"""Document quality by regularised quadratic discriminant analysis.

Each class, accepted and rejected, is a normal distribution over the document
statistics of ``text_stats``.  Its covariance is shrunk towards the pooled one,
which keeps it well conditioned when few rows of a class are labelled.  A score
is the logistic of the difference of the two log densities, whose Mahalanobis
terms use Cholesky factors that are computed once, when the model is fitted.

Fitting needs only counts, sums and sums of products per class, which the tasks
gather; the driver receives one row per class and pair of statistics, however
many documents are labelled.  Statistics are a column of their own, so labels
are joined to a few numbers per document and never to its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.text_stats import NAMES, text_stats
from sentiframe.llm.tasks import text_tasks

SHRINKAGE = 0.8
#: Variance added to every statistic, so that one that never varies can't make a covariance singular.
RIDGE = 1e-3


@dataclass
class QualityModel:
    """Per class 0 and 1: mean, inverse Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            z = (stats - mean) @ factor.T
            logs.append(offset - 0.5 * np.einsum("ij,ij->i", z, z))
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def with_text_stats(df: DataFrame, text: str = "text", into: str = "text_stats") -> DataFrame:
    """``df`` with the statistics of each whole text; null counts as the empty text.  A column named ``into`` is replaced."""
    text_tasks(df.sparkSession)

    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        return pa.array([text_stats(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return df.withColumn(into, stats(F.col(f"`{text}`")))


def fit_quality(
    labelled: DataFrame, stats: str = "text_stats", label: str = "quality", shrinkage: float = SHRINKAGE
) -> QualityModel:
    """Fit the two classes on every row whose label is 0 or 1; other labels are ignored.

    A class without rows gets the pooled distribution and an even prior, so
    with no labelled rows at all every score is 0.5.
    """
    text_tasks(labelled.sparkSession)
    k = len(NAMES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, k + 1, k + 1))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), _matrix(batch.column(0))])
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = rows[labels == c]
                sums[c] += own.T @ own
        c, i, j = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (c, i, j, sums)], ["c", "i", "j", "s"])

    known = labelled.select(F.col(f"`{stats}`").alias("t"), F.col(f"`{label}`").cast("int").alias("y")).filter("y in (0, 1)")
    found = known.mapInArrow(moments, "c long, i long, j long, s double").groupBy("c", "i", "j").agg(F.sum("s").alias("s"))
    sums = np.zeros((2, k + 1, k + 1))
    for row in found.collect():  # 2 * (k + 1)^2 rows
        sums[row.c, row.i, row.j] = row.s
    return _model(sums, shrinkage)


def _model(sums: np.ndarray, shrinkage: float) -> QualityModel:
    k = sums.shape[1] - 1
    rows = sums[:, 0, 0]
    total = max(rows.sum(), 1.0)
    overall = sums.sum(axis=0)[0, 1:] / total
    means = np.array([s[0, 1:] / s[0, 0] if s[0, 0] else overall for s in sums])
    scatter = [s[1:, 1:] - s[0, 0] * np.outer(m, m) for s, m in zip(sums, means)]
    pooled = sum(scatter) / total
    factors, offsets = [], []
    for n, own in zip(rows, scatter):
        cov = (1 - shrinkage) * own / n + shrinkage * pooled if n > 1 else pooled
        lower = np.linalg.cholesky(cov + RIDGE * np.eye(k))
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def _matrix(stats: pa.ListArray) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))


def with_quality_scores(
    df: DataFrame, model: QualityModel, stats: str = "text_stats", into: str = "score"
) -> DataFrame:
    """``df`` with the probability, 0 to 1, that each document is of accepted quality.

    Equal texts have equal scores.  A column named ``into`` is replaced.
    """
    text_tasks(df.sparkSession)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(values)))

    return df.withColumn(into, score(F.col(f"`{stats}`")))
