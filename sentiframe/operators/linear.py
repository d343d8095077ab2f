"""A linear text classifier: logistic regression on which tokens a message contains."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Models trained side by side, each of which keeps its training rows in memory.
MODELS_AT_ONCE = 3


def side_by_side(spark: SparkSession, train: Callable, over: Iterable) -> list:
    """``train`` of each item, in their order.

    A model is fitted in hundreds of short jobs with a step on the driver
    between them, during which the cores work for the other models.
    """
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(train), over))


def _with_words(rows: DataFrame) -> DataFrame:
    """Tokens with an empty one added to every row, so that rows without tokens, and only such rows, can be learnt from."""
    return rows.withColumn("_tokens", F.concat(F.coalesce("tokens", F.array().cast("array<string>")), F.array(F.lit(""))))


def fit_words(rows: DataFrame, max_tokens: int = 1 << 18) -> CountVectorizerModel:
    """The tokens that a model tells apart: all of ``rows``, or the ``max_tokens`` that occur most.

    MLlib keeps one weight per token and class on the driver, which bounds them.
    """
    return CountVectorizer(inputCol="_tokens", outputCol="_words", binary=True, minDF=1, vocabSize=max_tokens).fit(_with_words(rows))


def word_features(words: CountVectorizerModel, rows: DataFrame) -> DataFrame:
    """``(label, _words)``: what ``fit_linear`` trains on; worth storing if several models are fitted."""
    return words.transform(_with_words(rows)).select("label", "_words")


def fit_linear(words: CountVectorizerModel, features: DataFrame, regularisation: float = 0.02) -> PipelineModel:
    """Train on ``word_features``."""
    model = LogisticRegression(
        featuresCol="_words", labelCol="label", regParam=regularisation, standardization=False, maxIter=100,
        probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
    )
    return PipelineModel([words, model.fit(features)])


def predict_linear(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probs`` and ``prediction``."""
    out = model.transform(_with_words(rows))
    return out.withColumn("probs", vector_to_array("_probability")).withColumn(
        "prediction", F.col("_prediction").cast("int")
    ).drop("_tokens", "_words", "_raw", "_probability", "_prediction")
