"""Labels checked, and opinions tested, by classifiers that never saw the messages in question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.arrays import argmax
from sentiframe.functions.text import message_tokens, topic_key
from sentiframe.operators.cross_prediction import cross_predict
from sentiframe.plans.profiles import labelled_topic_messages
from sentiframe.plans.splits import messages_in_groups
from sentiframe.presets import POLARITY_CLASSES, TOPIC_CLASSES
from sentiframe.session import shared_folder
from sentiframe.sources import tables


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled message, class probabilities from a classifier that never saw it or a copy, and a better label if they suggest one.

    A class is suggested only where its probability is at least the mean that
    messages of that label get, so that common classes are not preferred.
    """
    classes = range(len(POLARITY_CLASSES))
    scored = cross_predict(messages_in_groups(spark, tables_dir), "group_id", len(classes), shared_folder(spark, "suspect-labels"))
    means = scored.agg(*[F.avg(F.when(F.col("label") == c, F.get("probs", F.lit(c)))) for c in classes]).first()
    # Minus one marks a class that does not qualify.
    qualifying = F.array(*[F.when(F.get("probs", F.lit(c)) >= F.lit(means[c]), F.get("probs", F.lit(c))).otherwise(-1.0) for c in classes])
    best = argmax(qualifying)
    suggested = F.when((F.array_max(qualifying) >= 0) & (best != F.col("label")), best)
    return scored.select("row_id", "label", "probs", suggested.alias("suggested"))


def unseen_topic_test(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per topic, how many opinions are positive, predicted positive and predicted right by a classifier that never saw the topic.

    The prediction of every message is kept under ``folder``.
    """
    m = tables.spread(labelled_topic_messages(spark, tables_dir), "line_no").where("label is not null and topic is not null")
    rows = m.select(
        F.col("line_no").alias("row_id"), topic_key("topic").alias("topic_key"), "label", message_tokens(F.concat_ws(" ", "topic", "text")).alias("tokens")
    )
    scored = cross_predict(rows, "topic_key", len(TOPIC_CLASSES), folder or shared_folder(spark, "unseen-topics"))
    predicted = argmax("probs")
    return scored.groupBy("topic_key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("label").alias("positive"),
        F.sum(predicted).alias("predicted_positive"), F.sum((predicted == F.col("label")).cast("int")).alias("correct"),
    )
