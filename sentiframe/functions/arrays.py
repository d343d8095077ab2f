"""Array expressions for sequences, targets and class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiframe.functions.text import col_of


def pad_sequence(ids: str | Column, maxlen: int) -> Column:
    """Keep the first ``maxlen`` ids and pad on the left with zeros."""
    c = F.coalesce(col_of(ids), F.array().cast("array<bigint>"))
    pad = F.array_repeat(F.lit(0).cast("bigint"), F.greatest(F.lit(maxlen) - F.size(c), F.lit(0)))
    return F.concat(pad, F.slice(c, 1, maxlen))


def one_hot(label: str | Column, depth: int) -> Column:
    """Indicator array of ``depth`` floats with 1.0 at the label's index."""
    lab = col_of(label)
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda i: (i == lab).cast("float"))


def argmax(probs: str | Column) -> Column:
    """Zero-based index of the largest element; the first one wins a tie."""
    p = col_of(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def element(probs: str | Column, index: str | Column) -> Column:
    """Zero-based element access that gives null when out of range."""
    return F.try_element_at(col_of(probs), col_of(index) + 1)
