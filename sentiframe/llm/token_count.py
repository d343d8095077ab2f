"""Token counts by byte-pair merging on a linked list, without making any token ids.

Every adjacent pair of a word's symbols that can merge lies in a heap by rank,
then position.  The lowest is popped and merged, and the pairs with its two
neighbours are pushed.  A word's count is its number of first symbols less the
merges made.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.held import held
from sentiframe.llm.memo import Memo
from sentiframe.llm.vocabulary import Vocabulary, chunks, read_file, vocabulary
from sentiframe.llm.tasks import text_tasks


def merge_linked(symbols: list[int], vocab: Vocabulary) -> int:
    """Merge ``symbols`` in place and return how many merges were made.

    A merged pair leaves its new symbol at the left position and -1 at the
    right one.
    """
    n = len(symbols)
    rank, left, right, merged = vocab.rank, vocab.left, vocab.right, vocab.merged
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [r * n + i for i in range(n - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
    heapify(heap)
    merges = 0
    while heap:
        r, i = divmod(heappop(heap), n)
        j = following[i]
        if j == n or symbols[i] != left[r] or symbols[j] != right[r]:
            continue  # one of the two has merged with its other neighbour meanwhile
        symbols[i], symbols[j] = merged[r], -1
        merges += 1
        following[i] = after = following[j]
        if after < n:
            previous[after] = i
            if (r := rank.get((symbols[i], symbols[after]))) is not None:
                heappush(heap, r * n + i)
        before = previous[i]
        if before >= 0 and (r := rank.get((symbols[before], symbols[i]))) is not None:
            heappush(heap, r * n + before)
    return merges


def _counts(vocabulary_text: str) -> Memo:
    return held(vocabulary_text, "counts", lambda: _new_counts(vocabulary_text))


def _new_counts(vocabulary_text: str) -> Memo:
    vocab = vocabulary(vocabulary_text)
    word = Memo(lambda data: len(data) - merge_linked(vocab.symbols(data, len(data))[0].tolist(), vocab))
    return Memo(lambda chunk: sum([1 if isinstance(w, int) else word[w] for w in vocab.words(chunk)]))


def count_tokens(text: str | None, vocabulary_text: str) -> int:
    """Tokens of one text; none for null."""
    return sum(map(_counts(vocabulary_text).__getitem__, chunks(text))) if text else 0


def with_token_counts(
    df: DataFrame, text: str = "text", into: str = "n_tokens", tokenizer_file: str | None = None
) -> DataFrame:
    """``df`` with the number of tokens of each whole text.

    Null and empty texts have 0 tokens.  A column named ``into`` is replaced;
    every other column and row, repeated ones included, is kept as it is.
    """
    return df.withColumn(into, token_counter(df, tokenizer_file)(F.col(f"`{text}`")))


def token_counter(df: DataFrame, tokenizer_file: str | None = None):
    """A function from a text column to its column of token counts."""
    text_tasks(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_tokens(t.as_py(), shared.value) for t in texts], pa.int64())

    def column(text: Column) -> Column:
        return count(text)

    return column
