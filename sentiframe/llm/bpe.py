"""Byte-pair encoding of whole texts to token ids, and decoding back.

A short word holds its parts, and the ranks of adjacent parts, in two contiguous
rows: the lowest rank is found by a scan, the boundary there is deleted, and the
ranks beside it are looked up anew.  Words of equal length take these steps
together, as the rows of two arrays that lose one column with each merge.

Scanning anew for each merge is cheapest while a word is short.  Words of over
``SHORT`` symbols, for which it would take quadratic time, merge on the linked
list of ``token_count``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.llm.held import held
from sentiframe.llm.token_count import merge_linked
from sentiframe.llm.vocabulary import Vocabulary, chunks, read_file, vocabulary
from sentiframe.llm.tasks import text_tasks

SHORT = 100
#: Characters encoded, and token names joined, at once; bytes of remembered chunks of text.  They bound a task's memory.
_ENCODED_AT_ONCE, _DECODED_AT_ONCE, _REMEMBERED = 2_000_000, 1_000_000, 16_000_000
#: Bytes that a remembered chunk takes besides its characters and ids.
_ENTRY = 150
_NEVER = 1 << 60


class Encoder:
    """Token ids of words and texts, as the bytes of 32-bit integers."""

    def __init__(self, vocab: Vocabulary):
        self._vocab = vocab
        pairs = np.array(vocab.left, np.int64) << 32 | np.array(vocab.right, np.int64)
        self._rank = np.argsort(pairs)
        self._pairs = pairs[self._rank]
        self._merged = np.array(vocab.merged, np.int64)
        self._chunks: dict[str, bytes] = {}
        self._size = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._rank[at], _NEVER)

    def _short(self, parts: np.ndarray) -> list[bytes]:
        """Ids of words of equal length, one per row of first symbols."""
        found = [b""] * len(parts)
        word = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(parts):
            rows, width = np.arange(len(parts)), parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(parts), np.int64)
            lowest = ranks[rows, at] if width > 1 else np.full(len(parts), _NEVER)
            done = lowest == _NEVER
            data = parts[done].astype(np.int32).tobytes()
            for k, w in enumerate(word[done].tolist()):
                found[w] = data[4 * width * k : 4 * width * (k + 1)]
            left = ~done
            parts, ranks, word, at, lowest = parts[left], ranks[left], word[left], at[left], lowest[left]
            if not len(parts):
                break
            rows = np.arange(len(parts))
            parts[rows, at] = self._merged[lowest]
            column = np.arange(width - 1)
            parts = np.take_along_axis(parts, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
            for beside in (at - 1, at):
                some = np.flatnonzero((beside >= 0) & (beside < width - 2))
                place = beside[some]
                ranks[some, place] = self._ranks(parts[some, place], parts[some, place + 1])
        return found

    def words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, given by its bytes."""
        found, by_length = {}, {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        for length, some in by_length.items():
            if length <= SHORT:
                found.update(zip(some, self._short(self._vocab.symbols(b"".join(some), length))))
                continue
            for w in some:
                parts = self._vocab.symbols(w, length)[0].tolist()
                merge_linked(parts, self._vocab)
                found[w] = np.array([p for p in parts if p >= 0], np.int32).tobytes()
        return found

    def texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        cut = [chunks(t) for t in texts]
        if self._size > _REMEMBERED:
            self._chunks.clear()
            self._size = 0
        new = {c: self._vocab.words(c) for c in set().union(*cut) - self._chunks.keys()}
        ids = self.words({w for words in new.values() for w in words if isinstance(w, bytes)})
        for c, words in new.items():
            self._chunks[c] = b"".join([ids[w] if isinstance(w, bytes) else np.int32(w).tobytes() for w in words])
            self._size += _ENTRY + len(c) + len(self._chunks[c])
        return [b"".join(map(self._chunks.__getitem__, c)) for c in cut]


def _encoder(vocabulary_text: str) -> Encoder:
    return held(vocabulary_text, "encoder", lambda: Encoder(vocabulary(vocabulary_text)))


def with_token_ids(
    df: DataFrame, text: str = "text", into: str = "token_ids", tokenizer_file: str | None = None
) -> DataFrame:
    """``df`` with the token ids of each whole text, an empty list for null and empty texts.

    A column named ``into`` is replaced; all other columns and rows stay.
    """
    text_tasks(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found, some, size = [], [], 0
        for t in texts:
            some.append(t.as_py() or "")
            size += len(some[-1])
            if size >= _ENCODED_AT_ONCE:
                found += _encoder(shared.value).texts(some)
                some, size = [], 0
        found += _encoder(shared.value).texts(some)
        offsets = np.zeros(len(found) + 1, np.int64)
        np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
        ids = np.frombuffer(b"".join(found), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    return df.withColumn(into, encode(F.col(f"`{text}`")))


def decode_ids(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    """Token names joined by one space, as the vocabulary's library shows ids it has no decoder for."""
    done, start = [], 0
    lengths = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    while start < len(ids):
        before = lengths[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(lengths, before + _DECODED_AT_ONCE, "right")))
        some = ids.slice(start, stop - start)
        ends = np.concatenate([[0], lengths[start:stop] - before]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(ends), names.take(some.flatten()))
        done.append(pc.binary_join(words, " "))
        start = stop
    return pa.concat_arrays(done) if done else pa.array([], pa.string())


def with_decoded_text(
    df: DataFrame, ids: str = "token_ids", into: str = "decoded", tokenizer_file: str | None = None
) -> DataFrame:
    """``df`` with the text that its token ids decode to; null and empty lists give an empty text.

    A column named ``into`` is replaced; all other columns and rows stay.
    """
    text_tasks(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return decode_ids(values, _names(shared.value))

    # The default for null also keeps Spark from encoding once more inside the decoding step.
    return df.withColumn(into, decode(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>"))))


def _names(vocabulary_text: str) -> pa.Array:
    return held(vocabulary_text, "names", lambda: pa.array(vocabulary(vocabulary_text).names, pa.string()))
