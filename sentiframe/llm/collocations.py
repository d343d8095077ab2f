"""Phrases whose words stand together far more often than apart.

A phrase that occurs often consists of phrases that do.  So the texts are read
several times: first for single words, then for the hashes of pairs and of
triples whose parts are frequent.  What is found goes into a filter of fixed
size, with which a last reading counts the frequent phrases by their full text.
At worst the filter lets a rare phrase through, which is then counted and
dropped, so the counts are exact.

Only frequent phrases are left after that.  Their counts are kept as streams
sorted by first words and by last words, and merge joins walk the streams side
by side: one finds how often the left part of each phrase occurs, one the right
part, and one the phrase with a word more on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.llm.hashing import mixed
from sentiframe.llm.stored import stored
from sentiframe.llm.tasks import text_tasks

LONGEST = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: 64-bit cells of the filter of frequent phrases: 16 MB, whatever the number of phrases.
_CELLS = 1 << 21
_SLICES = 64
_BREAK = b"\n"
#: ASCII capitals become small, marks and line ends that part phrases a line end, tabs spaces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + 9 * _BREAK + b" ")
_COUNTED = "lang string, n_words int, phrase string, f long"


def _hashes(values: list) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class _Words:
    """The words of one language in a batch of texts, as numbers, with a line end between pieces."""

    def __init__(self, lang: str, texts: pa.Array):
        data = _BREAK.join(texts.cast(pa.binary()).to_pylist()).translate(_FOLD).replace(_BREAK, b" \n ")
        coded = pc.split_pattern(pa.array([b"\n " + data], pa.large_binary()), " ").values.dictionary_encode()
        self.names = coded.dictionary
        ids = coded.indices.to_numpy().astype(np.int64)
        self.ids = ids[ids != self.names.index(pa.scalar(b"", self.names.type)).as_py()]
        self.end = int(self.ids[0])
        self.lang = np.uint64(xxhash.xxh3_64_intdigest(lang))

    def singles(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        counts = np.bincount(self.ids, minlength=len(self.names))
        counts[self.end] = 0
        found = np.flatnonzero(counts)
        yield [found], counts[found]

    def likely(self, cells: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 2, 3, ... words: where those begin whose parts are in the filter, and their hashes."""
        words = _hashes(self.names.to_pylist())
        known = _holds(cells, mixed(words ^ self.lang))
        known[self.end] = False
        known, hashes, words = known[self.ids], mixed(words ^ self.lang)[self.ids], words[self.ids]
        for n in range(2, longest + 1):
            at = np.flatnonzero(known[:-1] & known[1:])
            hashes = mixed(hashes[:-1] * _STEP + words[n - 1 :])
            yield at, hashes[at]
            known = np.zeros(len(hashes), bool)
            known[at] = _holds(cells, hashes[at])

    def phrases(self, cells: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Phrases of two words and more that the filter holds; for the longest it holds their parts."""
        code = self.ids
        for n, (at, hashes) in enumerate(self.likely(cells, LONGEST), 2):
            if n < LONGEST:
                at = at[_holds(cells, hashes)]
            keys = code[at] * len(self.names) + self.ids[at + n - 1]
            _, first, same, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            code = np.zeros(len(self.ids), np.int64)
            code[at] = same
            yield [self.ids[at[first] + i] for i in range(n)], counts


def _holds(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(64 * _CELLS - 1)
    return (cells[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(coded.dictionary.to_pylist()):
            yield lang, _Words(lang, batch.column("text").filter(pc.equal(coded.indices, code)))


def _counter(cells=None):
    """A task that counts single words, or with a filter the longer phrases, in each batch of ``(lang, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            for parts, counts in words.phrases(cells.value) if cells else words.singles():
                phrase = pc.binary_join_element_wise(*[words.names.take(pa.array(p)) for p in parts], pa.scalar(b" ", words.names.type))
                size = pa.repeat(pa.scalar(len(parts), pa.int32()), len(counts))
                columns = [pa.repeat(lang, len(counts)), size, phrase.cast(pa.large_string()).cast(pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "phrase", "f"])

    return count


def _hash_counter(cells, n: int):
    """A task that counts phrases of ``n`` words by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches):
            *_, (_, hashes) = words.likely(cells.value, n)
            found, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "f"])

    return count


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = mixed(_hashes(batch.column("phrase").to_pylist()) ^ _hashes(batch.column("lang").to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])


def _with_hashes(cells: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The filter with the bits of ``hashes`` set; the driver receives the filter's cells, whatever their number."""
    slot = F.col("hash").bitwiseAND(64 * _CELLS - 1)
    bits = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    found = hashes.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bits).alias("bits")).toArrow()
    cells = cells.copy()
    cells[found["cell"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return cells


def phrase_counts(docs: DataFrame, least: int = 30, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times or more in a language, and the words of each language.

    The first result is ``(lang, n_words, phrase, f)``, the second ``(lang, n)``.
    ASCII capitals count as small letters; no phrase spans ``. , ; : ! ?`` or a
    line end.  Texts without a language are in ``und``; null texts are empty.
    """
    text_tasks(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))

    def counted(cells=None) -> DataFrame:
        return texts.mapInArrow(_counter(cells), _COUNTED).groupBy("lang", "n_words", "phrase").agg(F.sum("f").alias("f"))

    context = docs.sparkSession.sparkContext
    words = stored(counted(), "word-counts")
    singles = words.filter(F.col("f") >= least)
    cells = _with_hashes(np.zeros(_CELLS, np.uint64), singles.select("lang", "phrase").mapInArrow(_word_hashes, "hash long"))
    for n in range(2, LONGEST):
        hashed = texts.mapInArrow(_hash_counter(context.broadcast(cells), n), "hash long, f long")
        cells = _with_hashes(cells, hashed.groupBy("hash").agg(F.sum("f").alias("f")).filter(F.col("f") >= least))
    longer = stored(counted(context.broadcast(cells)).filter(F.col("f") >= least), "phrase-counts")
    return singles.unionByName(longer), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, least: int = 30, absorbed_percent: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """Phrases of two to four words with how firmly they hold together: ``(lang, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two where its parts, occurring
    ``l`` and ``r`` times, hold together least; its score is a million times
    ``2a / (l + r)``, rounded down.  Of equal cuts the first counts.  A phrase is
    left out if a longer one holds it in ``absorbed_percent`` or more of its
    occurrences.  ``n`` is the number of words in the language.  See
    ``phrase_counts`` for what counts as a phrase; other columns are not read.
    """
    counts, totals = phrase_counts(docs, least, lang, text)
    phrases = counts.filter("n_words > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")

    # With a word more on either side: a phrase of two more occurs no more often than one of these.
    wider = phrases.filter("n_words > 2")
    inner = F.explode(F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1)))
    widest = wider.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("wider"))
    kept = phrases.join(widest.hint("merge"), ["lang", "phrase"], "left").filter(
        F.expr(f"wider is null or 100 * cast(wider as decimal(20)) < {int(absorbed_percent)} * cast(a as decimal(20))")
    )

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("n_words")).alias("right")
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = (
        cuts.join(lefts.hint("merge"), ["lang", "left"])
        .join(rights.hint("merge"), ["lang", "right"])
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)"))
    )
    loosest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    return loosest.join(totals, "lang").select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def best_collocations(found: DataFrame, limit: int = 2000) -> DataFrame:
    """The first ``limit`` of each language with their ``rank``: by score, then by occurrences, then by phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # First within slices of each language, so that few rows are left for the task that ranks a language.
    dealt = found.withColumn("_slice", F.pmod(F.hash("phrase"), F.lit(_SLICES))).repartition("lang", "_slice")
    sliced = Window.partitionBy("lang", "_slice").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = dealt.withColumn("rank", F.row_number().over(sliced)).filter(F.col("rank") <= limit)
    ranked = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
