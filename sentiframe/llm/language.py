"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton of labelled sample text accepts exactly
the substrings of that sample.  A document is parsed from left to right into
phrases, each the longest match that the sample has; text in the sample's own
language needs few, long phrases.  A phrase costs as many bits as pointing into
the sample takes, and the language with the lowest cost wins.

The automata are stored as tables whose missing transitions already hold the
start of the next phrase, so one lookup advances one character, and NumPy
advances thousands of text segments at a time.  Where many languages or letters
would make these tables too large, only the transitions that exist are stored
and searched for, which is slower and gives the same phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.llm.held import held
from sentiframe.llm.tasks import text_tasks

#: The sample that a model is fitted on: at most so many languages (those with most documents), documents of each,
#: and characters of each document.
LANGUAGES, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 200, 100, 300
UNDETERMINED = "und"

_UNSEEN, _GAP = 0, 1
#: Table cells of all languages together, at most; beyond that, transitions are searched for.
_CELLS = 24_000_000
#: Longest stretch parsed in one go; a phrase also ends there, for every language alike.
_SEGMENT = 1024
_CHARACTERS_AT_ONCE = 2_000_000


def language_samples(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Sample text of each language in ``lang``, from documents drawn by a hash of their id.

    The bounds above hold whatever the number of documents.  Rows without text
    or language are left out.
    """
    known = labelled.select(F.col(f"`{doc_id}`").alias("d"), F.col(f"`{text}`").alias("t"), F.col(f"`{lang}`").alias("l"))
    counts = known.filter("l is not null").groupBy("l").agg(F.count(F.lit(1)).alias("n"))
    common = counts.orderBy(F.desc("n"), "l").limit(LANGUAGES).collect()
    if not common:
        return {}
    spark = labelled.sparkSession
    # Twice as many as needed are expected to pass the first draw, so that short texts and chance leave enough.
    share = spark.createDataFrame([(r.l, min(1.0, 2.0 * SAMPLE_DOCUMENTS / r.n)) for r in common], "l string, share double")
    drawn = (
        known.filter("t is not null and t != ''")
        .withColumn("h", F.xxhash64("d", F.lit("language sample")))
        .join(F.broadcast(share), "l")
        .filter((F.col("h").cast("double") / 2.0**64 + 0.5) <= F.col("share"))
        .select("l", "h", F.substring("t", 1, SAMPLE_CHARACTERS).alias("t"))
    )
    first = F.row_number().over(Window.partitionBy("l").orderBy("h", "t"))
    samples: dict[str, list[str]] = {}
    for row in drawn.withColumn("r", first).filter(F.col("r") <= SAMPLE_DOCUMENTS).orderBy("l", "r").collect():
        samples.setdefault(row.l, []).append(row.t)
    return {language: "\n".join(texts) for language, texts in samples.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
        last = new
    return moves


class CrossParser:
    """Counts the phrases that each language's whole sample needs for a text."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [samples[k].lower() for k in self.languages]
        letters = np.unique([ord(c) for t in texts for c in t if c.isalpha()]).astype(np.int64)
        self._width = width = len(letters) + 2
        self._code = np.full(0x110000, _GAP, np.uint8 if width <= 256 else np.int32)
        self._code[[i for i in range(0x110000) if chr(i).isalpha()]] = _UNSEEN
        self._code[letters] = np.arange(2, width)
        sampled = [self._codes([t])[0] for t in texts]
        self.bits = np.array([np.log2(max(2, len(codes))) for codes in sampled])
        # An automaton has fewer than two states per character.
        self._dense = 2 * width * sum(len(codes) + 1 for codes in sampled) <= _CELLS
        scale = width if self._dense else 1
        tables, keys, firsts, starts, at = [], [], [], [], 0
        for codes in sampled:
            moves = suffix_automaton(codes.tolist())
            # A cell holds twice the next state's place, plus 1 if a phrase begins there, as it does with every
            # move from the start state.
            first = np.full(width, 2 * at + 1, np.int64)
            for code, state in moves[0].items():
                first[code] = 2 * (at + state * scale) + 1
            found = np.array([(s, c, t) for s, own in enumerate(moves[1:], 1) for c, t in sorted(own.items())], np.int64).reshape(-1, 3)
            cells = (2 * (at + found[:, 2] * scale)).astype(np.int32)
            if self._dense:
                table = np.tile(first.astype(np.int32), (len(moves), 1))
                table[found[:, 0], found[:, 1]] = cells
                cells = table.ravel()
            else:
                keys.append((at + found[:, 0]) * width + found[:, 1])
            tables.append(cells)
            firsts.append(first)
            starts.append(at)
            at += len(moves) * scale
        self._table = np.concatenate(tables)
        self._keys = np.concatenate(keys) if keys else None
        self._firsts = np.array(firsts)
        self._starts = np.array(starts, np.int32 if self._dense else np.int64)[:, None]

    def _moved(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The cell of each language's state (a row each) and the next letter."""
        if self._dense:
            return self._table[state + code]
        first = self._firsts[:, code]
        if not len(self._keys):
            return first
        wanted = state * self._width + code
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._table[at], first)

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the lower-cased texts, runs of other characters as one gap, and the length of each text."""
        ends = np.cumsum([len(t) for t in texts])
        codes = self._code[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = codes != _GAP
        keep[1:] |= codes[:-1] != _GAP
        keep[np.concatenate([[0], ends[:-1]])[ends > np.concatenate([[0], ends[:-1]])]] = True
        before = np.concatenate([[0], np.cumsum(keep)])
        return codes[keep], np.diff(before[ends], prepend=0)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and whether each text has a letter."""
        codes, lengths = self._codes([t.lower() for t in texts])
        firsts = np.cumsum(lengths) - lengths
        parts = -(-lengths // _SEGMENT)
        text = np.repeat(np.arange(len(texts)), parts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = firsts[text] + number * _SEGMENT
        size = np.minimum(_SEGMENT, lengths[text] - number * _SEGMENT)
        order = np.argsort(-size, kind="stable")
        text, begin, size = text[order], begin[order], size[order]
        state = np.repeat(self._starts, len(text), axis=1)
        count = np.zeros_like(state)
        active = np.searchsorted(-size, -np.arange(1, _SEGMENT + 1), "right")
        for step in range(int(size[0]) if len(size) else 0):
            n = active[step]
            cell = self._moved(state[:, :n], codes[begin[:n] + step])
            count[:, :n] += cell & 1
            state[:, :n] = cell >> 1
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, text, count.T)
        letter = np.concatenate([[0], np.cumsum(codes != _GAP)])
        return total, letter[firsts + lengths] > letter[firsts]

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The cheapest language of each text and its probability if every bit saved halves the odds of the others."""
        count, lettered = self.phrases(texts)
        cost = count * self.bits
        best = cost.argmin(axis=1)
        share = 1.0 / np.exp2(np.maximum(cost.min(axis=1)[:, None] - cost, -1000)).sum(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, share, 0.0)


def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return held(samples, "parser", lambda: CrossParser(dict(samples)))


def with_language(df: DataFrame, samples: dict[str, str], text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with a struct of each whole text's language ``lang_pred`` and its ``score`` from 0 to 1.

    Null texts, texts without a letter, and every text if there is no sample,
    are ``und`` with score 0.  Ties go to the language that sorts first.  A
    column named ``into`` is replaced.
    """
    text_tasks(df.sparkSession)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
    key = tuple(sorted(samples.items()))

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores, some, size = [], [], [], 0

        def finish() -> None:
            found, sure = _parser(key).identify(some) if key else ([UNDETERMINED] * len(some), np.zeros(len(some)))
            names.extend(found)
            scores.extend(sure)
            some.clear()

        for t in texts:
            some.append(t.as_py() or "")
            size += len(some[-1])
            if size >= _CHARACTERS_AT_ONCE:
                finish()
                size = 0
        if some:
            finish()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    return df.withColumn(into, identify(F.col(f"`{text}`")))
