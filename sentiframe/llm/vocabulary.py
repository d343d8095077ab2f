"""Word-end byte-pair vocabularies: from a text to the symbols that merging starts with.

Reads the JSON format of the ``tokenizers`` library for vocabularies that lower
the text's case, drop white space and mark the last symbol of a word.  Merging
itself is in ``token_count`` (counts only) and ``bpe`` (ids and back).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import regex

from sentiframe.llm.held import held

#: Words of a lower-cased text, as the vocabulary's file states them.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: ``str.split`` also splits at these four separators, which are not white space in Unicode.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = regex.compile(r"\s+")


def default_path() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_file(path: str | None = None) -> str:
    """The vocabulary file's text, which is shipped to the tasks (a few MB at most)."""
    with open(path or default_path(), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others take the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Vocabulary:
    """Symbols, merges and special strings of one vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.left = [ids[a] for a, _ in pairs]
        self.right = [ids[b] for _, b in pairs]
        self.merged = [ids[a + b] for a, b in pairs]
        #: Rank of each mergeable pair of ids; the lowest rank merges first.
        self.rank = {(a, b): r for r, (a, b) in enumerate(zip(self.left, self.right))}
        letters = _byte_letters()
        self._inner = np.array([ids[x] for x in letters], np.int64)
        self._last = np.array([ids[x + end] for x in letters], np.int64)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        names = {i: s for s, i in ids.items()} | {i: s for s, i in self._special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def words(self, chunk: str) -> list[int | bytes]:
        """Of a chunk without white space: ids of special strings, and the bytes of each word between them."""
        if any(s in chunk for s in self._special):
            return [w for part in self._split.split(chunk) if part for w in self._part(part)]
        return self._part(chunk)

    def _part(self, part: str) -> list[int | bytes]:
        if part in self._special:
            return [self._special[part]]
        if part.isascii():
            part = part.lower()
        else:
            part = "".join([c.lower() for c in unicodedata.normalize("NFC", part)])
        if part.isalpha():
            return [part.encode("utf-8")]
        return [w.encode("utf-8") for w in _WORDS.findall(part)]

    def symbols(self, words: bytes, length: int) -> np.ndarray:
        """First symbols of words of ``length`` bytes each, one word per row."""
        data = np.frombuffer(words, np.uint8).reshape(-1, length)
        found = self._inner[data]
        found[:, -1] = self._last[data[:, -1]]
        return found


def chunks(text: str) -> list[str]:
    """The text cut at Unicode white space, which no word of the vocabulary spans."""
    if any(c in text for c in _SEPARATORS):
        return [c for c in _SPACES.split(text) if c]
    return text.split()


def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text, which a worker process keeps."""
    return held(text, "vocabulary", lambda: Vocabulary(text))
