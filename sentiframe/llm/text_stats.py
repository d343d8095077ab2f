"""Statistics of one document's text that tell prose from junk, whatever its language."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np

#: Byte values by kind; letters beyond ASCII count as letters, through their bytes from 128 on.
_KIND = np.zeros(256, np.int64)
_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _OTHER = range(6)
for _b in range(256):
    _c = chr(_b)
    _KIND[_b] = (
        _LOWER if _b >= 128 or _c.islower() else _UPPER if _c.isupper() else _DIGIT if _c.isdigit()
        else _SPACE if _c.isspace() else _STOP if _c in ".,;:'\"-" else _OTHER
    )

NAMES = (
    "words", "symbols", "capitals", "digits", "marks", "word_length", "repeats", "frequent", "varied", "repeated_lines",
)


def text_stats(text: str | None) -> list[float]:
    """One value per name in ``NAMES``, each transformed to be roughly normal within a class.

    Shares are taken by log odds with half an occurrence added on both sides,
    so empty and very short texts stay near the middle.
    """
    data = (text or "").encode("utf-8", "replace")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=6)
    words = data.split()
    n = len(words)
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x]
    letters = int(kinds[_UPPER] + kinds[_LOWER])

    def odds(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)))

    shown = int(len(data) - kinds[_SPACE])
    return [
        float(np.log1p(n)),
        odds(int(kinds[_OTHER]), shown),
        odds(int(kinds[_UPPER]), letters),
        odds(int(kinds[_DIGIT]), shown),
        odds(int(kinds[_STOP]), shown),
        float(np.log((shown + 5.0) / (n + 1.0))),
        odds(sum(map(eq, words, words[1:])), max(n - 1, 0)),
        odds(max(counts.values(), default=0), n),
        float(np.log((len(counts) + 1.0) / (n + 1.0))),
        odds(len(lines) - len(set(lines)), len(lines)),
    ]
