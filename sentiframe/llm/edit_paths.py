"""Strings of edits that share their beginnings.

A string is a linked node: its last letter and the string before it.  A node
also knows its ancestors at distances 1, 2, 4 and so on and a hash of its whole
string, so two strings are compared by searching for the end of their common
beginning.  Strings of equal hashes are read once to make sure that they are the
same, and remembered as twins.
"""

from __future__ import annotations

_PRIME = (1 << 61) - 1
_BASE = 1_000_003

EMPTY = 0


class EditPaths:
    def __init__(self, prime: int = _PRIME):
        self._prime = prime
        self._letter = [""]
        self._depth = [0]
        self._hash = [0]
        self._up: list[list[int]] = [[]]
        self._twin: dict[int, int] = {}

    def add(self, path: int, letter: str) -> int:
        """The string ``path`` with one more letter."""
        above, far = [path], path
        while len(self._up[far]) >= len(above):
            far = self._up[far][len(above) - 1]
            above.append(far)
        self._letter.append(letter)
        self._depth.append(self._depth[path] + 1)
        self._hash.append((self._hash[path] * _BASE + ord(letter)) % self._prime)
        self._up.append(above)
        return len(self._letter) - 1

    def text(self, path: int) -> str:
        letters = []
        while path != EMPTY:
            letters.append(self._letter[path])
            path = self._up[path][0]
        return "".join(reversed(letters))

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings of the same length are equal."""
        if self._hash[a] != self._hash[b]:
            return False
        walked = []
        while (a := self._twin.get(a, a)) != (b := self._twin.get(b, b)):
            if self._letter[a] != self._letter[b]:
                return False
            walked.append((max(a, b), min(a, b)))
            a, b = self._up[a][0], self._up[b][0]
        self._twin.update(walked)
        return True

    def _cut(self, path: int, length: int) -> int:
        while (more := self._depth[path] - length) > 0:
            path = self._up[path][more.bit_length() - 1]
        return path

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` sorts before string ``b``."""
        length = min(self._depth[a], self._depth[b])
        x, y = self._cut(a, length), self._cut(b, length)
        if self._same(x, y):
            return self._depth[a] < self._depth[b]
        for k in reversed(range(len(self._up[x]))):
            if k < len(self._up[x]) and not self._same(self._up[x][k], self._up[y][k]):
                x, y = self._up[x][k], self._up[y][k]
        return self._letter[x] < self._letter[y]
