"""A memo of bounded size for values that Python tasks compute per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes a value once and keeps it while the key stays in use.

    At ``limit`` entries the current generation is set aside and a new one
    begins; a key found in the older generation moves back into the new one.
    So at most two generations are held, and frequent keys survive.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
