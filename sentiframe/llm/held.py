"""Large objects that a Python worker keeps between batches: those of one owner at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, dict[str, Any]] = {}


def held(owner: Hashable, name: str, build: Callable[[], Any]) -> Any:
    """The ``owner``'s object ``name``, built at its first use.

    The objects of another owner are given up.  Workers outlive the operators
    of a job, and would otherwise gather the tables of all of them.
    """
    if owner not in _held:
        _held.clear()
        _held[owner] = {}
    objects = _held[owner]
    if name not in objects:
        objects[name] = build()
    return objects[name]
