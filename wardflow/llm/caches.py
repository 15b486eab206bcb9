"""Caches of a Python worker, one operator's at a time: reused workers do not add them up."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_KEPT: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """This worker's cache ``name``, made on first use; caches of other names are dropped."""
    if name not in _KEPT:
        drop_caches()
        _KEPT[name] = make()
    return _KEPT[name]


def drop_caches() -> None:
    _KEPT.clear()
