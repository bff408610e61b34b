"""Per-worker cache that holds a single loaded vocabulary for as long as consecutive tasks use it.

Spark reuses Python workers for the whole application. If each worker retained every vocabulary it had loaded, along
with its word cache, that memory would be unavailable to later stages just when their shuffles fill the executor heap.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa

Loaded = TypeVar("Loaded")

_cache: dict[tuple[Callable, str], Any] = {}
_used_keys: set[tuple[Callable, str]] = set()


def resident(load: Callable[[str], Loaded]) -> Callable[[str], Loaded]:
    """Cache the result of ``load`` for a file until another resource is loaded or a task finishes without using it."""

    @wraps(load)
    def load_cached(file: str) -> Loaded:
        key = load, file
        if key not in _cache:
            _evict()
            _cache[key] = load(file)
        _used_keys.add(key)
        return _cache[key]

    return load_cached


@contextmanager
def one_task() -> Iterator[None]:
    """Track cache usage during a task, then evict the cached resource if the task did not use it."""
    _used_keys.clear()
    yield
    if _cache.keys() - _used_keys:
        _evict()


def _evict() -> None:
    """Clear the cache and return its memory to the OS. Arrow and libc retain freed memory until told to release it."""
    _cache.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
