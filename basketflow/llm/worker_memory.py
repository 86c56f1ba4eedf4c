"""The one large object that a Python worker keeps from task to task.

Spark reuses its Python workers. Tokenizers and the words they remember are worth
keeping while tasks need them, but the next operator needs the memory. What is freed
goes back to the system: the allocators would hold on to it, and a worker lives long.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
_kept: dict[tuple, Any] = {}


def keep(key: tuple, make: Callable[[], Any]) -> Any:
    """The object made for ``key``; what was kept for another key is dropped."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Drops what was kept and gives free memory back to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)
