"""What a Python worker keeps from task to task.

Workers outlive the operator that filled their memory, so only the latest
operator's state is kept.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable

import pyarrow as pa

_HELD: dict = {}


def held(key: Hashable, make: Callable):
    """This worker's state for one operator, made if it isn't there; anything else is dropped."""
    if key not in _HELD:
        release()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Drop all kept state, and give back the memory of past batches."""
    _HELD.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)
