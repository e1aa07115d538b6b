"""Values that a Python worker makes once and keeps for all its tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa


def once(key: tuple, make: Callable[[], Any]) -> Any:
    """The process's value for the key, made at the first call.

    Functions travel to the workers together with their module's variables, so
    a module variable would be new in every task.
    """
    kept = vars(sys).setdefault("_lineqa_once", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def released(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same function over Arrow batches, after which its process gives free memory back.

    Spark keeps idle Python workers for later stages; what they hold would be missing there.
    """

    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)

    return run
