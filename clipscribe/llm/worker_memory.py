"""Release unused Python worker memory between tasks.

Spark reuses workers, and the Arrow and NumPy allocators retain freed memory. Without an explicit
release, each worker would stay at its peak memory usage, even while later joins fill the JVM heap.
"""

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def releases_memory(work: Callable) -> Callable:
    """Decorate a function or generator to return freed memory to the OS when it completes."""

    def function_wrapper(*args):
        result = work(*args)
        _release_memory()
        return result

    def generator_wrapper(*args):
        yield from work(*args)
        _release_memory()

    return wraps(work)(
        generator_wrapper if inspect.isgeneratorfunction(work) else function_wrapper
    )


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
