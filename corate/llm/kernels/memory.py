"""Reduce the memory footprint of idle Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system.

    The Arrow and libc allocators both retain freed memory. An executor keeps more Python workers than it has cores and
    rotates through them, so each worker would otherwise stay at the peak memory usage of its largest task.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
