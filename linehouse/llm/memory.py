"""Reduce the memory footprint of Python workers between tasks.

Workers are reused across tasks, and their allocators would otherwise retain the peak memory used by any batch. That
counts against the executor's memory even when only the JVM is active.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing memory before each batch and at the end of the task."""

    def iter_with_cleanup(batches: Batches) -> Batches:
        for batch in batches:
            release_memory()
            yield batch

    def run(batches: Batches) -> Batches:
        yield from func(iter_with_cleanup(batches))
        release_memory()

    return df.mapInArrow(run, schema)
