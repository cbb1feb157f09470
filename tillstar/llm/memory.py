"""Memory of Python workers.

A worker process outlives its tasks, and both Arrow and the C library keep what a
task has freed. Without giving it back, each kind of task adds its own peak to what
the next ones start from.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextlib.contextmanager
def small_batches(spark: SparkSession, rows: int = 1024) -> Iterator[None]:
    """Send whole texts to Python workers in batches of few rows while jobs run inside.

    The executor keeps the buffers of its largest batches outside its heap.
    """
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)


def keep_batches_small(spark: SparkSession, rows: int = 1024) -> None:
    """The same from now on, for whole texts that reach the workers only when the caller writes a result."""
    if not 0 < int(spark.conf.get(_ROWS)) <= rows:  # 0 or less sets no limit
        spark.conf.set(_ROWS, str(rows))


def slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts in ``column`` take at most ``size`` bytes together; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def return_memory() -> None:
    """Give freed memory back to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
