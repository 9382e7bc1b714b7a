"""Utilities for limiting Python worker memory usage.

Spark reuses workers, and their allocators retain freed memory. After running several different
operators, an executor's idle workers would otherwise hold the combined peak memory of all of them.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless the session already sets a limit.

    Python workers process only that much text at a time, so larger batches just consume off-heap
    memory, at several times the batch size per task.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, SLICE_BYTES)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the operating system after the block completes."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
