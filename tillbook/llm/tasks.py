"""Limit the memory overhead of Python tasks on executors.

Spark reuses Python workers across jobs and does not track their memory. Input batches are therefore capped
in bytes, and each task releases its unused memory to the operating system.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime.shipping import ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
# Use one allocator for Arrow and NumPy, which releases large blocks immediately and the rest on request.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
    "MALLOC_MMAP_THRESHOLD_": str(2**23),
    "MALLOC_TRIM_THRESHOLD_": str(2**24),
}

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package and apply low-memory worker defaults without overriding existing session settings."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(lambda batches: iter_and_release_memory(func(batches)), schema)


def iter_and_release_memory(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results lazily, then release unused memory to the operating system."""
    yield from results
    pa.default_memory_pool().release_unused()
