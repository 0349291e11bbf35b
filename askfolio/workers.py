"""Helpers that bound the memory usage of Python workers, regardless of task size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from askfolio.session import ship_package

PORTION_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless already configured.

    With Spark's default limit, every task can hold several copies of 64 MB of text off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C heap, which also backs NumPy arrays.
    pa.system_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def iter_byte_views(values: pa.Array) -> Iterator[memoryview]:
    """Yield a zero-copy view of each string or binary value. Nulls yield an empty view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[values.offset :]
    data_view = memoryview(data or b"")
    for start, length in zip(starts.tolist(), byte_lengths(values).tolist()):
        yield data_view[start : start + length]


def portions(values: pa.Array, max_bytes: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each of at most ``max_bytes``.

    A single value that exceeds the limit gets its own slice.
    """
    for row_slice in _slice_by_size(byte_lengths(values), max_bytes):
        yield values[row_slice]
    release_memory()


def batch_portions(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like :func:`portions`, but slice record batches by the byte size of one column."""
    for batch in batches:
        for row_slice in _slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
    release_memory()


def iter_record_batches(records: pa.Array, fields: Sequence[str]) -> Iterator[pa.Array]:
    """Like :func:`portions`, but slice a struct array by the total byte size of string ``fields``."""
    for row_slice in _slice_by_size(
        sum(byte_lengths(records.field(name)) for name in fields), PORTION_BYTES
    ):
        yield records[row_slice]
    release_memory()


def map_values(
    values: pa.Array, func: Callable[[Any], Any], return_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to each string or binary value, holding one slice at a time as Python objects."""
    chunks = [
        pa.array(list(map(func, chunk.to_pylist())), return_type)
        for chunk in portions(values)
    ]
    return pa.chunked_array(chunks, return_type).combine_chunks()


def _slice_by_size(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_bytes
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop
