"""Helpers for processing Arrow batches in size-bounded slices and aggregating counts over them."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askfolio.workers import (
    PORTION_BYTES,
    batch_portions,
    byte_lengths,
    portions,
    prepare_workers,
    release_memory,
)

__all__ = [
    "PORTION_BYTES",
    "batch_portions",
    "byte_lengths",
    "count_items",
    "locate_file",
    "portions",
    "prepare_workers",
    "ragged_range",
    "release_memory",
    "sorted_distinct",
    "utf8_values",
    "whole_groups",
]


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by a non-null key so that no group is split across tables."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        if last_group_start := pc.index(table[key], table[key][-1]).as_py():
            yield table[:last_group_start]
        buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
    release_memory()


def locate_file(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than ``np.unique`` on short arrays of hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def count_items(
    df: DataFrame,
    column: str,
    extract_items: Callable[[pa.RecordBatch], np.ndarray],
    n_items: int,
) -> np.ndarray:
    """Count the occurrences of each item id in ``range(n_items)`` across all rows.

    Each task pre-aggregates into a local array, so neither the shuffle size nor the result size
    depends on item frequency. Batches are sliced by the byte size of ``column``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_items, np.int64)
        for batch in batch_portions(batches, column):
            np.add.at(counts, extract_items(batch), 1)
        item_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"item": item_ids.astype(np.int32), "n": counts[item_ids]}
        )

    prepare_workers(df.sparkSession)
    partial_counts = df.mapInArrow(count_partition, "item int, n long")
    table = partial_counts.groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_items, np.int64)
    totals[table["item"].to_numpy()] = table["n"].to_numpy()
    return totals
