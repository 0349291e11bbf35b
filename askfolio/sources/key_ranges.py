"""Range partitioning on composite keys: assigning rows to ranges and choosing split points."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    greatest,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from askfolio.partitioning import estimate_row_bytes

_SAMPLES_PER_RANGE = 256
_MAX_SAMPLES = 1 << 20
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class KeyRanges:
    """Contiguous ranges covering the key space, indexed from 0 in ascending order, nulls first."""

    def __init__(self, key: StructType, starts: Sequence[str]):
        """``starts`` holds each range's inclusive lower bound as a JSON object, except range 0."""
        self.key = key.toNullable()
        self.starts = starts

    def number(self) -> Column:
        """Return the index of the range that contains each row."""
        return self._starts_before(self.key, or_at=True)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the indexes of the ranges that may contain the key prefix of any row in ``df``."""
        prefix = StructType(
            list(takewhile(lambda field: field.name in df.columns, self.key))
        )
        if not self.starts or not prefix:
            return list(range(len(self.starts) + 1))
        last = self._starts_before(prefix, or_at=True)
        first = last if prefix == self.key else self._starts_before(prefix, or_at=False)
        spans = df.agg(collect_set(array(first, last))).first()[0]
        return sorted({index for low, high in spans for index in range(low, high + 1)})

    def cuts(
        self, df: DataFrame, total_bytes: int, target_bytes: float
    ) -> dict[int, list[str]]:
        """Return split points that divide each range of ``df`` into equal-sized subranges.

        Each subrange holds at most about ``target_bytes``. The split points are estimated from a
        bounded sample of the keys, weighted by row size.
        """
        bytes_per_sample = max(
            target_bytes / _SAMPLES_PER_RANGE, total_bytes / _MAX_SAMPLES
        )
        key_sizes = df.select(
            _key_struct(self.key).alias("key"),
            estimate_row_bytes(df.schema).alias("size"),
        )
        sampled = key_sizes.filter(rand(0) * bytes_per_sample < col("size"))
        entry = struct(
            "key", greatest("size", lit(bytes_per_sample)).alias("weight")
        ).alias("_entry")
        sorted_entries = sort_array(collect_list("_entry"))
        json_keys = transform(
            sorted_entries["key"], lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS)
        )
        samples_by_range = sampled.select("key.*", entry).groupBy(
            self.number().alias("range")
        )
        split_points = defaultdict(list)
        for index, keys, weights in samples_by_range.agg(
            json_keys, sorted_entries["weight"]
        ).collect():
            cum_weights = list(accumulate(weights))
            num_splits = min(math.ceil(cum_weights[-1] / target_bytes), len(keys))
            bounds = (
                keys[bisect_right(cum_weights, cum_weights[-1] * n / num_splits)]
                for n in range(num_splits)
            )
            split_points[index] = list(dict.fromkeys(bounds))[1:]
        return split_points

    def _starts_before(self, prefix: StructType, or_at: bool) -> Column:
        """Binary-search to count the bounds below a row's key prefix, inclusive if ``or_at``."""
        if not self.starts:
            return lit(0)
        starts_json = lit(f"[{','.join(self.starts)}]")
        starts = from_json(starts_json, ArrayType(prefix), _LOSSLESS_JSON_OPTIONS)

        def advance(count: Column, step: Column) -> Column:
            start = get(starts, count + step - 1)
            key = _key_struct(prefix)
            return when(start <= key if or_at else start < key, count + step).otherwise(
                count
            )

        steps = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]
        return aggregate(lit(steps), lit(0), advance)


def _key_struct(key: StructType) -> Column:
    return struct(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in key)
    )
