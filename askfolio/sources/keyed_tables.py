"""Parquet tables whose upsert cost scales with the size of the changes, not of the table.

A table is range-partitioned by its keys into *parts*, which are sized by uncompressed bytes. A
merge or lookup reads only the parts that cover its keys, and a part that exceeds the size limit is
split. Rows that change together should therefore have adjacent keys: if there is a time column,
use it as the leading key.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from askfolio.partitioning import is_small, measured_bytes, estimate_row_bytes
from askfolio.sources import files
from askfolio.sources.key_ranges import KeyRanges
from askfolio.sources.tables import BatchKey, Part, Table, conform_to_schema
from askfolio.workspace import materialize

PART_BYTES_SETTING = "spark.askfolio.table.partBytes"
DEFAULT_PART_BYTES = 64 << 20

# Parts may exceed the configured size to keep their count at roughly this limit.
_MAX_PARTS = 1 << 16
_MAX_APPENDS = 32
# Below this fraction of the part size, use the on-disk size to avoid a Spark job to measure it.
_UNKNOWN_SIZE_FRACTION = 1 / 16
_KEY_RANGE_COLUMN = "key_range"

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Aggregates rows that share the given keys. It must accept its own output as input."""


class KeyedTable(Table):
    """A table in the order of its keys, in parts of at most ``spark.askfolio.table.partBytes``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rule: MergeRule | None = None,
        split_by: Sequence[str] = (),
    ):
        """Without a ``rule``, incoming rows replace all stored rows with the same keys.

        ``split_by`` lists extra sort columns that let a skewed key span several parts.
        """
        super().__init__(spark, path)
        self.keys = list(keys)
        self.rule = rule
        self.order = [*keys, *split_by]

    def holds(self, batch: BatchKey | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return bool(batch) and batch.number <= self._marker().last_batches.get(
            batch.stream_id, -1
        )

    def parts_of(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Return all rows of the parts that cover the leading key columns of ``wanted``."""
        marker = self._existing_marker(version)
        part_ids = self._ranges(marker.columns, marker.parts).touched_by(wanted)
        return self._scan(
            marker.columns, [marker.parts[part_id] for part_id in part_ids]
        )

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows that match ``wanted``, using all of its columns as the join key."""
        return self.parts_of(wanted).join(
            _distinct_keys(wanted), wanted.columns, "left_semi"
        )

    def merge(
        self,
        rows: DataFrame,
        batch: BatchKey | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows. A micro-batch that has already been committed is skipped.

        Stored rows whose keys are in ``removed`` are deleted first, in the same commit.
        """
        if self.holds(batch):
            return
        marker = self._marker()
        if self.rule:
            rows = self.rule(rows, self.keys)
        if not marker.version:
            return self._commit(rows, marker, batch)

        rows = conform_to_schema(rows, marker.columns, self.path)
        if len(marker.parts) > 1 or not self.rule:
            rows = materialize(rows, "changes")
        changed_keys = rows.select(*self.keys)
        if removed is not None:
            changed_keys = changed_keys.union(removed.select(*self.keys))
        affected_ids = set(
            self._ranges(marker.columns, marker.parts).touched_by(changed_keys)
        )
        stored_df = self._scan(
            marker.columns, [marker.parts[part_id] for part_id in affected_ids]
        )
        if (delete_keys := removed if self.rule else changed_keys) is not None:
            join_key = struct(*self.keys)
            delete_keys = _distinct_keys(delete_keys.select(join_key.alias("_key")))
            stored_df = stored_df.join(
                delete_keys, join_key == col("_key"), "left_anti"
            )
        merged_df = stored_df.unionByName(rows)
        if self.rule:
            merged_df = self.rule(merged_df, self.keys).select(*rows.columns)
        parts = [
            Part(part.start) if i in affected_ids else part
            for i, part in enumerate(marker.parts)
        ]
        self._commit(merged_df, replace(marker, parts=parts), batch)

    def append(self, rows: DataFrame, batch: BatchKey | None = None) -> None:
        """Like :meth:`merge`, but insert-only. A part is rewritten only when it is full."""
        if not self.holds(batch):
            marker = self._marker()
            rows = (
                conform_to_schema(rows, marker.columns, self.path)
                if marker.version
                else rows
            )
            self._commit(rows, marker, batch)

    def _write(self, rows: DataFrame, parts: Sequence[Part]) -> list[Part]:
        updated_parts = self._add(rows, parts)
        max_bytes = max(
            self._part_bytes(),
            2 * sum(part.size for part in updated_parts) // _MAX_PARTS,
        )
        split_points = defaultdict(list)
        if oversized := [
            part
            for part, old in zip(updated_parts, parts)
            if part != old and part.size > max_bytes
        ]:
            ranges = self._ranges(rows.schema, updated_parts)
            size = sum(part.size for part in oversized)
            split_points = ranges.cuts(
                self._scan(rows.schema, oversized), size, max_bytes / 2
            )

        parts_to_rewrite, new_parts = [], []
        for part_id, part in enumerate(updated_parts):
            if split_points[part_id] or len(part.folders) > _MAX_APPENDS:
                parts_to_rewrite.append(part)
                new_parts += map(Part, [part.start, *split_points[part_id]])
            else:
                new_parts.append(part)
        if not parts_to_rewrite:
            return updated_parts
        stored_df = self._scan(rows.schema, parts_to_rewrite)
        # A multi-part write shuffles anyway, and a large scan has enough parallelism until then.
        if len(new_parts) == 1 or is_small(stored_df):
            stored_df = stored_df.hint("rebalance")
        return self._add(stored_df, new_parts)

    def _add(self, rows: DataFrame, parts: Sequence[Part]) -> list[Part]:
        """Write rows to a new folder in each target part. A single part needs no shuffle."""
        folder = self._new_folder()
        updated_parts = list(parts)
        if len(parts) == 1:
            rows.write.parquet(f"{self.path}/{folder}")
            size = files.size(self.spark, f"{self.path}/{folder}")
            if size > _UNKNOWN_SIZE_FRACTION * self._part_bytes():
                size = measured_bytes(self._scan(rows.schema, [Part(folders=[folder])]))
            return [updated_parts[0].with_folder(folder, size)]

        assigned_df = rows.withColumn(
            _KEY_RANGE_COLUMN, self._ranges(rows.schema, parts).number()
        )
        sorted_df = assigned_df.hint(
            "rebalance", _KEY_RANGE_COLUMN
        ).sortWithinPartitions(_KEY_RANGE_COLUMN, *self.order)
        sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy=_KEY_RANGE_COLUMN)
        written_df = self.spark.read.schema(assigned_df.schema).parquet(
            f"{self.path}/{folder}"
        )
        for part_id, size in (
            written_df.groupBy(_KEY_RANGE_COLUMN)
            .agg(F.sum(estimate_row_bytes(rows.schema)))
            .collect()
        ):
            updated_parts[part_id] = updated_parts[part_id].with_folder(
                f"{folder}/{_KEY_RANGE_COLUMN}={part_id}", size
            )
        return updated_parts

    def _part_bytes(self) -> int:
        return int(self.spark.conf.get(PART_BYTES_SETTING, None) or DEFAULT_PART_BYTES)

    def _ranges(self, schema: StructType, parts: Sequence[Part]) -> KeyRanges:
        key_schema = StructType([schema[name] for name in self.order])
        return KeyRanges(key_schema, [part.start for part in parts[1:]])


def added_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key. Use as the merge rule for running totals."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums).select(*rows.columns)


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and rebalance keys. AQE splits a skewed key only if both join sides reshuffle."""
    return keys.distinct().hint("rebalance")
