"""Parquet tables with atomic overwrites and appends.

Every write goes to a new folder, which becomes visible only after a commit marker is written or
the folder is renamed. As a result, a failed write leaves the previous version readable, a job can
read the table it is writing, and replayed micro-batches are detected. Reads are always plain
Parquet scans. Nothing is deleted unless the session enables :mod:`askfolio.sources.retention`.
"""

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.types import StructType

from askfolio.sources import files
from askfolio.sources.retention import get_retention_tracker
from askfolio.workspace import new_scratch_path

_DATA_PREFIX = "data-"
_APPEND_COLUMN = "log_append"
_PARTITION_COLUMN = "log_partition"
_PARTITION_DIGITS = 2


class BatchKey(NamedTuple):
    """Identifies one micro-batch of a stream. The key is stable across restarts."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number}"


class Part(NamedTuple):
    """A range partition: the folders and byte size of keys from ``start`` up to the next part."""

    start: str | None = None
    folders: Sequence[str] = ()
    size: int = 0

    def with_folder(self, folder: str, size: int) -> "Part":
        return Part(self.start, [*self.folders, folder], self.size + size)


@dataclass(frozen=True)
class _CommitMarker:
    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    parts: Sequence[Part] = (Part(),)
    last_batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> set[str]:
        return {folder for part in self.parts for folder in part.folders}


class Table:
    """A versioned table that is overwritten in full. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[files.OwnedFolder] = []

    def exists(self) -> bool:
        return files.exists(self.spark, self._marker_file(1))

    def version(self) -> int:
        """Return the latest version, which equals the number of commits."""
        # Versions are consecutive, so an exponential search finds the latest without listing them.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._marker_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def properties(self) -> dict[str, Any]:
        """Return the table properties stored by the last overwrite."""
        return self._existing_marker().properties

    def read(self) -> DataFrame:
        marker = self._existing_marker()
        return self._scan(marker.columns, marker.parts)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._scan(self._existing_marker().columns, [])

    def overwrite(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Replace the table's contents with ``rows``, unmodified."""
        empty_marker = replace(
            self._marker(), parts=[Part()], properties=dict(properties or {})
        )
        self._commit(rows, empty_marker)

    def superseded_folders(self) -> list[str]:
        """Return the folders that belong only to earlier versions or failed writes.

        They are safe to delete while no job is writing the table or reading an earlier version.
        """
        referenced = self._existing_marker().folders
        partly_referenced, candidates = {
            folder.partition("/")[0] for folder in referenced
        } - referenced, []
        for top_folder in files.list_subfolders(self.spark, self.path):
            if top_folder in partly_referenced:
                candidates += (
                    f"{top_folder}/{name}"
                    for name in files.list_subfolders(
                        self.spark, f"{self.path}/{top_folder}"
                    )
                )
            elif top_folder.startswith(_DATA_PREFIX):
                candidates.append(top_folder)
        return sorted(
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        )

    def _commit(
        self, rows: DataFrame, marker: _CommitMarker, batch: BatchKey | None = None
    ) -> None:
        """Write rows, then commit a new marker that adds their folders to ``marker``'s parts."""
        retention = get_retention_tracker(self.spark, self.path)
        next_marker = replace(
            marker,
            version=marker.version + 1,
            schema=rows.schema.jsonValue(),
            parts=self._write(rows, marker.parts),
            last_batches=marker.last_batches | dict([batch] if batch else []),
        )
        files.write_json(
            self.spark, self._marker_file(next_marker.version), asdict(next_marker)
        )
        written_folders, self._written = self._written, []
        if retention:
            retention.after_commit(written_folders, next_marker.folders)

    def _write(self, rows: DataFrame, parts: Sequence[Part]) -> list[Part]:
        folder = self._new_folder()
        rows.write.parquet(f"{self.path}/{folder}")
        return [Part(folders=[folder])]

    def _scan(self, schema: StructType, parts: Iterable[Part]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for part in parts for folder in part.folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _new_folder(self) -> str:
        self._written.append(
            folder := files.OwnedFolder(self.spark, self.path, _DATA_PREFIX)
        )
        return folder.name

    def _marker_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _marker(self, version: int | None = None) -> _CommitMarker:
        if not (version := version or self.version()):
            return _CommitMarker()
        marker_json = files.read_json(self.spark, self._marker_file(version))
        return _CommitMarker(
            **marker_json | {"parts": [Part(*part) for part in marker_json["parts"]]}
        )

    def _existing_marker(self, version: int | None = None) -> _CommitMarker:
        marker = self._marker(version)
        if not marker.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return marker


class Log:
    """An append-only table. Each append gets its own folder, so concurrent writers are safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_by: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        """``sort_by`` sorts each file, so that filters on those columns can skip most of it.

        Rows are hash-partitioned into 256 folders by the string column ``partition_by``, and
        sorted by it within each. An append's file count thus scales with size, not cardinality.
        """
        self.spark = spark
        self.path = path
        self.sort_by = list(sort_by)
        self.partition_by = partition_by
        self._schema_file = f"{path}/schema.json"
        self._rows = f"{path}/rows"

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_file)

    def holds(self, batch: BatchKey | None) -> bool:
        """Return whether the micro-batch has already been appended."""
        return bool(batch) and files.exists(
            self.spark, f"{self._rows}/{_APPEND_COLUMN}={batch.name}"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._columns()).parquet(
            self._rows, recursiveFileLookup=True
        )

    def partition(self, value: str) -> DataFrame:
        """Return the rows where ``partition_by`` equals ``value``, scanning only its partition."""
        schema = self._columns()
        digest = hashlib.sha256(value.encode()).hexdigest()
        # Earlier versions used the full digest as the partition name.
        partition_names = [digest[:_PARTITION_DIGITS], digest]
        path_glob = (
            f"{self._rows}/*/{_PARTITION_COLUMN}={{{','.join(partition_names)}}}"
        )
        if not files.matches_any(self.spark, path_glob):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema.toDDL()}, {_PARTITION_COLUMN} string")
        rows = reader.option("basePath", self._rows).parquet(path_glob)
        predicate = col(_PARTITION_COLUMN).isin(partition_names) & (
            col(self.partition_by) == value
        )
        return rows.filter(predicate).drop(_APPEND_COLUMN, _PARTITION_COLUMN)

    def append(self, rows: DataFrame, batch: BatchKey | None = None) -> None:
        """Append rows. A micro-batch that has already been appended is skipped."""
        if self.holds(batch):
            return
        if self.exists():
            rows = conform_to_schema(rows, self._columns(), self.path)
        else:
            files.make_folder(self.spark, self._rows)
            with suppress(FileExistsError):
                files.write_json(self.spark, self._schema_file, rows.schema.jsonValue())
        sort_columns = self.sort_by
        if self.partition_by:
            hash_prefix = sha2(self.partition_by, 256).substr(1, _PARTITION_DIGITS)
            rows = rows.withColumn(_PARTITION_COLUMN, hash_prefix).hint(
                "rebalance", _PARTITION_COLUMN
            )
            sort_columns = [_PARTITION_COLUMN, self.partition_by, *sort_columns]
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        append_id = uuid.uuid4().hex
        staging_path = f"{self.path}/drafts/{append_id}"
        rows.write.parquet(
            staging_path, partitionBy=_PARTITION_COLUMN if self.partition_by else None
        )
        files.rename(
            self.spark,
            staging_path,
            f"{self._rows}/{_APPEND_COLUMN}={batch.name if batch else append_id}",
        )

    def missing(
        self, rows: DataFrame, keys: Sequence[str], stored_filter: Column | str = "true"
    ) -> DataFrame:
        """Anti-join ``rows`` on ``keys`` against the stored rows that match ``stored_filter``."""
        if not self.exists():
            return rows
        return rows.join(
            self.read().filter(stored_filter).select(*keys), list(keys), "left_anti"
        )

    def _columns(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(files.read_json(self.spark, self._schema_file))


def create_scratch_table(spark: SparkSession, purpose: str) -> Table:
    return Table(spark, new_scratch_path(spark, purpose))


def conform_to_schema(rows: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Validate column names and types against ``schema``, and reorder the columns to match it."""
    if dict(rows.dtypes) != {
        column.name: column.dataType.simpleString() for column in schema
    }:
        raise ValueError(
            f"{path} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
        )
    return rows.select(*schema.names)
