"""A persisted table of passages and their vectors, tied to the embedding model that produced them.

Passages are sorted by collection and path and split into parts of bounded size, so updating a
document rewrites only one part, even in a huge collection. To search a large index, a second copy
of its vectors is stored by cell (see :mod:`askfolio.operators.bounded_cells`) and kept in sync
with every change.
"""

import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from askfolio.functions.citations import top_level_folder
from askfolio.functions.text import WORD
from askfolio.functions.vectors import is_valid_vector, squared_norm, vector_status
from askfolio.operators import search
from askfolio.operators.blocks import SearchLimits, rank_hits
from askfolio.operators.bounded_cells import BoundedCells, TableVersions
from askfolio.operators.distances import VECTOR_COLUMN, MatchSpec
from askfolio.partitioning import is_small
from askfolio.settings import Chunking
from askfolio.sources import files
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.lookups import prefilter_by_key
from askfolio.sources.tables import BatchKey
from askfolio.workspace import materialize

CHUNK_KEYS = ("path", "chunk_no")

HAS_WORDS = "has_words"
"""A derived column that is not stored, but can scope a search like any stored column."""

_SORT_KEYS = ("collection", "path")


class IndexMismatchError(ValueError):
    """The index was built with a different embedding model or dimension than the one given."""


class VectorIndex:
    """Passages with ``path``, ``chunk_no``, ``embedding`` and any metadata, stored by collection."""

    def __init__(
        self, spark: SparkSession, folder: str, limits: SearchLimits = SearchLimits()
    ):
        self.spark = spark
        self.folder = folder
        self.limits = limits
        self.table = self._table(spark, folder)
        manifest = self.table.properties()
        self.model: str = manifest["model"]
        self.dimension: int = manifest["dimension"]
        self.keys: list[str] = manifest["keys"]
        self.chunking = (
            Chunking(**manifest["chunking"]) if manifest["chunking"] else None
        )

    @staticmethod
    def _table(spark: SparkSession, folder: str) -> KeyedTable:
        return KeyedTable(spark, folder, _SORT_KEYS, split_by=["chunk_no"])

    @classmethod
    def exists(cls, spark: SparkSession, folder: str) -> bool:
        return cls._table(spark, folder).exists()

    @classmethod
    def save(
        cls,
        passages: DataFrame,
        folder: str,
        model: str,
        dimension: int,
        chunking: Chunking | None = None,
        keys: Sequence[str] = CHUNK_KEYS,
    ) -> "VectorIndex":
        """Atomically overwrite the passages and the manifest in ``folder``.

        Omit ``chunking`` for passages that were embedded externally. ``collection`` defaults to
        the top-level folder of the path, and ``change_id``, which a refresh sets, defaults to null.
        ``keys`` are the columns that identify a passage in search results.
        """
        manifest = {
            "model": model,
            "dimension": dimension,
            "keys": list(keys),
            "chunking": asdict(chunking) if chunking else None,
        }
        defaults = {
            "collection": top_level_folder(col("path")),
            "change_id": lit(None).cast("long"),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in passages.columns
        }
        cls._table(passages.sparkSession, folder).overwrite(
            passages.withColumns(missing), manifest
        )
        return cls(passages.sparkSession, folder)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, model: str, dimension: int
    ) -> "VectorIndex":
        """Open an existing index and validate that it matches the given model and dimension."""
        index = cls(spark, folder)
        index.require(model, dimension)
        return index

    def require(self, model: str, dimension: int) -> None:
        if (model, dimension) != (self.model, self.dimension):
            raise IndexMismatchError(
                f"{self.folder} was embedded by {self.model} in {self.dimension} dimensions, "
                f"not by {model} in {dimension}"
            )

    def passages(self, collections: DataFrame | None = None) -> DataFrame:
        """Return all passages, or those in the parts that hold the given ``collection`` values."""
        if collections is None:
            return _drop_version_markers(self.table.read())
        return _drop_version_markers(
            self.table.parts_of(collections.select("collection"))
        )

    def searchable(self, collections: DataFrame | None = None) -> DataFrame:
        """Return the :meth:`passages` that have valid vectors."""
        return self._usable(self.passages(collections))

    def checked(self) -> DataFrame:
        """Return all passages with their vector ``status`` and, if it is ``ok``, ``squared_norm``."""
        vector = col("embedding")
        return (
            self.passages()
            .withColumn("status", vector_status(vector, self.dimension))
            .withColumn(
                "squared_norm", when(col("status") == "ok", squared_norm(vector))
            )
        )

    def nearest(
        self,
        questions: DataFrame,
        match: MatchSpec,
        *,
        within: Sequence[str] = (),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Run an exact nearest-neighbour search, like :func:`askfolio.operators.search.nearest`.

        If cells are saved, only the files that can contain a match are read. Otherwise the first
        search that is large enough to need cells saves them for later searches to reuse.
        """
        cells = self.cells(within)
        if cells is None:
            candidates = self.searchable(questions if "collection" in within else None)
            passages = _with_scope_columns(candidates, within)
            options = {
                "limits": self.limits,
                "fit_cells": partial(self.save_cells, within),
            }
            return search.nearest(
                questions, passages, match, within=within, carry=carry, **options
            )

        extra_keys = [
            name for name in _SORT_KEYS if carry and name not in match.passage_keys
        ]
        hits = cells.match(
            questions, replace(match, passage_keys=[*match.passage_keys, *extra_keys])
        )
        if match.k:
            hits = rank_hits(hits, match)
        if not carry:
            return hits
        hits = materialize(hits, "hits")
        payload_df = self.table.parts_of(hits).select(*match.passage_keys, *carry)
        if not is_small(payload_df):
            payload_df = prefilter_by_key(payload_df, hits, *match.passage_keys)
        return payload_df.join(hits.drop(*extra_keys), list(match.passage_keys))

    def cells(self, within: Sequence[str] = ()) -> BoundedCells | None:
        """Return the saved cells for this search scope, or None if they are missing or stale."""
        manifest_path = self._cells_record(within)
        if not files.exists(self.spark, manifest_path):
            return None
        manifest = files.read_json(self.spark, manifest_path)
        return self._cells_named(
            manifest["name"], within, TableVersions(*manifest["versions"])
        )

    def save_cells(self, within: Sequence[str] = ()) -> BoundedCells:
        """Fit and save cells unless they already exist. Overwriting the index invalidates them."""
        if cells := self.cells(within):
            return cells
        manifest_path = self._cells_record(within)
        cells = self._cells_named(uuid.uuid4().hex, within)
        cells.fit(self._for_cells(self.table.read(), within))
        self._publish(cells, manifest_path)
        return cells

    def prepare(self, within: Sequence[str] = ()) -> None:
        """Save cells up front if any search scoped by these columns could need them."""
        if self.cells(within) is None:
            group_sizes = self.passages().groupBy(*within).count()
            if group_sizes.filter(
                col("count") > self.limits.unpruned_rows(self.dimension)
            ).head():
                self.save_cells(within)

    def refit_cells(self) -> None:
        """Refit groups that have outgrown their cells. Only the index's single writer may do this."""
        saved_cells = self._saved_cells()
        cells_to_refit = [
            cells for cells in saved_cells if not cells.outgrown_groups().isEmpty()
        ]
        if not cells_to_refit:
            return
        # Commit a new index version for the refit, so that a failed refit is never used.
        self.table.append(self.table.no_rows())
        for cells in saved_cells:
            if cells in cells_to_refit:
                cells.refit_outgrown()
            self._publish(cells, self._cells_record(cells.within))

    def replace_documents(
        self, documents: DataFrame, passages: DataFrame, batch: BatchKey | None = None
    ) -> None:
        """Atomically replace all passages of the paths in ``documents`` with ``passages``.

        ``documents`` has a row for each ``collection`` under which a ``path`` may be stored. The
        index schema is preserved: metadata columns missing from ``passages`` are set to null. If
        all documents are new, their passages are appended instead of merged.
        """
        if self.table.holds(batch):
            return
        stored_df = self.table.parts_of(documents.select(*_SORT_KEYS))
        old_rows = stored_df.join(documents.select("path"), "path", "left_semi")
        new_rows = self.table.no_rows()
        for df in (passages, documents):
            new_rows = new_rows.unionByName(df, allowMissingColumns=True)
        new_rows = new_rows.select(*stored_df.columns)
        if saved_cells := self._saved_cells():
            new_rows = materialize(new_rows, "passages")
        write = self.table.append if old_rows.isEmpty() else self.table.merge
        write(new_rows, batch)
        for cells in saved_cells:
            cells.replace(
                *(self._for_cells(df, cells.within) for df in (old_rows, new_rows))
            )
            self._publish(cells, self._cells_record(cells.within))

    def _publish(self, cells: BoundedCells, manifest_path: str) -> None:
        """Write the cell manifest. If jobs race on the same index version, the first writer wins."""
        manifest = {"name": cells.folder.rpartition("/")[2], "versions": cells.versions}
        with suppress(FileExistsError):
            files.write_json(self.spark, manifest_path, manifest)

    def _usable(self, passages: DataFrame) -> DataFrame:
        if self.chunking:
            # This library built the index from documents and validated each vector on embedding.
            return passages
        return passages.filter(is_valid_vector(col(VECTOR_COLUMN), self.dimension))

    def _for_cells(self, rows: DataFrame, within: Sequence[str]) -> DataFrame:
        columns = dict.fromkeys([*within, *_SORT_KEYS, *self.keys, VECTOR_COLUMN])
        return _with_scope_columns(
            self._usable(_drop_version_markers(rows)), within
        ).select(*columns)

    def _cells_named(
        self,
        name: str,
        within: Sequence[str],
        versions: TableVersions = TableVersions(),
    ) -> BoundedCells:
        folder = f"{self.folder}/cells/{name}"
        keys = list(dict.fromkeys(["path", *self.keys]))
        return BoundedCells(self.spark, folder, keys, within, self.limits, versions)

    def _cells_record(self, within: Sequence[str]) -> str:
        """Return the cell manifest path. It is per index version, so a failed update is never used."""
        return f"{self.folder}/{'-'.join(['searched', *within])}/{self.table.version()}.json"

    def _saved_cells(self) -> list[BoundedCells]:
        name_parts = (
            name.split("-") for name in files.list_subfolders(self.spark, self.folder)
        )
        scopes = [within for prefix, *within in name_parts if prefix == "searched"]
        return list(filter(None, map(self.cells, scopes)))


def _with_scope_columns(passages: DataFrame, within: Sequence[str]) -> DataFrame:
    if HAS_WORDS not in within:
        return passages
    return passages.withColumn(HAS_WORDS, col("chunk_text").rlike(WORD))


def _drop_version_markers(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``chunk_no``, which only record their document's version."""
    return rows.filter("chunk_no IS NOT NULL")
