"""Exact vector search over passages stored by cell, using cell bounds to skip most files.

Each passage is assigned to the cell with the nearest centroid. Each cell stores a bounding sphere,
which suits dense vectors, and a bounding box, which suits sparse ones. A question searches its
nearest cell first, then only the cells whose sphere and box both fall within the distance of the
matches found there. When pruning is ineffective that is nearly every cell, so cells are grouped in
*bundles* of about one block: a question is sent once per bundle, with a bitmask of cells to search.

Incremental updates never move centroids or shrink bounds. A group that has received more new
passages than it was fitted on is therefore *outgrown*, and can be refitted independently. This
happens at most once per doubling, so refits process at most twice as many passages as were added.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from askfolio.functions.vectors import squared_norm
from askfolio.operators.blocks import (
    DEFAULT_BLOCK_BYTES,
    SearchLimits,
    match_in_blocks,
    rank_hits,
)
from askfolio.operators.cells import (
    seed_centres,
    with_group_sizes,
    drop_excess_duplicates,
)
from askfolio.operators.distances import BOUNDING_BOX_COLUMNS, VECTOR_COLUMN, MatchSpec
from askfolio.partitioning import is_small
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.workspace import materialize

_MAX_BUNDLE_CELLS = 63


class TableVersions(NamedTuple):
    """A consistent snapshot of the bounds and members tables. None means the latest version."""

    bounds: int | None = None
    members: int | None = None


class BoundedCells:
    """A persisted index of each group's passages by ``_cell``, with cell centroids and bounds."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        within: Sequence[str] = (),
        limits: SearchLimits = SearchLimits(),
        versions: TableVersions = TableVersions(),
    ):
        """Open the index. Passages with the same value of ``keys[0]`` are always replaced together.

        Searches read the given ``versions``, so they never see another job's partial updates.
        """
        self.folder = folder
        self.within = list(within)
        self.limits = limits
        self.versions = versions
        self._cell = [*within, "_cell"]
        self.bounds = KeyedTable(spark, f"{folder}/bounds", self._cell)
        self.members = KeyedTable(
            spark, f"{folder}/members", [*self._cell, keys[0]], split_by=keys[1:]
        )

    def fit(self, passages: DataFrame) -> None:
        """Fit centroids on a sample of each group, then write all passages and cell bounds."""
        passages = materialize(passages, "passages")
        centroids = self._fit_centres(passages)
        self.members.overwrite(self._with_nearest_cell(passages, centroids))
        self.bounds.overwrite(
            self._enclose(_to_singleton_bounds(self.members.read(), room=1), centroids)
        )
        self._note_versions()

    def outgrown_groups(self) -> DataFrame:
        """Return the groups whose insertions exceed their fitted size by over ``cell_rows``."""
        groups = (
            self.bounds.read().groupBy(*self.within).agg(F.sum("_room").alias("_room"))
        )
        return groups.filter(col("_room") < -self.limits.cell_rows)

    def refit_outgrown(self) -> None:
        """Recluster the outgrown groups, rewriting only the table parts that contain them."""
        groups = materialize(self.outgrown_groups(), "outgrown").select(*self.within)
        old_bounds, old_members = (
            table.lookup(groups) if self.within else table.read()
            for table in (self.bounds, self.members)
        )
        passages = old_members.drop("_cell", "distance")
        centroids = self._fit_centres(passages)
        assigned = materialize(self._with_nearest_cell(passages, centroids), "placed")
        self.members.merge(assigned, removed=old_members)
        self.bounds.merge(
            self._enclose(_to_singleton_bounds(assigned, room=1), centroids),
            removed=old_bounds,
        )
        self._note_versions()

    def replace(self, removed: DataFrame, added: DataFrame) -> None:
        """Delete and insert passages. Existing centroids are unchanged, and bounds never shrink.

        A new group starts with a single cell.
        """
        old_bounds = self.bounds.parts_of(removed.unionByName(added))
        centroids = old_bounds.select(*self._cell, VECTOR_COLUMN)
        new_centroids = (
            added.groupBy(*self.within)
            .agg(F.min(VECTOR_COLUMN).alias(VECTOR_COLUMN))
            .dropna()
        )
        if self.within:
            new_centroids = new_centroids.join(centroids, self.within, "left_anti")
        if self.within or centroids.isEmpty():
            centroids = centroids.unionByName(
                new_centroids.withColumn("_cell", lit(0).cast("long"))
            )
        centroids = materialize(centroids, "centres")

        changes = removed.withColumn("_added", lit(False))
        changes = changes.unionByName(added.withColumn("_added", lit(True)))
        assigned = materialize(self._with_nearest_cell(changes, centroids), "placed")
        inserts = assigned.filter("_added").drop("_added")
        all_bounds = old_bounds.unionByName(
            _to_singleton_bounds(inserts, room=-1), allowMissingColumns=True
        )
        self.bounds.merge(self._enclose(all_bounds, centroids))
        self.members.merge(inserts, removed=assigned.filter("NOT _added"))
        self._note_versions()

    def match(self, questions: DataFrame, match: MatchSpec) -> DataFrame:
        """Return unranked candidates that include each question's best matches."""
        columns = [
            *match.question_columns,
            *self.within,
            *filter(None, [match.different]),
            VECTOR_COLUMN,
        ]
        questions = questions.select(*dict.fromkeys(columns))
        bounds = self.bounds.parts_of(
            questions.select(*self.within), self.versions.bounds
        )
        if not self.within:
            return self._match_by_bounds(questions, bounds, match)

        # Most groups are small, and a single-cell group has nothing to prune.
        only_cell = expr("IF(count(*) = 1, min(_cell), NULL) AS _cell")
        single_cell_groups = materialize(
            bounds.groupBy(*self.within).agg(only_cell).dropna(), "sole"
        )
        if single_cell_groups.isEmpty():
            return self._match_by_bounds(questions, bounds, match)
        members = self.members.parts_of(single_cell_groups, self.versions.members)
        assigned = questions.join(single_cell_groups, self.within)
        single_cell_hits = match_in_blocks(
            assigned, members, match, self._cell, self.limits.block_bytes
        )
        remaining = (
            df.join(single_cell_groups, self.within, "left_anti")
            for df in (questions, bounds)
        )
        return single_cell_hits.unionByName(self._match_by_bounds(*remaining, match))

    def _match_by_bounds(
        self, questions: DataFrame, bounds: DataFrame, match: MatchSpec
    ) -> DataFrame:
        block_bytes = self.limits.block_bytes
        keys = list(match.question_columns)
        assigned = self._with_nearest_cell(questions, bounds).drop("distance")
        assigned = materialize(assigned, "homed")
        members = self._members_of(assigned, match)
        initial_hits = match_in_blocks(
            assigned, members, match, self._cell, block_bytes
        )
        if match.k:
            initial_hits = materialize(rank_hits(initial_hits, match), "hits")
            kth_distances = initial_hits.filter(col("rank") == match.k).select(
                *keys, "distance"
            )
            assigned = assigned.join(kth_distances, keys, "left").fillna(
                {"distance": math.inf}
            )
        else:
            assigned = assigned.withColumn("distance", lit(match.max_distance))
        assigned = assigned.withColumnRenamed("distance", "_limit")
        return initial_hits.drop("rank").unionByName(
            self._match_elsewhere(assigned, bounds, match)
        )

    def _match_elsewhere(
        self, assigned: DataFrame, bounds: DataFrame, match: MatchSpec
    ) -> DataFrame:
        """Return matches outside each question's assigned ``_cell`` and within its ``_limit``."""
        renames = {"_cell": "_home", "_flags": "_home_flag"}
        assigned = _bundle_cells(assigned, self.limits).withColumnsRenamed(renames)
        # Widen the radius to include pairs that tie only after their distances are rounded.
        tolerance = 0 if match.decimals is None else 10.0**-match.decimals
        range_queries = assigned.withColumn("_radius", sqrt(col("_limit") + tolerance))
        overlap_spec = MatchSpec(
            assigned.columns, ["_cell"], radius="_radius", flags="_flags"
        )
        overlaps = match_in_blocks(
            range_queries, _bundle_cells(bounds, self.limits), overlap_spec, self.within
        )
        unsearched_mask = expr("IF(_cell = _home, _flags & ~_home_flag, _flags)")
        probes = overlaps.withColumn("_flags", unsearched_mask).filter("_flags != 0")
        probes = materialize(
            probes.drop("distance", *renames.values()), "visits", "zstd"
        )

        bit_positions = explode(sequence(lit(0), lit(_MAX_BUNDLE_CELLS - 1)))
        probed_cells = (
            probes.groupBy(*self._cell)
            .agg(bit_or("_flags").alias("_flags"))
            .withColumn("_place", bit_positions)
            .filter("getbit(_flags, _place) = 1")
            .withColumn("_cell", col("_cell") + col("_place"))
        )
        members = _bundle_cells(self._members_of(probed_cells, match), self.limits)
        question_columns = [*match.question_columns, "_limit"]
        masked_spec = replace(match, question_columns=question_columns, flags="_flags")
        hits = match_in_blocks(
            probes, members, masked_spec, self._cell, self.limits.block_bytes
        )
        return hits.filter("distance <= _limit").drop("_limit")

    def _members_of(self, cells: DataFrame, match: MatchSpec) -> DataFrame:
        members = self.members.parts_of(
            cells.select(*self._cell), self.versions.members
        )
        return (
            members
            if is_small(members)
            else drop_excess_duplicates(members, match, self.within)
        )

    def _note_versions(self) -> None:
        self.versions = TableVersions(self.bounds.version(), self.members.version())

    def _fit_centres(self, passages: DataFrame) -> DataFrame:
        rows_per_block = self.limits.block_bytes / (4 * array_size(VECTOR_COLUMN))
        num_cells = ceil(
            col("count") / least(lit(self.limits.cell_rows), rows_per_block)
        )
        keys = self.members.order[len(self._cell) :]
        centroids = seed_centres(
            with_group_sizes(passages, self.within), keys, self.within, num_cells
        )
        return materialize(centroids.withColumnRenamed("child", "_cell"), "centres")

    def _with_nearest_cell(self, rows: DataFrame, centroids: DataFrame) -> DataFrame:
        """Assign each row its nearest cell. A group's centroids fit in one block, so it gets one."""
        nearest_spec = MatchSpec(rows.columns, ["_cell"], k=1, decimals=None)
        return match_in_blocks(
            rows, centroids, nearest_spec, self.within, 2 * DEFAULT_BLOCK_BYTES
        )

    def _enclose(self, bounds: DataFrame, centroids: DataFrame) -> DataFrame:
        """Aggregate the bounds into one bounding sphere and box per cell, and join its centroid."""
        scalar_aggs = [
            F.max("_radius").alias("_radius"),
            F.min("_least_norm").alias("_least_norm"),
        ]
        interval_aggs = [
            F.min("_ends._low").alias("_low"),
            F.max("_ends._high").alias("_high"),
        ]
        intervals = sort_array(collect_list(struct("pos", "_low", "_high")))
        box_aggs = [intervals["_low"].alias("_low"), intervals["_high"].alias("_high")]
        return (
            bounds.select(
                "*", posexplode(arrays_zip("_low", "_high")).alias("pos", "_ends")
            )
            .groupBy(*self._cell, "pos")
            .agg(*scalar_aggs, *interval_aggs, F.sum("_room").alias("_room"))
            .groupBy(*self._cell)
            .agg(*scalar_aggs, *box_aggs, F.max("_room").alias("_room"))
            .join(centroids, self._cell)
        )


def _bundle_cells(rows: DataFrame, limits: SearchLimits) -> DataFrame:
    """Encode each row's cell as the first ``_cell`` of its bundle plus a bit in ``_flags``."""
    cells_per_block = floor(
        limits.block_bytes / limits.cell_rows / (4 * array_size(VECTOR_COLUMN))
    )
    offset = col("_cell") % least(
        greatest(cells_per_block, lit(1)), lit(_MAX_BUNDLE_CELLS)
    )
    bitmask = call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
    return rows.withColumn("_flags", bitmask).withColumn("_cell", col("_cell") - offset)


def _to_singleton_bounds(members: DataFrame, room: int) -> DataFrame:
    """Convert each passage to the bounds of a cell containing only that passage.

    ``room`` is the change in spare capacity: 1 for a fitted passage, -1 for one inserted later.
    """
    vector = col(VECTOR_COLUMN)
    box_columns = dict(
        zip(BOUNDING_BOX_COLUMNS, [vector, vector, squared_norm(vector)])
    )
    return members.withColumns(
        box_columns | {"_radius": sqrt("distance"), "_room": lit(room)}
    )
