"""Approximate nearest neighbour search over a persisted hierarchical k-means tree.

Cells are split level by level until they hold at most a few thousand passages. A question
descends the tree along its nearest cells and is compared only with the passages in the leaves it
reaches.

The number of cells to probe depends on the data. To tune it, a sample of distinct vectors is held
out from training and saved with its ground-truth neighbours. These vectors are routed through the
tree like questions, with an increasing number of probes, until they reach the target recall.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from askfolio.operators.blocks import match_few_questions, match_in_blocks, rank_hits
from askfolio.operators.cells import (
    CHILD_BITS,
    DEFAULT_SEEDS_PER_CELL,
    MAX_CHILDREN,
    seed_centres,
    with_group_sizes,
    drop_excess_duplicates,
)
from askfolio.operators.distances import VECTOR_COLUMN, MatchSpec, match_block
from askfolio.operators.rows import hash_fraction
from askfolio.partitioning import is_small
from askfolio.session import ship_package
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.tables import Table
from askfolio.workspace import materialize

DEFAULT_RECALL = 0.98
DEFAULT_HELD_OUT = 512

_MEASURED_NEIGHBOURS = 4
_TRIALS_PER_DESCENT = 6


class CellTree:
    """A persisted index of passages keyed by leaf cell, with the centroids of all cells."""

    def __init__(self, spark: SparkSession, folder: str):
        self.points = KeyedTable(spark, f"{folder}/points", ["cell"])
        self.held_out = Table(spark, f"{folder}/held-out")
        self.centres = Table(spark, f"{folder}/centres")

    @classmethod
    def build(
        cls,
        passages: DataFrame,
        keys: Sequence[str],
        folder: str,
        *,
        different: str | None = None,
        cell_size: float | None = None,
        fanout: int = MAX_CHILDREN,
        seeds_per_cell: int = DEFAULT_SEEDS_PER_CELL,
        held_out: int = DEFAULT_HELD_OUT,
    ) -> "CellTree":
        """Build the index in a new folder. All passages must have valid vectors.

        Args:
            different: A column whose value must differ between a question and its matches.
            cell_size: The target number of distinct vectors per leaf. By default it grows with
                the index until searching a leaf costs as much as shuffling a question to it.
            fanout: The target maximum number of children per cell.
            seeds_per_cell: The number of passages sampled to initialize each centroid. Each
                centroid is then updated to the mean of all passages in its cell.
            held_out: Roughly how many distinct vectors to hold out to measure recall; at most 10%.
        """
        tree = cls(passages.sparkSession, folder)
        if tree.centres.exists():
            raise FileExistsError(f"{folder} holds a search structure already")
        num_rows, num_distinct = passages.agg(
            count("*"), approx_count_distinct(_vector_hash())
        ).first()
        num_leaves = max(
            1.0,
            num_distinct
            / (cell_size or float(np.clip(4 * num_distinct**0.5, 128, 4096))),
        )
        depth = max(1, math.ceil(math.log(num_leaves, fanout)))
        is_held_out = hash_fraction(VECTOR_COLUMN) * num_distinct < min(
            held_out, num_distinct / 10
        )

        points = passages.select(*_get_search_columns(keys, different))
        points_with_counts = points.withColumns(
            {"cell": lit(0).cast("long"), "count": lit(num_rows)}
        )
        level_centroids = []
        nearest_spec = MatchSpec(keys, ["cell"], k=1)
        for level in range(1, depth + 1):
            num_children = ceil(
                col("count") / max(1.0, num_rows / num_leaves ** (level / depth))
            )
            seeds = seed_centres(
                points_with_counts,
                keys,
                ["cell"],
                num_children,
                seeds_per_cell,
                is_held_out,
            )
            cell_id_expr = f"shiftleft(cell, {CHILD_BITS}) + child AS cell"
            seeds = seeds.selectExpr("cell AS parent", cell_id_expr, VECTOR_COLUMN)
            means = _compute_centroids(
                _explode_cells(_descend_one_level(points, seeds, nearest_spec)),
                is_held_out,
            )
            level_centroids.append(
                materialize(means.withColumn("level", lit(level)), "centres")
            )
            points = _explode_cells(
                _descend_one_level(points, level_centroids[-1], nearest_spec)
            )
            if level < depth:
                points = materialize(points, "points")
                points_with_counts = with_group_sizes(points, ["cell"])
        tree.points.overwrite(points.drop("visit"))

        points = tree.points.read()
        tree.held_out.overwrite(
            _with_ground_truth_cells(points, is_held_out, different)
        )
        non_empty_cells = _get_non_empty_cells(points, depth, different)
        centroids = reduce(DataFrame.unionByName, level_centroids).join(
            non_empty_cells, ["level", "cell"]
        )
        properties = {"keys": list(keys), "different": different, "depth": depth}
        tree.centres.overwrite(centroids, properties)
        return tree

    def probes_for(self, recall: float, at_least: int = 1) -> int:
        """Return a probe count that achieves the target ``recall`` on the held-out vectors.

        The count is doubled, with no upper limit, until recall meets the target with a margin of
        two standard errors. Without held-out vectors, the result is enough to probe every cell.
        """
        if not 0 <= recall <= 1:
            raise ValueError(f"recall must be from 0 to 1, not {recall}")
        vectors, probes = self.held_out.read(), at_least
        # At depth 1, fewer probes select a prefix of the same cells, so trials share one traversal.
        num_trials = (
            _TRIALS_PER_DESCENT if self.centres.properties()["depth"] == 1 else 1
        )
        while True:
            probe_counts = [probes << doublings for doublings in range(num_trials)]
            routed = self._route(vectors, ["digest"], probe_counts[-1])
            recall_table = routed.select(
                *map(_recall_at_probes, probe_counts)
            ).toArrow()
            if not len(recall_table):
                return max(probes, self.centres.read().count())
            for probe_count, column in zip(probe_counts, recall_table.columns):
                recalls = column.to_numpy()
                if recalls.mean() - 2 * recalls.std() / len(recalls) ** 0.5 >= recall:
                    return probe_count
            probes = 2 * probe_counts[-1]

    def search(
        self,
        questions: DataFrame,
        keys: Sequence[str],
        k: int,
        probes: int | None = None,
    ) -> DataFrame:
        """Return up to ``k`` nearby passages per question, with exact ``distance`` and ``rank``.

        Increasing ``probes`` searches more cells and improves recall; see :meth:`probes_for`.
        At least ``k`` cells are probed and each contains an eligible passage, so a question gets
        fewer than ``k`` results only if the index has no more eligible passages.
        """
        properties = self.centres.properties()
        match = MatchSpec(
            keys, properties["keys"], k=k, different=properties["different"]
        )
        # Questions are farther from the passages than held-out vectors are, so double the probes.
        probes = max(k, probes or 2 * self.probes_for(DEFAULT_RECALL, at_least=k))
        question_vectors = questions.select(*_get_search_columns(keys, match.different))
        routed = _explode_cells(
            materialize(self._route(question_vectors, keys, probes), "visits")
        )
        points = self.points.read()
        if not is_small(points):
            points = drop_excess_duplicates(
                self.points.lookup(routed.select("cell")), match
            )
        return rank_hits(match_in_blocks(routed, points, match, ["cell"]), match)

    def _route(
        self, questions: DataFrame, keys: Sequence[str], probes: int
    ) -> DataFrame:
        """Add each question's leaf ``cells``, found by a beam search of width ``probes``."""
        properties = self.centres.properties()
        centroids = self.centres.read()
        probe_spec = MatchSpec(
            keys, ["cell"], k=probes, different=properties["different"]
        )
        for level in range(1, properties["depth"] + 1):
            if level > 1:
                questions = _explode_cells(materialize(questions, "visits"))
            questions = _descend_one_level(
                questions, centroids.filter(f"level = {level}"), probe_spec
            )
        return questions


def find_related_passages(
    passages: DataFrame, folder: str, k: int = 4, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Link each ``passage_id`` to ``k`` neighbours (``related_id``) with a different ``path``."""
    candidates = passages.select(
        col("passage_id").alias("related_id"), "path", VECTOR_COLUMN
    )
    cross_path_spec = MatchSpec(["passage_id"], ["related_id"], k=k, different="path")
    deduplicated = materialize(
        drop_excess_duplicates(candidates, cross_path_spec), "candidates"
    )
    tree = CellTree.build(deduplicated, ["related_id"], folder, different="path")
    return tree.search(passages, ["passage_id"], k, tree.probes_for(recall, at_least=k))


def _vector_hash() -> Column:
    return xxhash64(VECTOR_COLUMN)


def _recall_at_probes(probes: int) -> Column:
    """Return the fraction of ``true_cells`` found in the first ``probes`` entries of ``cells``."""
    probed_cells = F.slice("cells", 1, probes)
    recalled_cells = F.filter(
        "true_cells", lambda cell: array_contains(probed_cells, cell)
    )
    return (size(recalled_cells) / size("true_cells")).alias(f"with_{probes}")


def _get_search_columns(keys: Sequence[str], different: str | None) -> list[str]:
    return list(dict.fromkeys([*keys, *filter(None, [different]), VECTOR_COLUMN]))


def _compute_centroids(points: DataFrame, is_held_out: Column) -> DataFrame:
    """Compute each cell's mean vector, excluding held-out points unless the cell has no others."""
    mean = coalesce(avg(when(~col("held_out"), col("col"))), avg("col"))
    return (
        points.withColumn("held_out", is_held_out)
        .select("cell", "held_out", posexplode(VECTOR_COLUMN))
        .groupBy("cell", "pos")
        .agg(mean.cast("float").alias("value"))
        .groupBy("cell")
        .agg(
            sort_array(collect_list(struct("pos", "value")))["value"].alias(
                VECTOR_COLUMN
            )
        )
        .withColumn("parent", shiftright("cell", CHILD_BITS))
    )


def _descend_one_level(
    points: DataFrame, centroids: DataFrame, match: MatchSpec
) -> DataFrame:
    """Return one row per point, with the nearest ``cells`` among its current cells' children."""
    if "cell" not in points.columns:
        return _descend_from_root(points, centroids, match)
    keys = list(match.question_columns)
    hits = match_in_blocks(
        points.withColumnRenamed("cell", "parent"), centroids, match, ["parent"]
    )
    nearest_children = (
        rank_hits(hits, match).groupBy(*keys).agg(collect_list("cell").alias("cells"))
    )
    return points.filter("visit = 0").drop("visit", "cell").join(nearest_children, keys)


def _descend_from_root(
    points: DataFrame, centroids: DataFrame, match: MatchSpec
) -> DataFrame:
    ship_package(points.sparkSession)
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        centroids.toArrow().combine_chunks()
    )
    input_columns = _get_search_columns([], match.different)

    @arrow_udf("array<long>")
    def nearest_cells(*columns: pa.Array) -> pa.Array:
        batch = pa.table(list(columns), input_columns)
        if not len(broadcast_centroids.value):
            return pa.nulls(len(batch), pa.list_(pa.int64()))
        hits = match_block(batch, broadcast_centroids.value, match)
        offsets = np.searchsorted(hits["_row"], np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(offsets, hits["cell"].combine_chunks())

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in an empty-array filter.
    return points.withColumn(
        "cells", nearest_cells.asNondeterministic()(*input_columns)
    )


def _explode_cells(points: DataFrame) -> DataFrame:
    return points.selectExpr("*", "posexplode(cells) AS (visit, cell)").drop("cells")


def _get_non_empty_cells(
    points: DataFrame, depth: int, different: str | None
) -> DataFrame:
    """Return non-empty cells, labelled with their ``different`` value if all passages share it."""
    ancestors = [
        struct(
            lit(level).alias("level"),
            shiftright("cell", CHILD_BITS * (depth - level)).alias("cell"),
        )
        for level in range(1, depth + 1)
    ]
    cells = points.select(inline(array(*ancestors)), *filter(None, [different]))
    if different is None:
        return cells.distinct()
    has_single_label = (F.min(different) == F.max(different)) & (
        count(different) == count("*")
    )
    return cells.groupBy("level", "cell").agg(
        when(has_single_label, F.min(different)).alias(different)
    )


def _with_ground_truth_cells(
    points: DataFrame, is_held_out: Column, different: str | None
) -> DataFrame:
    """Return the held-out vectors with the ``true_cells`` of their nearest distinct neighbours.

    A vector's own duplicates are excluded because they are always found and would inflate recall.
    """
    label_aggs = [F.min(different).alias(different)] if different else []
    distinct_points = points.groupBy(VECTOR_COLUMN).agg(
        F.min("cell").alias("cell"), *label_aggs
    )
    held_out_vectors = (
        distinct_points.filter(is_held_out)
        .withColumn("digest", _vector_hash())
        .drop("cell")
        .toArrow()
    )
    match = MatchSpec(
        ["digest"], ["other", "cell"], k=_MEASURED_NEIGHBOURS + 1, different=different
    )
    hits = match_few_questions(
        held_out_vectors, distinct_points.withColumn("other", _vector_hash()), match
    )
    return (
        rank_hits(hits, match)
        .filter("other != digest")
        .groupBy("digest")
        .agg(collect_list("cell").alias("true_cells"))
        .join(points.sparkSession.createDataFrame(held_out_vectors), "digest")
    )
