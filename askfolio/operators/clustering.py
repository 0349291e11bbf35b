"""K-means clustering of passage vectors into a small number of non-empty cells.

Centroids are initialized from a bounded sample, then refined with Lloyd's algorithm over all
passages. Each iteration is one scan that shuffles only a row of partial sums per task and cell.
Unlike Spark ML's k-means, the result is independent of partitioning and has no empty cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct

from askfolio.operators.distances import (
    VECTOR_COLUMN,
    sum_vectors_by_cell,
    fit_centroids,
    find_nearest_centroids,
    to_vector_array,
    vector_matrix,
)
from askfolio.operators.rows import hash_fraction
from askfolio.session import ship_package

MAX_CELLS = 1024
DEFAULT_SEED_ROWS = 8192


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    ``anchors`` are the centroids used for nearest-centroid assignment, and ``centres`` are the
    means of the resulting cells.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, passages: DataFrame) -> DataFrame:
        """Add each passage's ``cell`` and its squared ``distance`` to that cell's centre."""
        ship_package(passages.sparkSession)

        @arrow_udf("struct<cell: int, distance: double>")
        def assign_cells(column: pa.Array) -> pa.Array:
            vectors = vector_matrix(column)
            cells, _ = find_nearest_centroids(vectors, self.anchors)
            distances = ((vectors - self.centres[cells]) ** 2).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(cells, pa.int32()), pa.array(distances)], ["cell", "distance"]
            )

        columns = {
            "cell": col("_place.cell"),
            "distance": F.round("_place.distance", 9),
        }
        return (
            passages.withColumn("_place", assign_cells(VECTOR_COLUMN))
            .withColumns(columns)
            .drop("_place")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per cell with its size, centre and anchor."""
        columns = {
            "cell": np.arange(len(self.sizes), dtype=np.int32),
            "size": self.sizes,
            "centre": to_vector_array(self.centres),
            "anchor": to_vector_array(self.anchors),
        }
        return spark.createDataFrame(pa.table(columns))


class _PassStats(NamedTuple):
    """Statistics from one iteration, covering the non-empty cells in cell order."""

    sizes: np.ndarray
    means: np.ndarray
    moved: int
    outliers: np.ndarray


def cluster_vectors(
    passages: DataFrame,
    key: str,
    cells: int = 32,
    tolerance: float = 0.015,
    max_iterations: int = 200,
    sample_size: int = DEFAULT_SEED_ROWS,
) -> Clustering:
    """Run k-means until the fraction of passages that would be reassigned is at most ``tolerance``.

    The result has ``cells`` cells, or one per distinct vector if there are fewer. About
    ``sample_size`` vectors are collected to initialize the centroids; every subsequent iteration
    scans all passages.
    """
    if not 1 <= cells <= MAX_CELLS:
        raise ValueError(
            f"cells must be from 1 to {MAX_CELLS}; use a cell tree for more"
        )
    ship_package(passages.sparkSession)
    n_passages = passages.count()
    if not n_passages:
        return Clustering(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0, dtype=np.int64)
        )
    sample = (
        passages.filter(hash_fraction(key) < sample_size / n_passages)
        .select(VECTOR_COLUMN)
        .toArrow()
    )
    centroids = fit_centroids(vector_matrix(sample[VECTOR_COLUMN]), cells)
    candidate = None

    for _ in range(max_iterations):
        stats = _scan(passages, centroids, candidate.anchors if candidate else None)
        if candidate and stats.moved <= tolerance * n_passages:
            return candidate
        # Reseed missing or empty cells with the farthest vectors of the largest-radius cells.
        new_seeds = stats.outliers[: cells - len(stats.sizes)]
        is_stable = len(stats.sizes) == len(centroids) and not len(new_seeds)
        candidate = (
            Clustering(centroids, stats.means, stats.sizes) if is_stable else None
        )
        # Round to the vectors' float32 precision so the mean of duplicates equals them exactly.
        centroids = (
            np.concatenate([stats.means, new_seeds])
            .astype(np.float32)
            .astype(np.float64)
        )
    raise RuntimeError(f"the cells did not settle in {max_iterations} passes")


def _scan(
    passages: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> _PassStats:
    """Assign all vectors to ``centroids`` and count reassignments relative to ``prev_centroids``."""
    n_cells, dimension = centroids.shape

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = vector_matrix(batch[VECTOR_COLUMN])
            cells, distances = find_nearest_centroids(vectors, centroids)
            prev_cells = (
                cells
                if prev_centroids is None
                else find_nearest_centroids(vectors, prev_centroids)[0]
            )
            sizes = np.bincount(cells, minlength=n_cells)
            farthest_indices = np.lexsort((distances, cells))[sizes.cumsum() - 1]
            columns = {
                "cell": np.arange(n_cells),
                "size": sizes,
                "moved": np.bincount(cells[cells != prev_cells], minlength=n_cells),
                "total": to_vector_array(sum_vectors_by_cell(vectors, cells, n_cells)),
                "reach": distances[farthest_indices],
                "outlier": to_vector_array(vectors[farthest_indices]),
            }
            yield pa.record_batch(columns).filter(sizes > 0)

    sum_exprs = ", ".join(f"sum(total[{i}])" for i in range(dimension))
    cell_stats = (
        passages.select(VECTOR_COLUMN)
        .mapInArrow(
            aggregate_batches,
            """cell long, size long, moved long, total array<double>, reach double,
            outlier array<double>""",
        )
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            expr(f"array({sum_exprs}) AS total"),
            F.max(struct("reach", "outlier")).alias("farthest"),
        )
        .select("cell", "size", "moved", "total", "farthest.*")
        .toArrow()
        .sort_by("cell")
    )
    sizes = cell_stats["size"].to_numpy()
    max_distances = cell_stats["reach"].to_numpy()
    outlier_order = np.argsort(-max_distances, kind="stable")[
        : np.count_nonzero(max_distances)
    ]
    return _PassStats(
        sizes=sizes,
        means=vector_matrix(cell_stats["total"]) / sizes[:, None],
        moved=int(cell_stats["moved"].to_numpy().sum()),
        outliers=vector_matrix(cell_stats["outlier"])[outlier_order],
    )
