"""Helpers for clustering passage vectors into cells, shared by exact and approximate search."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, struct

from askfolio.operators.distances import (
    VECTOR_COLUMN,
    MatchSpec,
    fit_centroids,
    to_vector_array,
    vector_matrix,
)
from askfolio.operators.rows import hash_fraction, get_top_n_rows
from askfolio.partitioning import salted_join
from askfolio.session import ship_package
from askfolio.workspace import materialize

CHILD_BITS = 10
MAX_CHILDREN = 1 << CHILD_BITS
DEFAULT_SEEDS_PER_CELL = 32


def drop_excess_duplicates(
    passages: DataFrame, match: MatchSpec, within: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate vectors that earlier duplicates always outrank in a top-k search."""
    if not match.k:
        return passages
    dedup_keys = [*within, VECTOR_COLUMN]
    max_duplicates = match.k
    if match.different:
        # A question excludes one label, which removes at most k of the remaining duplicates.
        passages = get_top_n_rows(
            passages, [*dedup_keys, match.different], match.passage_keys, max_duplicates
        )
        max_duplicates *= 2
    return get_top_n_rows(
        passages, dedup_keys, match.passage_keys, max_duplicates
    ).drop("rank")


def with_group_sizes(points: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add a ``count`` column with the size of each point's group."""
    if not group_columns:
        return points.withColumn("count", lit(points.count()))
    sizes = materialize(
        points.groupBy(struct(*group_columns).alias("_group")).count(), "sizes"
    )
    keyed_points = points.withColumn("_group", struct(*group_columns))
    key_frequency = col("count").alias("_uses")
    return salted_join(
        keyed_points, sizes.select("*", key_frequency), "_group", "_uses", "inner"
    ).drop("_group")


def seed_centres(
    points_with_counts: DataFrame,
    keys: Sequence[str],
    group_columns: Sequence[str],
    num_children: Column,
    seeds_per_cell: int = DEFAULT_SEEDS_PER_CELL,
    is_held_out: Column | bool = False,
) -> DataFrame:
    """Fit up to ``num_children`` k-means centroids per group, numbered from 0 in ``child``.

    Each group is fitted in a single task, on a sample of about ``seeds_per_cell`` points per
    centroid. Held-out points are excluded unless the group's sample has no others.
    """

    def fit_group(sample: pa.Table) -> pa.Table:
        held_out_mask = sample["_held_out"].to_numpy()
        vectors = vector_matrix(sample[VECTOR_COLUMN])[
            held_out_mask.all() | ~held_out_mask
        ]
        centroids = fit_centroids(vectors, sample["_children"][0].as_py(), 10).astype(
            np.float32
        )
        group_values = {
            name: sample[name].take(np.zeros(len(centroids), int))
            for name in group_columns
        }
        return pa.table(
            group_values
            | {
                "child": np.arange(len(centroids)),
                VECTOR_COLUMN: to_vector_array(centroids),
            }
        )

    ship_package(points_with_counts.sparkSession)
    num_children = least(num_children, lit(MAX_CHILDREN))
    schema = points_with_counts.selectExpr(
        *group_columns, "0L AS child", f"array(float(NULL)) AS {VECTOR_COLUMN}"
    ).schema
    return (
        points_with_counts.filter(
            hash_fraction(*group_columns, *keys) * col("count")
            < num_children * seeds_per_cell
        )
        .select(
            *group_columns,
            num_children.alias("_children"),
            lit(is_held_out).alias("_held_out"),
            VECTOR_COLUMN,
        )
        .groupBy(*group_columns)
        .applyInArrow(fit_group, schema)
    )
