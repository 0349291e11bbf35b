"""Collect the retrieved contexts of many questions with a single compact shuffle of their texts.

A context is many times larger than its question, and questions in the same scope, such as a
collection, often retrieve the same chunks. Partitioning by scope co-locates the duplicate texts, so
they compress well, both in the shuffle and in any table written from it. Only scopes with too many
questions for one task are salted across several partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    first,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

SCOPE_COLUMN = "_scope"
ROWS_COLUMN = "_rows"
HITS_PER_TASK = 1 << 16

_BUCKETS_PER_TASK = 4


def scope_hash(within: Sequence[str]) -> Column:
    """Hash the ``within`` columns into a scope key, which is used only for partitioning."""
    return xxhash64(lit(0), *within)


def estimate_num_partitions(n_hits: int) -> int:
    """Size partitions by hit count, not bytes, since hits are tiny until joined with their texts."""
    return math.ceil(n_hits / HITS_PER_TASK)


def gather_contexts(
    questions: DataFrame,
    hits_df: DataFrame,
    key: str,
    fields: Sequence[str],
    k: int,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``context`` to materialized questions: the ``fields`` of up to ``k`` hits in rank order.

    Every input must have ``SCOPE_COLUMN`` and ``key``, which must be unique among the questions.
    If ``rows`` is given, its ``_row`` values are collected into ``ROWS_COLUMN``. It must contain
    only a few rows per question.
    """
    question_cols = [
        name for name in questions.columns if name not in (key, SCOPE_COLUMN)
    ]
    union_df = questions.select(
        SCOPE_COLUMN, key, struct(*question_cols).alias("_question")
    ).unionByName(
        hits_df.select(SCOPE_COLUMN, key, struct("rank", *fields).alias("_hit")),
        allowMissingColumns=True,
    )
    aggregations = {"context": sort_array(collect_list("_hit"))}
    if rows is not None:
        union_df = union_df.unionByName(rows, allowMissingColumns=True)
        aggregations[ROWS_COLUMN] = collect_list("_row")

    # There are at most a few skewed scopes per task, so they are safe to broadcast.
    n_buckets = ceil(count("*") * k * _BUCKETS_PER_TASK / HITS_PER_TASK).alias(
        "_shares"
    )
    skewed_scopes_df = (
        questions.groupBy(SCOPE_COLUMN).agg(n_buckets).filter("_shares > 1")
    )
    salted_key = xxhash64(
        SCOPE_COLUMN, pmod(xxhash64(key), coalesce("_shares", lit(1)))
    )
    parallelism = questions.sparkSession.sparkContext.defaultParallelism
    return (
        union_df.join(broadcast(skewed_scopes_df), SCOPE_COLUMN, "left")
        .withColumn("_share", salted_key)
        .drop(SCOPE_COLUMN, "_shares")
        .repartition(
            max(parallelism, estimate_num_partitions(questions.count() * k)), "_share"
        )
        .groupBy("_share", key)
        .agg(
            first("_question", ignorenulls=True).alias("_question"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(key, "_question.*", *aggregations)
    )
