"""Exact vector search between a table of questions and a table of passages.

Both tables need unique keys and an ``embedding`` column of valid vectors of the same dimension.
Distances are squared Euclidean. Three strategies produce the same result:

* If the measured size of the questions is small, they are broadcast and the passages are scanned
  without a shuffle.
* If every group's passages fit in a few blocks, each question block is compared with all of them.
* Otherwise the passages are partitioned into :mod:`askfolio.operators.bounded_cells`, and most
  cells are pruned for each question.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    sort_array,
    struct,
)

from askfolio.operators.blocks import (
    BlockLayout,
    SearchLimits,
    match_few_questions,
    prune_columns,
    rank_hits,
)
from askfolio.operators.bounded_cells import BoundedCells
from askfolio.operators.cells import drop_excess_duplicates
from askfolio.operators.distances import MatchSpec
from askfolio.partitioning import is_small, measured_bytes
from askfolio.workspace import materialize, new_scratch_path


def nearest(
    questions: DataFrame,
    passages: DataFrame,
    match: MatchSpec,
    *,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    limits: SearchLimits = SearchLimits(),
    fit_cells: Callable[[], BoundedCells] | None = None,
) -> DataFrame:
    """Return matching pairs with their ``distance`` and, for a top-k search, a 1-based ``rank``.

    Args:
        within: Equi-join keys. A question is only compared with passages that match on them.
        carry: Additional passage columns to return. They are joined to the final hits only.
        fit_cells: Returns the passages' cells when needed. By default, temporary cells are built.
    """
    pruned_questions, pruned_passages = prune_columns(
        questions, passages, match, within
    )
    can_broadcast = not within and limits.broadcast_bytes > 0
    if can_broadcast and measured_bytes(pruned_questions) <= limits.broadcast_bytes:
        hits = match_few_questions(pruned_questions.toArrow(), pruned_passages, match)
    else:
        hits = _match_in_bulk(
            pruned_questions, pruned_passages, match, within, limits, fit_cells
        )
        if carry and is_small(pruned_questions) and is_small(passages):
            # Hits are tiny until joined with their texts and would coalesce into too few partitions.
            num_partitions = hits.sparkSession.sparkContext.defaultParallelism
            hits = hits.repartition(num_partitions, *match.question_columns)
    if match.k:
        hits = rank_hits(hits, match)
    if not carry:
        return hits
    passage_details = passages.select(*match.passage_keys, *carry)
    # Broadcast the hits when they are small to avoid shuffling the texts of a large index.
    if not is_small(passages):
        hits = materialize(hits, "hits")
        if measured_bytes(hits) <= limits.broadcast_bytes:
            hits = broadcast(hits)
    return passage_details.join(hits, list(match.passage_keys))


def attach_context(
    questions: DataFrame, hits: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add ``context``: the ``fields`` of each question's hits in rank order, empty if none."""
    sorted_hits = sort_array(collect_list(struct("rank", *fields)))
    contexts = hits.groupBy(*keys).agg(sorted_hits.alias("context"))
    joined_df = questions.join(contexts, list(keys), "left")
    return joined_df.withColumn("context", coalesce("context", array()))


def _match_in_bulk(
    questions: DataFrame,
    passages: DataFrame,
    match: MatchSpec,
    within: Sequence[str],
    limits: SearchLimits,
    fit_cells: Callable[[], BoundedCells] | None,
) -> DataFrame:
    """Return unranked candidates that include each question's best matches, for any input size."""
    layout = BlockLayout(questions, passages, within, limits.block_bytes)
    if not layout.has_more_passage_blocks_than(limits.unpruned_blocks):
        return layout.match(questions, passages, match)
    if fit_cells:
        return fit_cells().match(questions, match)
    spark = passages.sparkSession
    cells = BoundedCells(
        spark, new_scratch_path(spark, "cells"), match.passage_keys, within, limits
    )
    cells.fit(drop_excess_duplicates(passages, match, within))
    return cells.match(questions, match)
