"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

Rows are stored in the block layout of :mod:`askfolio.llm.hilbert_blocks`. Finding positives and
finding negatives are then both top-k searches within a score range, or *window*. Each task receives
a group of anchors that are adjacent on the Hilbert curve and the zone maps of a subset of blocks.
It reads a block only if its score bounds overlap a window, and scores it only for the anchors with
such a window. The candidates are never shuffled again, and results are exact.

Duplicate vectors are stored contiguously in id order. However many blocks they span, a window reads
only the first ones, since later duplicates could at best tie on score and lose the id tie-break.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from askfolio.llm.corpus import repartition_small_input
from askfolio.llm.hilbert_blocks import Block, open_blocks, padded_matrix, write_blocks
from askfolio.llm.skew import task_count
from askfolio.operators.rows import get_top_n_rows
from askfolio.workspace import materialize, new_scratch_path

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MAX_SQUARED_NORM = 2.0**62
_PAIRS_PER_MATMUL = 1 << 18
_BLOCKS_PER_TASK = 1 << 13
# Above this density, rescanning the whole score matrix is cheaper than gathering the selected pairs.
_DENSE_THRESHOLD = 1 / 64
_ANCHOR_SCHEMA = "place long, vec_id long, label long, vector array<long>, floor long"
_HIT_SCHEMA = "place long, window long, vec_id long, score long"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the anchor's label to use as positives.
        negatives: Number of top-scoring rows to return from each positive's window.
        min_percent: Lower bound of a window, as a percentage of the positive's score. The upper
            bound is that score.
        scale: Quantization factor. A component ``x`` becomes the integer ``floor(scale * x)``.
        block_rows: Rows per block. Bounds the work per task and does not affect results.
        anchors_per_task: Anchors per task. Bounds the work per task and does not affect results.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: float = 256
    block_rows: int = 1024
    anchors_per_task: int = 1 << 14

    def __post_init__(self):
        sizes = self.positives, self.negatives, self.block_rows, self.anchors_per_task
        if min(sizes) < 1 or not 0 <= self.min_percent <= 100:
            raise ValueError("sizes must be positive, and min_percent from 0 to 100")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return the hard negatives for each (anchor, positive) pair.

    A score is the integer inner product with the anchor. Rows are ranked by descending score, with
    ties broken by the smaller id. The output columns are ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. A positive with an empty
    window produces no rows.

    A row is dropped if its id, label, vector or any component is null or not finite, or if its
    norm is large enough for a score to overflow 64 bits. Short and empty vectors are zero-padded.
    Duplicate rows are kept, but a row is never a positive for an anchor with the same id.
    Other columns are ignored, and empty input gives an empty result.

    Args:
        embeddings: Rows with an integer ``vec_id`` and ``label``, and an ``embedding``.
        is_anchor: Predicate that selects the anchor rows; null is treated as false.
    """
    points = _quantize_embeddings(embeddings, is_anchor, settings.scale)
    zone_maps = write_blocks(
        points, new_scratch_path(points.sparkSession, "blocks"), settings.block_rows
    )
    anchors = materialize(_build_anchors(zone_maps, settings.positives), "anchors")
    search = _WindowSearch(
        zone_maps, math.ceil(anchors.count() / settings.anchors_per_task)
    )

    positive_windows = anchors.withColumns(
        {"lows": array("floor"), "highs": array(lit(_HIGHEST))}
    )
    sorted_hits = sort_array(collect_list(struct("rank", "vec_id", "score")))
    positive_hits = search.best_rows(
        positive_windows, settings.positives, same_label=True
    )
    positives = materialize(
        positive_hits.groupBy("place").agg(sorted_hits.alias("positives")), "positives"
    )

    def get_lower_bound(score: Column) -> Column:
        return ceil(score.cast("decimal(20)") * settings.min_percent / 100).cast("long")

    scores = col("positives.score")
    anchor_positives = anchors.join(positives, "place")
    negative_windows = anchor_positives.withColumns(
        {"lows": transform(scores, get_lower_bound), "highs": scores}
    )
    return (
        search.best_rows(negative_windows, settings.negatives, same_label=False)
        .join(
            anchor_positives.selectExpr("place", "vec_id AS anchor_id", "positives"),
            "place",
        )
        .selectExpr(
            "anchor_id",
            "positives[window].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # A null component makes the norm null, and NaN compares as greater than any number, so the
    # filter below drops both.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) * scale**2
    valid_df = (
        repartition_small_input(typed_df)
        .dropna()
        .filter(squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def _build_anchors(zone_maps: DataFrame, n_positives: int) -> DataFrame:
    """Return each anchor with its curve position (``place``) and a score ``floor``.

    The floor is a lower bound on the scores of its positives, computed from the anchor's own block.
    """

    def extract_anchors(block: Block) -> pa.Table:
        rows = block.read()
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        anchor_idx = np.flatnonzero(rows["is_anchor"].to_numpy())
        vectors = padded_matrix(rows["vector"], len(block.low))
        scores = block.scores(vectors[anchor_idx], vectors).astype(np.int64)
        scores[
            (labels[anchor_idx, None] != labels) | (ids[anchor_idx, None] == ids)
        ] = _LOWEST
        floors = np.sort(scores)[:, -min(n_positives, len(rows))]
        anchors = rows.select(["vec_id", "label", "vector"]).take(anchor_idx)
        with_position = anchors.add_column(0, "place", [block.first_place + anchor_idx])
        return with_position.append_column("floor", [floors])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in open_blocks(batch):
                yield from extract_anchors(block).to_batches()

    return zone_maps.repartition(task_count(zone_maps.sparkSession), "file").mapInArrow(
        scan_partition, _ANCHOR_SCHEMA
    )


class _WindowSearch:
    """Pairs each anchor group with each block shard, using as few shards as keep all cores busy."""

    def __init__(self, zone_maps: DataFrame, n_groups: int):
        self.zones = zone_maps
        self.n_groups = max(n_groups, 1)
        n_cores = zone_maps.sparkSession.sparkContext.defaultParallelism
        n_blocks = zone_maps.count()
        shards_for_parallelism = min(math.ceil(2 * n_cores / self.n_groups), n_blocks)
        self.n_shares = max(
            shards_for_parallelism, math.ceil(n_blocks / _BLOCKS_PER_TASK), 1
        )

    def best_rows(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows per ``window``, bounded by an anchor's ``lows`` and ``highs``."""

        def search_group(anchor_group: pa.Table, zone_maps: pa.Table) -> pa.Table:
            return search_windows(
                anchor_group, open_blocks(zone_maps), count, same_label
            )

        def explode_range(n: int) -> Column:
            return explode(sequence(lit(0), lit(n - 1)))

        grouped = anchors.select("place", "vec_id", "label", "vector", "lows", "highs")
        grouped = grouped.repartitionByRange(self.n_groups, "place")
        grouped = grouped.withColumn("group", spark_partition_id())
        sharded = self.zones.withColumn(
            "share", pmod(F.hash("first_place"), lit(self.n_shares))
        )
        replicated_dfs = (
            grouped.withColumn("share", explode_range(self.n_shares)),
            sharded.withColumn("group", explode_range(self.n_groups)),
        )
        task_keys = ["group", "share"]
        n_tasks = self.n_groups * self.n_shares
        anchor_side, block_side = (
            df.repartition(n_tasks, *task_keys).groupBy(*task_keys)
            for df in replicated_dfs
        )
        hits = anchor_side.cogroup(block_side).applyInArrow(search_group, _HIT_SCHEMA)
        return get_top_n_rows(
            hits, ["place", "window"], [desc("score"), "vec_id"], count
        )


def search_windows(
    anchors: pa.Table, blocks: Iterable[Block], count: int, same_label: bool
) -> pa.Table:
    """Return the top ``count`` rows in each window across the given blocks.

    Once a window holds ``count`` rows, its lower bound is raised to the lowest of their scores.
    """
    top_k = _TopKAccumulator(anchors, count)
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    anchor_vectors = None
    for block in blocks:
        if anchor_vectors is None:
            anchor_vectors = padded_matrix(anchors["vector"], len(block.low)).astype(
                float
            )
        min_scores, max_scores = (
            bound[:, None] for bound in block.score_bounds(anchor_vectors)
        )
        lows = top_k.lows_from(block.least_id)
        overlaps = (
            np.maximum(min_scores, lows) <= np.minimum(max_scores, top_k.highs)
        ).any(axis=1)
        has_label = np.isin(anchor_labels, block.labels)
        active_idx = np.flatnonzero(
            overlaps & (has_label if same_label else len(block.labels) > has_label)
        )
        if not len(active_idx):
            continue

        rows = block.read()
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_numpy()
        block_vectors = padded_matrix(rows["vector"], len(block.low))
        for anchor_batch, row_batch in _iter_matmul_batches(
            active_idx, anchor_labels[active_idx], labels, same_label
        ):
            scores = block.scores(
                anchor_vectors[anchor_batch], block_vectors[row_batch]
            )
            i, j = _select_candidates(
                scores, lows[anchor_batch], top_k.highs[anchor_batch]
            )
            anchor_idx = anchor_batch[i]
            row_idx = row_batch[j]
            labels_match = anchor_labels[anchor_idx] == labels[row_idx]
            is_valid = (
                labels_match & (anchor_ids[anchor_idx] != ids[row_idx])
                if same_label
                else ~labels_match
            )
            top_k.offer(
                anchor_idx[is_valid],
                ids[row_idx[is_valid]],
                scores[i, j][is_valid].astype(np.int64),
            )
    return top_k.table(anchors["place"].to_numpy())


def _iter_matmul_batches(
    active_idx: np.ndarray,
    anchor_labels: np.ndarray,
    row_labels: np.ndarray,
    same_label: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the anchors and block rows to multiply, in batches of bounded size.

    A same-label search is batched by label, unless there are more labels than it would otherwise
    take matrix multiplications.
    """
    groups = [(active_idx, np.arange(len(row_labels)))]
    if same_label and len(unique_labels := np.unique(row_labels)) <= _count_matmuls(
        *groups[0]
    ):
        groups = [
            (active_idx[anchor_labels == label], np.flatnonzero(row_labels == label))
            for label in unique_labels
        ]
    for anchor_idx, row_idx in groups:
        if len(anchor_idx):
            batches = np.array_split(anchor_idx, _count_matmuls(anchor_idx, row_idx))
            yield from ((batch, row_idx) for batch in batches)


def _count_matmuls(anchor_idx: np.ndarray, row_idx: np.ndarray) -> int:
    return math.ceil(len(anchor_idx) * len(row_idx) / _PAIRS_PER_MATMUL)


def _select_candidates(
    scores: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all scores within one of their row's windows, with few false positives."""
    # Rounding is monotonic, so casting the bounds to the score dtype never excludes a valid score.
    lows, highs = (
        bounds.T[:, :, None].astype(scores.dtype) for bounds in (lows, highs)
    )
    in_range = (scores >= lows.min(axis=0)) & (scores <= highs.max(axis=0))
    # Positives of a rare label have widely spaced scores, so most rows fall between their windows.
    if len(lows) > 1 and np.count_nonzero(in_range) > _DENSE_THRESHOLD * in_range.size:
        in_range[:] = False
        for low, high in zip(lows, highs):
            in_range |= (scores >= low) & (scores <= high)
    return np.divmod(np.flatnonzero(in_range), scores.shape[1])


class _TopKAccumulator:
    """Tracks the running top-k rows in each window of each anchor."""

    def __init__(self, anchors: pa.Table, count: int):
        n_windows = pc.max(pc.list_value_length(anchors["lows"])).as_py() or 1
        self.lows = padded_matrix(anchors["lows"], n_windows, _HIGHEST)
        self.highs = padded_matrix(anchors["highs"], n_windows, _LOWEST)
        self._scores = np.full((self.lows.size, count), _LOWEST)
        self._ids = np.zeros_like(self._scores)

    def lows_from(self, min_id: int) -> np.ndarray:
        """Return the minimum score a row with an id of at least ``min_id`` needs to enter each window."""
        kth_wins_ties = (self._scores[:, -1] > _LOWEST) & (self._ids[:, -1] <= min_id)
        return self.lows + kth_wins_ties.reshape(self.lows.shape)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        in_range = (scores[:, None] >= self.lows[anchor_idx]) & (
            scores[:, None] <= self.highs[anchor_idx]
        )
        candidates, window_offsets = np.nonzero(in_range)
        windows = anchor_idx[candidates] * self.lows.shape[1] + window_offsets
        beats_kth = (scores[candidates] > self._scores[windows, -1]) | (
            ids[candidates] < self._ids[windows, -1]
        )
        candidates = candidates[beats_kth]
        windows = windows[beats_kth]

        changed = np.unique(windows)
        k = self._scores.shape[1]
        windows = np.concatenate([windows, changed.repeat(k)])
        scores = np.concatenate([scores[candidates], self._scores[changed].ravel()])
        ids = np.concatenate([ids[candidates], self._ids[changed].ravel()])
        order = np.lexsort((ids, ~scores, windows))
        top_idx = order[
            np.searchsorted(windows[order], changed)[:, None] + np.arange(k)
        ]
        self._scores[changed], self._ids[changed] = scores[top_idx], ids[top_idx]
        self.lows.flat[changed] = np.maximum(
            self.lows.flat[changed], self._scores[changed, -1]
        )

    def table(self, anchor_positions: np.ndarray) -> pa.Table:
        is_filled = self._scores > _LOWEST
        anchor_idx, window_offsets = np.divmod(
            np.nonzero(is_filled)[0], self.lows.shape[1]
        )
        columns = [
            anchor_positions[anchor_idx],
            window_offsets,
            self._ids[is_filled],
            self._scores[is_filled],
        ]
        return pa.table(columns, ["place", "window", "vec_id", "score"])
