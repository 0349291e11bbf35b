"""Distance kernels that search and clustering tasks run on a bounded block of vectors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askfolio.operators.block_max import (
    BoundingBoxBlocks,
    distance_lower_bounds,
    partition_by_similarity,
)

VECTOR_COLUMN = "embedding"
BOUNDING_BOX_COLUMNS = ("_low", "_high", "_least_norm")

_PASSAGES_PER_MATMUL = 1 << 12
_PAIRS_PER_MATMUL = 1 << 21
_BOUNDS_PER_MATMUL = 1 << 18
_PAIRS_PER_STEP = 1 << 9
_HITS_PER_BATCH = 1 << 13
_FLAGGED_BATCH_SIZE = 1 << 14
# Block-max pruning pays off when many questions amortize building the blocks and few pairs remain.
_PRUNED_BATCH_SIZE = 1 << 12
_PRUNING_THRESHOLD = 0.15
_PRUNING_SAMPLE_SIZE = 1 << 6
_TRIAL_PASSAGES = 1 << 11
# Larger than any distance in a pruned search, but still finite in float32.
_LARGE_DISTANCE = 1e36

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of question indices, passage indices and the distances between them."""


@dataclass(frozen=True)
class MatchSpec:
    """The match criteria and output columns of a search over question-passage pairs.

    Exactly one of ``k``, ``max_distance`` and ``radius`` must be set.

    Attributes:
        question_columns: The question columns to return.
        passage_keys: The columns that identify a passage. They also break ties.
        k: Keep each question's ``k`` nearest passages.
        max_distance: Keep all passages within this squared Euclidean distance.
        radius: The radius column, present on both sides. Keep the cells whose bounding sphere and
            bounding box (``BOUNDING_BOX_COLUMNS``) intersect a question's search sphere.
        different: A column present on both sides. Pairs with equal non-null values are excluded.
        decimals: Distances are rounded to this many decimal places before they are compared.
        flags: A bitmask column, with one bit set per passage. A question is compared only with
            the passages whose bit is set in its mask. A ``radius`` search outputs these masks
            instead: intersecting cells with equal keys merge into one match with their bits ORed.
    """

    question_columns: Sequence[str]
    passage_keys: Sequence[str]
    k: int | None = None
    max_distance: float | None = None
    different: str | None = None
    decimals: int | None = 9
    radius: str | None = None
    flags: str | None = None

    def __post_init__(self):
        if [self.k, self.max_distance, self.radius].count(None) != 2:
            raise ValueError("give one of k, max_distance and radius")
        if self.k is not None and self.k < 1:
            raise ValueError(f"k must be positive, not {self.k}")


def vector_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_vector_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def match_block(questions: pa.Table, passages: pa.Table, match: MatchSpec) -> pa.Table:
    """Return the matches in one block as passage keys, distance and question index (``_row``)."""
    passages = passages.sort_by([(key, "ascending") for key in match.passage_keys])
    return _to_hits_table(
        _concat_pairs(_iter_block_pairs(questions, passages, match)), passages, match
    )


def stream_matches(
    questions: pa.Table, passages: pa.Table, match: MatchSpec
) -> Iterator[pa.RecordBatch]:
    """Yield the matches of a search without ``k`` in small batches, with their question columns.

    Every pair in a block may match, so the matches are never all held in memory at once.
    """
    question_table = questions.select(match.question_columns).combine_chunks()
    keys = passages.drop(VECTOR_COLUMN).combine_chunks()
    emit_flags = match.radius and match.flags
    for pairs in _iter_block_pairs(questions, passages, match):
        pairs, flags = (
            _merge_pair_flags(pairs, keys, match) if emit_flags else (pairs, None)
        )
        for batch in _iter_slices(len(pairs[0]), _HITS_PER_BATCH):
            hits = _to_hits_table(tuple(values[batch] for values in pairs), keys, match)
            if emit_flags:
                hits = hits.append_column(match.flags, [flags[batch]])
            yield from attach_question_columns(hits, question_table, match).to_batches()


def stream_top_k_matches(
    question_batches: Sequence[pa.Table], blocks: Iterable[pa.Table], match: MatchSpec
) -> Iterator[pa.RecordBatch]:
    """Yield each question's top ``k`` matches across all passage blocks, with question columns.

    Intermediate hits store only an index into the sorted keys of all matched passages, so each
    key is held in memory once, no matter how many questions match it.
    """
    sort_order = [(key, "ascending") for key in match.passage_keys]
    top_k, hit_keys = [(np.empty(0, int), np.empty(0, int), np.empty(0))] * len(
        question_batches
    ), []
    for block in blocks:
        block = block.sort_by(sort_order)
        keys = pa.concat_tables([*hit_keys, block.select(match.passage_keys)])
        sorted_indices = pc.sort_indices(keys, sort_order).to_numpy()
        existing_ranks, new_ranks = np.split(
            np.argsort(sorted_indices), [len(keys) - len(block)]
        )
        is_hit = np.zeros(len(keys), bool)
        for i, batch in enumerate(question_batches):
            new_pairs = _remap_passage_indices(
                _concat_pairs(_iter_block_pairs(batch, block, match)), new_ranks
            )
            top_k[i] = _filter_matches(
                *_concat_pairs(
                    [_remap_passage_indices(top_k[i], existing_ranks), new_pairs]
                ),
                match,
            )
            is_hit[top_k[i][1]] = True
        hit_keys, index_map = [keys.take(sorted_indices[is_hit])], np.cumsum(is_hit) - 1
        top_k = [_remap_passage_indices(pairs, index_map) for pairs in top_k]
    for keys in hit_keys:
        for batch, pairs in zip(question_batches, top_k):
            yield from attach_question_columns(
                _to_hits_table(pairs, keys, match), batch, match
            ).to_batches()


def attach_question_columns(
    hits: pa.Table, questions: pa.Table, match: MatchSpec
) -> pa.Table:
    """Replace the ``_row`` index with the corresponding question's columns."""
    left = questions.select(match.question_columns).take(hits["_row"])
    right = hits.drop("_row")
    return pa.table(
        left.columns + right.columns, left.column_names + right.column_names
    )


def find_close_pairs(
    questions: np.ndarray,
    passages: np.ndarray,
    match: MatchSpec,
    labels: tuple[np.ndarray, np.ndarray] | None = None,
) -> Pairs:
    """Return the matching pairs, breaking ties by the lower passage index.

    A matrix multiplication selects candidate pairs, with a margin for its rounding error. Exact
    distances are then computed from vector differences, so they do not depend on the partitioning.
    """
    return _concat_pairs(_iter_close_pairs(questions, passages, match, labels))


def find_close_pairs_pruned(
    questions: np.ndarray, passages: np.ndarray, match: MatchSpec
) -> Pairs:
    """Return the same result as :func:`find_close_pairs`, pruning blocks by their bounding boxes.

    Blocks are processed in groups. A top-k search scans the first group exhaustively, then limits
    each question's search radius to the distance of its current k-th match.
    """
    return _concat_pairs(_iter_pruned_pairs(questions, passages, match))


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    return find_close_pairs(vectors, centroids, MatchSpec((), (), k=1, decimals=None))[
        1:
    ]


def fit_centroids(
    sample: np.ndarray, count: int, max_iterations: int = 30
) -> np.ndarray:
    """Fit up to ``count`` k-means centroids to a sample, independently of its row order."""
    points, weights = np.unique(sample + 0.0, axis=0, return_counts=True)
    if len(points) <= count:
        return points
    rng = np.random.default_rng(0)
    norms = np.einsum("ij,ij->i", points, points)
    seeds = []
    min_distances = np.inf
    sampling_weights = weights
    for _ in range(count):
        seed = rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        distances = norms - 2 * (points @ points[seed]) + norms[seed]
        min_distances = np.minimum(
            min_distances, np.maximum(distances, np.finfo(float).tiny)
        )
        min_distances[seed] = 0
        seeds = [*seeds, seed]
        sampling_weights = weights * min_distances
    centroids, previous_cells = points[seeds], None
    for _ in range(max_iterations):
        cells, _ = find_nearest_centroids(points, centroids)
        if np.array_equal(cells, previous_cells):
            break
        sizes = np.bincount(cells, weights, count)
        totals = sum_vectors_by_cell(points * weights[:, None], cells, count)
        centroids[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]
        previous_cells = cells
    return centroids


def sum_vectors_by_cell(
    vectors: np.ndarray, cells: np.ndarray, count: int
) -> np.ndarray:
    """Sum the vectors assigned to each of ``count`` cells."""
    return np.column_stack([np.bincount(cells, values, count) for values in vectors.T])


def _to_hits_table(pairs: Pairs, passages: pa.Table, match: MatchSpec) -> pa.Table:
    rows, columns, distances = pairs
    hit_keys = passages.select(match.passage_keys).take(columns)
    return hit_keys.append_column("distance", [distances]).append_column("_row", [rows])


def _merge_pair_flags(
    pairs: Pairs, cells: pa.Table, match: MatchSpec
) -> tuple[Pairs, np.ndarray]:
    """Deduplicate pairs by question and cell key, and return them with their flags ORed together."""
    first_index_by_key: dict[tuple, int] = {}
    keys = zip(*cells.select(match.passage_keys).to_pydict().values())
    codes = np.array(
        [first_index_by_key.setdefault(key, i) for i, key in enumerate(keys)]
    )
    rows, columns, _ = pairs
    composite_keys = rows * len(cells) + codes[columns]
    _, unique_indices, inverse = np.unique(
        composite_keys, return_index=True, return_inverse=True
    )
    flags = np.zeros(len(unique_indices), np.int64)
    np.bitwise_or.at(flags, inverse, cells[match.flags].to_numpy()[columns])
    return tuple(values[unique_indices] for values in pairs), flags


def _iter_flagged_pairs(
    questions: pa.Table, passages: pa.Table, match: MatchSpec
) -> Iterator[Pairs]:
    question_flags, passage_flags = (
        side[match.flags].to_numpy() for side in (questions, passages)
    )
    required_columns = [*filter(None, [match.different]), VECTOR_COLUMN]
    unflagged_match = replace(match, flags=None)
    questions, passages = (
        questions.select(required_columns),
        passages.select(required_columns).combine_chunks(),
    )
    indices_by_flag = {
        flag: np.flatnonzero(passage_flags == flag) for flag in np.unique(passage_flags)
    }

    def iter_batch_pairs(batch: slice) -> Iterator[Pairs]:
        batch_questions = questions[batch].combine_chunks()
        for flag, passage_indices in indices_by_flag.items():
            if len(question_indices := np.flatnonzero(question_flags[batch] & flag)):
                sides = batch_questions.take(question_indices), passages.take(
                    passage_indices
                )
                for rows, columns, distances in _iter_block_pairs(
                    *sides, unflagged_match
                ):
                    yield question_indices[rows] + batch.start, passage_indices[
                        columns
                    ], distances

    for batch in _iter_slices(len(questions), _FLAGGED_BATCH_SIZE):
        top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
        for pairs in iter_batch_pairs(batch):
            if match.k:
                top_k = _filter_matches(*_concat_pairs([top_k, pairs]), match)
            else:
                yield pairs
        yield top_k


def _iter_block_pairs(
    questions: pa.Table, passages: pa.Table, match: MatchSpec
) -> Iterator[Pairs]:
    """Iterate over the matching pairs of a block in batches of bounded size."""
    if match.flags and not match.radius:
        return _iter_flagged_pairs(questions, passages, match)
    labels = None
    if match.different:
        label_chunks = [
            *questions[match.different].chunks,
            *passages[match.different].chunks,
        ]
        codes = pa.concat_arrays(label_chunks).dictionary_encode().indices
        labels = (
            codes[: len(questions)].fill_null(-1).to_numpy(),
            codes[len(questions) :].fill_null(-2).to_numpy(),
        )
    vectors = [vector_matrix(side[VECTOR_COLUMN]) for side in (questions, passages)]
    if match.radius:
        radii = [side[match.radius].to_numpy() for side in (questions, passages)]
        bounding_box = [
            *(vector_matrix(passages[name]) for name in BOUNDING_BOX_COLUMNS[:2]),
            passages[BOUNDING_BOX_COLUMNS[2]].to_numpy(),
        ]
        return _iter_intersecting_cells(*vectors, *radii, bounding_box)
    if not labels and _should_prune(*vectors, match):
        return _iter_pruned_pairs(*vectors, match)
    return _iter_close_pairs(*vectors, match, labels)


def _iter_close_pairs(
    questions: np.ndarray,
    passages: np.ndarray,
    match: MatchSpec,
    labels: tuple[np.ndarray, np.ndarray] | None,
) -> Iterator[Pairs]:
    passage_indices = np.arange(len(passages))
    if match.k:
        passage_indices = _indices_without_excess_duplicates(
            passages, labels[1] if labels else None, match.k
        )
    passage_matrix = passages[passage_indices]
    passage_matrix = np.column_stack(
        [passage_matrix, np.einsum("ij,ij->i", passage_matrix, passage_matrix)]
    )

    def find_candidates(batch: slice, tile: slice) -> tuple[np.ndarray, np.ndarray]:
        exclusion_mask = (
            labels[0][batch, None] == labels[1][passage_indices[tile]]
            if labels
            else None
        )
        rows, columns = _find_candidate_pairs(
            questions[batch], passage_matrix[tile], exclusion_mask, match
        )
        return rows + batch.start, passage_indices[tile][columns]

    batch_size = _PAIRS_PER_MATMUL // min(len(passage_matrix), _PASSAGES_PER_MATMUL)
    for batch in _iter_slices(len(questions), batch_size):
        candidates = (
            find_candidates(batch, tile)
            for tile in _iter_slices(len(passage_matrix), _PASSAGES_PER_MATMUL)
        )
        for rows, columns in (
            [np.concatenate(list(candidates), axis=1)] if match.k else candidates
        ):
            distances = _compute_exact_distances(
                questions, passages, rows, columns, match.decimals
            )
            yield _filter_matches(rows, columns, distances, match)


def _iter_pruned_pairs(
    questions: np.ndarray, passages: np.ndarray, match: MatchSpec
) -> Iterator[Pairs]:
    passage_indices = np.arange(len(passages))
    if match.k:
        passage_indices = _indices_without_excess_duplicates(passages, None, match.k)
    passages = passages[passage_indices]
    passages_f32 = passages.astype(np.float32)
    blocks = partition_by_similarity(passages_f32)
    n_groups = max(1, len(passages) // _TRIAL_PASSAGES)
    block_groups = [
        BoundingBoxBlocks(passages_f32, blocks[offset::n_groups])
        for offset in range(n_groups)
    ]

    for batch in _iter_slices(len(questions), _PRUNED_BATCH_SIZE):
        batch_questions, top_k = questions[batch], []
        questions_f32 = batch_questions.astype(np.float32)
        margins = _rounding_error_margins(batch_questions, passages, match)
        for group in block_groups:
            if match.k and not top_k:
                group_indices = np.sort(group.places[group.places >= 0])
                rows, columns, distances = find_close_pairs(
                    batch_questions, passages[group_indices], match
                )
                top_k = [(rows, group_indices[columns], distances)]
                continue
            limits = _compute_search_radii(len(batch_questions), top_k, match) + margins
            rows, columns = group.shortlist(questions_f32, limits.astype(np.float32))
            hits = (
                rows,
                columns,
                _compute_exact_distances(
                    batch_questions, passages, rows, columns, match.decimals
                ),
            )
            rows, columns, distances = _filter_matches(
                *_concat_pairs([*top_k, hits]), match
            )
            if match.k:
                top_k = [(rows, columns, distances)]
            else:
                yield rows + batch.start, passage_indices[columns], distances
        for rows, columns, distances in top_k:
            yield rows + batch.start, passage_indices[columns], distances


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _concat_pairs(parts: Iterable[Pairs]) -> Pairs:
    return tuple(np.concatenate(arrays) for arrays in zip(*parts))


def _remap_passage_indices(pairs: Pairs, index_map: np.ndarray) -> Pairs:
    rows, columns, distances = pairs
    return rows, index_map[columns], distances


def _filter_matches(
    rows: np.ndarray, columns: np.ndarray, distances: np.ndarray, match: MatchSpec
) -> Pairs:
    if match.k:
        order = np.lexsort((columns, distances, rows))
        selected = order[_position_in_run(rows[order]) < match.k]
    else:
        selected = distances <= match.max_distance
    return rows[selected], columns[selected], distances[selected]


def _compute_search_radii(
    n_questions: int, hits: Sequence[Pairs], match: MatchSpec
) -> np.ndarray:
    """Return each question's squared search radius, given its matches so far."""
    if not match.k:
        return np.full(n_questions, min(match.max_distance, _LARGE_DISTANCE))
    rows, _, distances = _concat_pairs(hits)
    limits = np.full(n_questions, _LARGE_DISTANCE)
    is_kth = _position_in_run(rows) == match.k - 1
    limits[rows[is_kth]] = distances[is_kth]
    return limits


def _rounding_error_margins(
    questions: np.ndarray, passages: np.ndarray, match: MatchSpec
) -> np.ndarray:
    """Bound each question's distance error from float32 arithmetic and decimal rounding."""
    scale = (
        np.einsum("ij,ij->i", questions, questions)
        + (np.abs(passages).max(axis=0) ** 2).sum()
    )
    rounding_error = 1e-30 if match.decimals is None else 2 * 10.0**-match.decimals
    return (
        4 * (passages.shape[1] + 2) * np.finfo(np.float32).eps * scale + rounding_error
    )


def _should_prune(
    questions: np.ndarray, passages: np.ndarray, match: MatchSpec
) -> bool:
    """Estimate from a sample whether pruning is worthwhile. This affects cost, never results."""
    if len(questions) < _PRUNED_BATCH_SIZE or len(passages) < _TRIAL_PASSAGES:
        return False
    if (
        max(np.abs(side).max() for side in (questions, passages))
        > _LARGE_DISTANCE**0.25
    ):
        return False
    question_sample = questions[:: len(questions) // _PRUNING_SAMPLE_SIZE]
    passage_sample = passages[:: len(passages) // _TRIAL_PASSAGES].astype(np.float32)
    hits = [find_close_pairs(question_sample, passages, match)] if match.k else []
    limits = _compute_search_radii(
        len(question_sample), hits, match
    ) + _rounding_error_margins(question_sample, passage_sample, match)
    is_reachable = BoundingBoxBlocks(
        passage_sample, partition_by_similarity(passage_sample)
    ).reachable(question_sample, limits)
    return is_reachable.mean() < _PRUNING_THRESHOLD


def _iter_intersecting_cells(
    questions: np.ndarray,
    centroids: np.ndarray,
    search_radii: np.ndarray,
    cell_radii: np.ndarray,
    bounding_box: Sequence[np.ndarray],
) -> Iterator[Pairs]:
    """Yield the cells that intersect each question's search sphere. Rounding can only add pairs."""
    norms = np.einsum("ij,ij->i", centroids, centroids)
    for batch in _iter_slices(
        len(questions), max(1, _BOUNDS_PER_MATMUL // len(centroids))
    ):
        scale = (
            np.einsum("ij,ij->i", questions[batch], questions[batch])[:, None] + norms
        )
        distances = scale - 2 * questions[batch] @ centroids.T
        limits = (search_radii[batch, None] + cell_radii) ** 2
        tolerance = 1e-10 * (limits + scale)
        intersects_box = (
            distance_lower_bounds(questions[batch], *bounding_box).T
            <= search_radii[batch, None] ** 2 + tolerance
        )
        rows, columns = np.nonzero((distances <= limits + tolerance) & intersects_box)
        yield rows + batch.start, columns, distances[rows, columns]


def _find_candidate_pairs(
    questions: np.ndarray,
    offered: np.ndarray,
    exclusion_mask: np.ndarray | None,
    match: MatchSpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs that may match.

    Each ``offered`` row is a passage vector followed by its squared norm. Tries float32 first, as
    it is twice as fast, and falls back to float64 if float32 would overflow or its wider error
    margin admits too many candidates.
    """
    norms = np.einsum("ij,ij->i", questions, questions)
    scale = norms + offered[:, -1].max()
    question_matrix = np.column_stack([-2 * questions, np.ones(len(questions))])
    rounding_error = 1e-30 if match.decimals is None else 2 * 10.0**-match.decimals
    for dtype in (np.float32, np.float64) if scale.max() < 1e30 else (np.float64,):
        # Squared distances minus the question's squared norm.
        scores = question_matrix.astype(dtype) @ offered.astype(dtype).T
        if exclusion_mask is not None:
            scores[exclusion_mask] = np.inf
        bound = (
            _kth_smallest_bound(scores, match.k)
            if match.k
            else match.max_distance - norms
        )
        margin = (
            4 * (offered.shape[1] + 2) * np.finfo(dtype).eps * scale + rounding_error
        )
        limit = np.minimum(bound + margin, np.finfo(dtype).max).astype(dtype)
        pairs = np.flatnonzero(scores <= limit[:, None])
        if len(pairs) <= 2 * (match.k or 0) * len(questions) + scores.size / 100:
            break
    return np.divmod(pairs, len(offered))


def _compute_exact_distances(
    questions: np.ndarray,
    passages: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    decimals: int | None,
) -> np.ndarray:
    distances = np.empty(len(rows))
    for batch in _iter_slices(len(rows), _PAIRS_PER_STEP):
        diffs = questions[rows[batch]] - passages[columns[batch]]
        distances[batch] = (diffs * diffs).sum(axis=1)
    if decimals is None:
        return distances
    return np.floor(distances * 10.0**decimals + 0.5) / 10.0**decimals


def _kth_smallest_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the ``k``-th smallest score in each row.

    Splitting a row into many buckets and taking the k-th smallest bucket minimum gives a nearly
    tight bound in a single pass.
    """
    n_buckets = max(128, 4 * k)
    bucket_size = scores.shape[1] // n_buckets
    if bucket_size > 1:
        scores = (
            scores[:, : bucket_size * n_buckets]
            .reshape(len(scores), bucket_size, n_buckets)
            .min(axis=1)
        )
    kth_index = min(k, scores.shape[1]) - 1
    return np.partition(scores, kth_index, axis=1)[:, kth_index]


def _indices_without_excess_duplicates(
    vectors: np.ndarray, labels: np.ndarray | None, k: int
) -> np.ndarray:
    """Return the indices of all vectors except duplicates that can never rank in the top ``k``.

    Otherwise, every copy of a clause shared by many documents would tie and become a candidate.
    """
    fingerprints = np.einsum(
        "ij,j->i", vectors, np.sqrt(np.arange(2, vectors.shape[1] + 2))
    )
    indices = np.arange(len(vectors))
    if _position_in_run(np.sort(fingerprints)).max() < k:
        return indices
    if labels is not None:
        order = np.lexsort((labels, fingerprints))
        indices = np.sort(
            order[_position_in_run(np.column_stack([vectors, labels])[order]) < k]
        )
        # A question excludes one label, which removes at most k of the remaining duplicates.
        k *= 2
    order = indices[np.argsort(fingerprints[indices], kind="stable")]
    return np.sort(order[_position_in_run(vectors[order]) < k])


def _position_in_run(values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value or row in its run of consecutive duplicates."""
    is_changed = values[1:] != values[:-1]
    run_starts = np.arange(len(values))
    run_starts[1:] *= is_changed.any(axis=1) if values.ndim > 1 else is_changed
    return np.arange(len(values)) - np.maximum.accumulate(run_starts)
