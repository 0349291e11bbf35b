from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askfolio.models.offline import HashingEmbedder
from askfolio.operators import bounded_cells, cell_tree, distances
from askfolio.operators.block_max import BoundingBoxBlocks
from askfolio.operators.blocks import SearchLimits
from askfolio.operators.cell_tree import CellTree, find_related_passages
from askfolio.operators.clustering import cluster_vectors
from askfolio.operators.distances import (
    MatchSpec,
    find_close_pairs,
    match_block,
    find_close_pairs_pruned,
    to_vector_array,
)
from askfolio.operators.search import nearest
from tests.compare import (
    assert_same_frames,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

BLOCK_SEARCH_LIMITS = SearchLimits(
    broadcast_bytes=-1, block_bytes=200, unpruned_blocks=1000
)
CELL_SEARCH_LIMITS = SearchLimits(broadcast_bytes=-1, block_bytes=200)
LIMITS_BY_PLAN = {
    "broadcast": SearchLimits(),
    "blocks": BLOCK_SEARCH_LIMITS,
    "cells": CELL_SEARCH_LIMITS,
}
TOP_4_MATCH = MatchSpec(["qid"], ["passage_id"], k=4)


def make_vectors_df(spark, key, vectors, **columns):
    embedding = to_vector_array(np.asarray(vectors, dtype=np.float32))
    table = pa.table({key: np.arange(len(vectors)), "embedding": embedding, **columns})
    return spark.createDataFrame(table)


def make_lattice_vectors(seed, count):
    """Generate vectors with few distinct coordinates, so duplicates and distance ties are common."""
    return np.random.default_rng(seed).integers(0, 3, (count, 3)) / 2


def make_clustered_vectors(seed, count):
    """Generate 16-dimensional vectors in six clusters, each on a 3-dimensional affine subspace."""
    layout_rng = np.random.default_rng(0)
    sample_rng = np.random.default_rng(seed)
    centroids = layout_rng.normal(size=(6, 16))
    axes = layout_rng.normal(size=(6, 3, 16)) / 5
    cluster_ids = sample_rng.integers(0, 6, count)
    return centroids[cluster_ids] + np.einsum(
        "ij,ijk->ik", sample_rng.normal(size=(count, 3)), axes[cluster_ids]
    )


def brute_force_search(questions, passages, match, pair_filter=lambda q, p: True):
    for q, question in enumerate(questions):
        squared_distances = ((passages - question) ** 2).sum(axis=1).tolist()
        ranking = sorted(
            (d, p) for p, d in enumerate(squared_distances) if pair_filter(q, p)
        )
        yield from (
            (q, p, d)
            for d, p in ranking[: match.k]
            if match.k or d <= match.max_distance
        )


def recall(approx_df, exact_df, key="qid"):
    kth_distances = {
        row[key]: row["distance"] for row in collect_rows(exact_df.filter("rank = 4"))
    }
    in_top_k = [
        row["distance"] <= kth_distances[row[key]] for row in collect_rows(approx_df)
    ]
    assert len(in_top_k) == 4 * len(kth_distances)
    return np.mean(in_top_k)


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 700),
    k=st.integers(1, 9),
    labels=st.integers(1, 5),
    far_from_origin=st.booleans(),
)
def test_single_block_matches_brute_force_with_ties(
    seed, count, k, labels, far_from_origin
):
    questions, passages = (
        make_lattice_vectors(seed + n, n) + 1e6 * far_from_origin for n in (9, count)
    )
    question_labels = np.arange(9) % 6
    passage_labels = np.random.default_rng(seed).integers(0, labels, count)
    match = MatchSpec((), (), k=k)
    actual = zip(
        *find_close_pairs(questions, passages, match, (question_labels, passage_labels))
    )
    expected = brute_force_search(
        questions, passages, match, lambda q, p: question_labels[q] != passage_labels[p]
    )
    assert list(actual) == list(expected)


@pytest.mark.parametrize("scale", [1e-25, 1, 1e25])
def test_float32_candidate_selection_preserves_near_ties(scale):
    passages = np.random.default_rng(0).normal(size=(9000, 64))
    passages[::2] = passages[0] + 1e-7 * passages[::2]
    passages *= scale / np.linalg.norm(passages, axis=1, keepdims=True)
    questions = np.vstack([passages[:5], np.zeros(64)])
    match = MatchSpec((), (), k=4, decimals=None)
    actual = zip(*find_close_pairs(questions, passages, match))
    assert list(actual) == list(brute_force_search(questions, passages, match))


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 400),
    wanted=st.sampled_from([{"k": 1}, {"k": 4}, {"k": 90}, {"max_distance": 0.5}]),
    offset=st.sampled_from([0, -0.5, 1e6]),
)
def test_block_max_pruning_matches_brute_force_with_ties(seed, count, wanted, offset):
    questions, passages = (
        np.hstack(
            [make_lattice_vectors(seed + n, n), make_lattice_vectors(seed + 2 * n, n)]
        )
        + offset
        for n in (9, count)
    )
    match = MatchSpec((), (), **wanted)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(distances, "_TRIAL_PASSAGES", 50)
        actual = zip(*find_close_pairs_pruned(questions, passages, match))
    assert sorted(actual) == sorted(brute_force_search(questions, passages, match))


@pytest.mark.parametrize("wanted", [{"k": 4}, {"max_distance": 0.7}])
def test_prunes_most_pairs_for_sparse_questions(monkeypatch, wanted):
    def embed_random_texts(seed, count, n_words):
        rng = np.random.default_rng(seed)
        words = 12 * rng.integers(0, 80, (count, 1)) + rng.integers(
            0, 12, (count, n_words)
        )
        return HashingEmbedder(256).embed([" ".join(map(str, text)) for text in words])

    original_shortlist = BoundingBoxBlocks.shortlist
    pair_counts = []

    def count_pairs(blocks, *args):
        pair_counts.append(blocks.reachable(*args).sum() * blocks.places.shape[1])
        return original_shortlist(blocks, *args)

    monkeypatch.setattr(BoundingBoxBlocks, "shortlist", count_pairs)
    matrices = [embed_random_texts(0, 4100, 5), embed_random_texts(1, 8200, 40)]
    match = MatchSpec([], ["id"], **wanted)
    tables = [
        pa.table({"id": range(len(matrix)), "embedding": to_vector_array(matrix)})
        for matrix in matrices
    ]
    actual = (
        match_block(*tables, match)
        .select(["_row", "id", "distance"])
        .to_pydict()
        .values()
    )
    assert sorted(zip(*actual)) == sorted(zip(*find_close_pairs(*matrices, match)))
    assert 0 < sum(pair_counts) < 0.1 * 4100 * 8200


def test_distances_equal_after_rounding_are_ties():
    passages = np.array([[1 + 1e-10], [1.0]])
    assert find_close_pairs(np.zeros((1, 1)), passages, MatchSpec((), (), k=1))[1] == [
        0
    ]
    assert find_close_pairs(
        np.zeros((1, 1)), passages, MatchSpec((), (), k=1, decimals=None)
    )[1] == [1]


@pytest.mark.parametrize("limits", LIMITS_BY_PLAN.values(), ids=LIMITS_BY_PLAN)
@pytest.mark.parametrize(
    "wanted", [{"k": 1}, {"k": 7}, {"k": 500}, {"max_distance": 0.25}]
)
def test_all_plans_match_brute_force(spark, configure, limits, wanted):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    questions = make_lattice_vectors(1, 40)
    passages = make_lattice_vectors(2, 120)
    match = MatchSpec(["qid"], ["passage_id"], **wanted)
    passages_df = make_vectors_df(spark, "passage_id", passages).repartition(3)
    hits = nearest(
        make_vectors_df(spark, "qid", questions), passages_df, match, limits=limits
    )
    assert ("CoGroup" in get_physical_plan(hits)) == (limits != SearchLimits())
    assert_same_rows(
        collect_rows(hits.drop("rank")), brute_force_search(questions, passages, match)
    )


@pytest.mark.parametrize(
    "limits", [BLOCK_SEARCH_LIMITS, CELL_SEARCH_LIMITS], ids=["blocks", "cells"]
)
def test_large_group_is_searched_in_multiple_blocks(spark, limits):
    questions = make_lattice_vectors(1, 60)
    passages = make_lattice_vectors(2, 90)
    question_apps = ["hot"] * 50 + ["cold"] * 9 + ["bare"]
    passage_apps = ["hot"] * 87 + ["cold", "cold", "idle"]
    hits = nearest(
        make_vectors_df(spark, "qid", questions, app=question_apps),
        make_vectors_df(
            spark,
            "passage_id",
            passages,
            app=passage_apps,
            text=list(map(str, range(90))),
        ),
        TOP_4_MATCH,
        within=["app"],
        carry=["text"],
        limits=limits,
    )
    expected = brute_force_search(
        questions,
        passages,
        TOP_4_MATCH,
        lambda q, p: question_apps[q] == passage_apps[p],
    )
    actual = collect_rows(hits.select("qid", "passage_id", "distance", "text"))
    assert_same_rows(actual, [(*hit, str(hit[1])) for hit in expected])


def test_prunes_most_pairs_for_clustered_vectors(spark, monkeypatch):
    match_in_blocks = bounded_cells.match_in_blocks
    pair_counts = []

    def count_pairs(questions_df, passages_df, match, within, *limits):
        if "_cell" in within:
            cell_sizes = Counter(
                row[0] for row in passages_df.select("_cell").collect()
            )
            pair_counts.extend(
                cell_sizes[row[0]] for row in questions_df.select("_cell").collect()
            )
        return match_in_blocks(questions_df, passages_df, match, within, *limits)

    monkeypatch.setattr(bounded_cells, "match_in_blocks", count_pairs)
    questions = make_vectors_df(spark, "qid", make_clustered_vectors(1, 500))
    passages = make_vectors_df(spark, "passage_id", make_clustered_vectors(2, 6000))
    limits = SearchLimits(broadcast_bytes=-1, block_bytes=200 * 16 * 4)
    pruned = nearest(questions, passages, TOP_4_MATCH, limits=limits)
    assert_same_frames(pruned, nearest(questions, passages, TOP_4_MATCH))
    assert 0 < sum(pair_counts) < 0.2 * 500 * 6000


def test_pruned_search_finds_neighbors_outside_source_document(spark):
    vectors = make_lattice_vectors(2, 150)
    paths = np.repeat(["huge", "other", "third"], [140, 5, 5])
    questions, passages = (
        make_vectors_df(spark, key, vectors, path=paths)
        for key in ("qid", "passage_id")
    )
    match = MatchSpec(["qid"], ["passage_id"], k=4, different="path")
    hits = nearest(questions, passages, match, limits=CELL_SEARCH_LIMITS).drop("rank")
    expected = brute_force_search(
        vectors, vectors, match, lambda q, p: paths[q] != paths[p]
    )
    assert_same_rows(collect_rows(hits), expected)


def test_two_level_tree_with_thousands_of_leaves_meets_target_recall(spark, folder):
    noise = np.random.default_rng(0).normal(size=(20_500, 64))
    questions = make_vectors_df(spark, "qid", noise[:500])
    passages = make_vectors_df(spark, "passage_id", noise[500:])
    tree = CellTree.build(passages, ["passage_id"], folder, cell_size=5)
    assert tree.centres.read().filter("level = 2").count() > 3000
    probes = tree.probes_for(0.98)
    hits = tree.search(questions, ["qid"], k=4, probes=probes)
    assert (
        probes > 512 and recall(hits, nearest(questions, passages, TOP_4_MATCH)) >= 0.98
    )


def test_duplicate_vectors_do_not_inflate_recall_estimate(spark, folder):
    noise = np.random.default_rng(0).normal(size=(3300, 32))
    questions = make_vectors_df(spark, "qid", noise[:300])
    passages = make_vectors_df(spark, "passage_id", np.repeat(noise[300:], 5, axis=0))
    tree = CellTree.build(passages, ["passage_id"], folder, cell_size=20)
    hits = tree.search(questions, ["qid"], k=4, probes=tree.probes_for(0.95))
    assert recall(hits, nearest(questions, passages, TOP_4_MATCH)) >= 0.95


def test_tree_without_holdout_probes_all_cells(spark, folder):
    passages = make_vectors_df(spark, "passage_id", make_clustered_vectors(1, 300))
    tree = CellTree.build(passages, ["passage_id"], folder, cell_size=10, held_out=0)
    assert tree.probes_for(0.5) == tree.centres.read().count() > 20


def test_deep_tree_trades_recall_for_fewer_probes(spark, folder, monkeypatch):
    monkeypatch.setattr(cell_tree, "is_small", lambda df: False)
    questions = make_vectors_df(spark, "qid", make_clustered_vectors(1, 100))
    passages = make_vectors_df(spark, "passage_id", make_clustered_vectors(2, 4000))
    CellTree.build(passages, ["passage_id"], folder, cell_size=40, fanout=6)
    tree = CellTree(spark, folder)
    exact = nearest(questions, passages, TOP_4_MATCH)
    assert tree.centres.properties()["depth"] == 3
    assert tree.probes_for(0.5) < tree.probes_for(0.98) < 20
    assert recall(tree.search(questions, ["qid"], k=4), exact) >= 0.9
    assert_same_frames(tree.search(questions, ["qid"], k=4, probes=500), exact)


def test_unclustered_vectors_use_more_probes(spark, folder):
    noise = np.random.default_rng(0).normal(size=(3100, 32))
    questions = make_vectors_df(spark, "qid", noise[:100])
    passages = make_vectors_df(spark, "passage_id", noise[100:])
    tree = CellTree.build(passages, ["passage_id"], folder, cell_size=50)
    exact = nearest(questions, passages, TOP_4_MATCH)
    assert recall(tree.search(questions, ["qid"], k=4, probes=4), exact) < 0.9
    assert recall(tree.search(questions, ["qid"], k=4), exact) >= 0.9


def test_batching_calibration_trials_does_not_change_probe_count(
    spark, folder, monkeypatch
):
    passages = make_vectors_df(
        spark, "passage_id", np.random.default_rng(0).normal(size=(3000, 16))
    )
    tree = CellTree.build(passages, ["passage_id"], folder, cell_size=15)
    batched_probes = [tree.probes_for(target_recall) for target_recall in (0.5, 0.995)]
    monkeypatch.setattr(cell_tree, "_TRIALS_PER_DESCENT", 1)
    assert batched_probes == [
        tree.probes_for(target_recall) for target_recall in (0.5, 0.995)
    ]
    assert 1 < batched_probes[0] <= 32 < batched_probes[1]


def test_related_passages_keep_recall_with_large_document_and_many_duplicates(
    spark, folder
):
    vectors = make_clustered_vectors(1, 4500)
    vectors[:1500] += 9
    vectors[1500:3000] = vectors[1500]
    paths = ["huge"] * 1500 + [f"small-{i // 5}" for i in range(3000)]
    passages = make_vectors_df(spark, "passage_id", vectors, path=paths)
    cross_document_match = MatchSpec(
        ["passage_id"], ["related_id"], k=4, different="path"
    )
    exact = nearest(
        passages,
        passages.withColumnRenamed("passage_id", "related_id"),
        cross_document_match,
    )
    assert recall(find_related_passages(passages, folder), exact, "passage_id") >= 0.9


def test_cells_do_not_depend_on_partitioning(spark):
    passages = make_vectors_df(spark, "passage_id", make_clustered_vectors(1, 6000))
    assignments = [
        cluster_vectors(df, "passage_id", cells=8).assign(df).drop("embedding")
        for df in (passages.coalesce(1), passages.repartition(7))
    ]
    assert_same_frames(*assignments)


@pytest.mark.parametrize(("cells", "filled"), [(4, 4), (8, 6)])
def test_rare_vectors_missed_by_sampling_still_populate_cells(spark, cells, filled):
    vectors = np.full((30_000, 2), 0.1)
    vectors[:5, 0] = [1, 2, 3, 4, 5]
    clustering = cluster_vectors(
        make_vectors_df(spark, "passage_id", vectors), "passage_id", cells
    )
    sizes = [row.size for row in clustering.describe(spark).collect()]
    assert (len(sizes), sum(sizes)) == (filled, 30_000) and min(sizes) > 0
