"""Tests for the memory usage and shuffle volume of vector search. All vectors are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from askfolio.operators import bounded_cells
from askfolio.operators.blocks import SearchLimits
from askfolio.operators.distances import MatchSpec, stream_matches, to_vector_array
from askfolio.operators.search import nearest
from askfolio.sources import vector_index
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.test_search import brute_force_search, make_vectors_df

SMALL_CELL_LIMITS = SearchLimits(broadcast_bytes=0, unpruned_blocks=0, cell_rows=5)


@pytest.fixture
def sent(monkeypatch):
    """Record the number of question rows shuffled in each step of a cell search."""
    match_in_blocks = bounded_cells.match_in_blocks
    counts = []

    def count_questions(questions_df, *args):
        if "qid" in questions_df.columns:
            counts.append(questions_df.count())
        return match_in_blocks(questions_df, *args)

    monkeypatch.setattr(bounded_cells, "match_in_blocks", count_questions)
    return counts


def make_unprunable_vectors(seed, count):
    """Generate binary vectors that distance bounds cannot prune, with many tied distances."""
    return np.random.default_rng(seed).integers(0, 2, (count, 24)).astype(float)


def test_stream_matches_bounds_memory_when_all_pairs_match():
    def measure_peak_bytes(count):
        vectors = to_vector_array(np.ones((count, 1), np.float32))
        tables = [
            pa.table({key: range(count), "embedding": vectors}) for key in ("qid", "id")
        ]
        tracemalloc.start()
        try:
            batch_sizes = list(
                map(
                    len,
                    stream_matches(*tables, MatchSpec(["qid"], ["id"], max_distance=0)),
                )
            )
            assert sum(batch_sizes) == count**2 and max(batch_sizes) <= 10_000
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(3500) < 1.2 * measure_peak_bytes(2500)


@pytest.mark.parametrize("wanted", [{"k": 4}, {"max_distance": 8}])
def test_questions_are_not_replicated_per_probed_cell(spark, sent, wanted):
    questions = make_unprunable_vectors(1, 30)
    passages = make_unprunable_vectors(2, 400)
    match = MatchSpec(["qid"], ["passage_id"], **wanted)
    input_dfs = make_vectors_df(spark, "qid", questions), make_vectors_df(
        spark, "passage_id", passages
    )
    hits = nearest(*input_dfs, match, limits=SMALL_CELL_LIMITS).drop("rank")
    assert_same_rows(collect_rows(hits), brute_force_search(questions, passages, match))
    assert max(sent) <= 2 * len(questions)


def test_small_collection_is_searched_in_single_pass(spark, folder, sent, monkeypatch):
    monkeypatch.setattr(vector_index, "is_small", lambda df: False)
    questions = make_unprunable_vectors(1, 30)
    passages = make_unprunable_vectors(2, 40)
    question_apps = ["small"] * 28 + ["large"] * 2
    passage_apps = ["small"] * 5 + ["large"] * 35
    paths = [f"{app}/{i}" for i, app in enumerate(passage_apps)]
    passages_df = make_vectors_df(
        spark, "passage_id", passages, path=paths, chunk_no=[0] * 40
    )
    vector_index.VectorIndex.save(
        passages_df, folder, "made-up", 24, keys=["passage_id"]
    )
    index = vector_index.VectorIndex(spark, folder, SMALL_CELL_LIMITS)
    index.save_cells(["collection"])

    match = MatchSpec(["qid"], ["passage_id"], k=2)
    questions_df = make_vectors_df(spark, "qid", questions, collection=question_apps)
    hits = index.nearest(questions_df, match, within=["collection"], carry=["chunk_no"])
    expected = brute_force_search(
        questions, passages, match, lambda q, p: question_apps[q] == passage_apps[p]
    )
    assert_same_rows(
        collect_rows(hits.select("qid", "passage_id", "distance")), expected
    )
    assert sum(sent) <= 28 + 4 * 2 and "LeftSemi" in get_physical_plan(hits)
