"""Tests for worker memory usage when answering many questions. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from askfolio.operators import blocks, distances
from askfolio.operators.distances import (
    MatchSpec,
    match_block,
    attach_question_columns,
    to_vector_array,
)


def points(key_column, keys, seed=0):
    """Build a table of random embeddings with many tied distances."""
    vectors = (
        np.random.default_rng(seed).integers(0, 3, (len(keys), 4)).astype(np.float32)
    )
    return pa.table({key_column: keys, "embedding": to_vector_array(vectors)})


@pytest.fixture
def search_task(spark, monkeypatch):
    """Return a factory for the mapInArrow function of a search with broadcast questions."""
    passages = spark.createDataFrame([], "path string, embedding array<float>")
    monkeypatch.setattr(type(passages), "mapInArrow", lambda df, func, schema: func)
    return lambda questions, spec: blocks.match_few_questions(questions, passages, spec)


def assert_hits_match_single_block(batches, questions, passages, spec):
    sort_keys = [(name, "ascending") for name in ("qid", "distance", "path")]
    expected = attach_question_columns(
        match_block(questions, passages, spec), questions, spec
    )
    assert (
        pa.Table.from_batches(batches)
        .sort_by(sort_keys)
        .equals(expected.sort_by(sort_keys))
    )


@pytest.mark.parametrize("wanted", [{"k": 3}, {"k": 4}, {"max_distance": 1}])
def test_large_question_set_is_searched_in_batches(search_task, monkeypatch, wanted):
    questions = points("qid", range(40_000))
    passages = points("path", [f"app/{i}" for i in range(30)], seed=1)
    spec = MatchSpec(["qid"], ["path"], **wanted)
    vector_matrix = distances.vector_matrix
    matrix_sizes = []
    monkeypatch.setattr(
        distances,
        "vector_matrix",
        lambda rows: matrix_sizes.append(len(rows)) or vector_matrix(rows),
    )
    hit_batches = list(search_task(questions, spec)(iter(passages.to_batches(10))))
    assert max(matrix_sizes) < 20_000 and max(map(len, hit_batches)) < 70_000
    assert_hits_match_single_block(hit_batches, questions, passages, spec)


def test_large_k_search_does_not_duplicate_paths_in_memory(search_task):
    questions = points("qid", range(5000))
    spec = MatchSpec(["qid"], ["path"], k=8)
    passages = points("path", [f"{'app/' * 25}{i * 7 % 60}" for i in range(60)], seed=1)
    task = search_task(questions, spec)
    allocated_bytes = []

    def iter_batches():
        baseline = pa.total_allocated_bytes()
        for batch in passages.to_batches(7):
            yield batch
            allocated_bytes.append(pa.total_allocated_bytes() - baseline)

    assert_hits_match_single_block(
        list(task(iter_batches())), questions, passages, spec
    )
    assert max(allocated_bytes) < 10 * passages.nbytes


def test_empty_passages_or_questions_return_no_hits(search_task):
    questions = points("qid", [1])
    passages = points("path", ["app/a"])
    spec = MatchSpec(["qid"], ["path"], k=8)
    assert not list(search_task(questions, spec)(iter([])))
    assert not list(search_task(questions[:0], spec)(iter(passages.to_batches() * 2)))
