"""Tests for cells persisted with a vector index. All documents and chat messages are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from askfolio.models.offline import HashingEmbedder
from askfolio.operators import bounded_cells
from askfolio.operators.answering import named_sources
from askfolio.operators.blocks import SearchLimits, rank_hits
from askfolio.operators.conversations import IS_TURN
from askfolio.operators.distances import MatchSpec
from askfolio.operators.retrieval_reports import find_content_gaps
from askfolio.plans.assistants import APP_KEYS, Assistant
from askfolio.plans.indexing import build_index, refresh_index
from askfolio.sources.datasets import stream_dataset
from askfolio.sources.documents import DocumentStore
from askfolio.sources.keyed_tables import PART_BYTES_SETTING
from askfolio.sources.tables import Table
from askfolio.sources.vector_index import VectorIndex
from askfolio.streaming.batches import Schedule
from askfolio.streaming.chat import ChatAnswers
from tests.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.expected import content_gaps as expected_gaps
from tests.test_search import (
    brute_force_search,
    make_vectors_df,
    make_clustered_vectors,
)


def forbid_fitting(monkeypatch):
    monkeypatch.setattr(bounded_cells, "seed_centres", None)


def test_second_search_reuses_centroids_and_prunes_files(
    spark, folder, configure, monkeypatch
):
    configure({PART_BYTES_SETTING: "50000"})
    vectors = make_clustered_vectors(2, 4000).astype("f4").astype(float)
    query_vectors = make_clustered_vectors(1, 60).astype("f4")
    metadata = {"path": [f"app/{n}" for n in range(4000)], "chunk_no": [0] * 4000}
    passages = make_vectors_df(spark, "passage_id", vectors, **metadata)
    VectorIndex.save(passages, folder, "made-up", 16, keys=["passage_id"])
    match = MatchSpec(["qid"], ["passage_id"], k=4, decimals=None)

    index = VectorIndex(
        spark, folder, SearchLimits(broadcast_bytes=0, block_bytes=100 * 16 * 4)
    )
    first_hits = index.nearest(make_vectors_df(spark, "qid", query_vectors), match)
    assert_same_rows(
        collect_rows(first_hits.drop("rank")),
        brute_force_search(query_vectors, vectors, match),
    )

    forbid_fitting(monkeypatch)
    original_scan, scanned_files = Table._scan, set()

    def record_files(table, columns, parts):
        scanned_files.update((df := original_scan(table, columns, parts)).inputFiles())
        return df

    monkeypatch.setattr(Table, "_scan", record_files)
    reopened = VectorIndex.open(spark, folder, "made-up", 16)
    second_hits = reopened.nearest(
        make_vectors_df(spark, "qid", query_vectors[:1]), match, carry=["path"]
    )
    expected = [
        (*hit, f"app/{hit[1]}")
        for hit in brute_force_search(query_vectors[:1], vectors, match)
    ]
    assert_same_rows(
        collect_rows(second_hits.select("qid", "passage_id", "distance", "path")),
        expected,
    )
    assert (
        len(scanned_files) < len(list(Path(folder).rglob("key_range=*/*.parquet"))) / 3
    )

    assert VectorIndex.save(passages.limit(9), folder, "made-up", 16).cells() is None


@pytest.fixture
def cut_into_cells(spark, odd, folder):
    """Return an index whose limits treat every collection as large enough for cell search."""
    build_index(odd("policy_documents"), f"{folder}/index", HashingEmbedder())
    return VectorIndex(
        spark, f"{folder}/index", SearchLimits(unpruned_blocks=0, cell_rows=3)
    )


def test_content_gap_reports_reuse_saved_cells(
    odd, odd_dir, cut_into_cells, monkeypatch
):
    turns = odd("chat_events").filter(IS_TURN).distinct()
    find_content_gaps(turns, cut_into_cells, HashingEmbedder())
    forbid_fitting(monkeypatch)
    gaps = find_content_gaps(turns, cut_into_cells, HashingEmbedder())
    assert_same_rows(collect_rows(gaps), expected_gaps(odd_dir))


def test_refresh_updates_cells_for_batch_and_streaming_search(
    spark, odd, folder, cut_into_cells, monkeypatch
):
    index = cut_into_cells
    store = DocumentStore(spark, f"{folder}/documents")
    store.load(odd("policy_documents"))
    index.prepare()
    index.prepare(APP_KEYS)
    forbid_fitting(monkeypatch)
    refresh_index(index, store, odd("policy_changes"), HashingEmbedder())
    assistant = Assistant(index)
    rebuilt = Assistant.build(store.current(), f"{folder}/rebuilt")
    assert_same_frames(
        *(variant.answer(odd("eval_questions")) for variant in (assistant, rebuilt))
    )

    answers = ChatAnswers(spark, f"{folder}/answers")
    input_dir = f"{folder}/inbox"
    odd("chat_events").write.parquet(input_dir)
    events = stream_dataset(spark, input_dir, "chat_events")
    answers.follow(
        events, Schedule(f"{folder}/checkpoint"), assistant
    ).awaitTermination()
    turns = odd("chat_events").filter(IS_TURN).distinct()
    expected = rebuilt.answer_turns(turns, named_sources).select(
        "event_id", "sources", "answer"
    )
    assert_same_frames(answers.read(), expected)


@pytest.mark.parametrize("within", [[], ["collection"]])
def test_oversized_cells_are_refitted_without_breaking_readers(
    spark, folder, monkeypatch, within
):
    vectors = make_clustered_vectors(2, 900).astype("f4").astype(float)
    query_vectors = make_clustered_vectors(1, 20).astype("f4")
    apps = ["old"] * 200 + ["new"] * 700
    metadata = {
        "collection": apps,
        "path": [f"{app}/{n}" for n, app in enumerate(apps)],
    }
    passages = make_vectors_df(
        spark, "passage_id", vectors, chunk_no=[0] * 900, **metadata
    )
    old_df, new_df = (
        passages.filter(passages.collection == app) for app in ("old", "new")
    )
    VectorIndex.save(old_df, folder, "made-up", 16, keys=["passage_id"])
    index = VectorIndex(spark, folder, SearchLimits(cell_rows=100))
    initial_bounds = collect_rows(index.save_cells(within).bounds.read())
    index.replace_documents(new_df.select(*metadata), new_df)
    oversized = index.cells(within)
    assert oversized.bounds.read().count() <= 3

    index.refit_cells()
    refitted = index.cells(within)
    assert (refitted.bounds.read().count(), refitted.members.read().count()) == (9, 900)
    if within:
        assert_same_rows(
            collect_rows(refitted.bounds.read().filter("collection = 'old'")),
            initial_bounds,
        )
        # Only the new collection is searched, so shift the old vectors out of the expected top k.
        vectors = np.vstack([vectors[:200] + 1000, vectors[200:]])
    questions = make_vectors_df(spark, "qid", query_vectors, collection=["new"] * 20)
    match = MatchSpec(["qid"], ["passage_id"], k=4, decimals=None)
    for cells in (oversized, refitted):
        hits = rank_hits(cells.match(questions, match), match).drop("rank")
        assert_same_rows(
            collect_rows(hits), brute_force_search(query_vectors, vectors, match)
        )

    forbid_fitting(monkeypatch)
    index.refit_cells()
    assert index.cells(within).versions == refitted.versions
