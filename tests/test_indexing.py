from pathlib import Path

import pytest

from askfolio.models.offline import HashingEmbedder
from askfolio.operators import inference
from askfolio.operators.retrieval_reports import find_content_gaps
from askfolio.plans.assistants import Assistant
from askfolio.plans.experiments import run_qa_experiment
from askfolio.plans.indexing import build_index, refresh_index, update_embedding_store
from askfolio.settings import Chunking
from askfolio.sources.documents import DocumentStore
from askfolio.sources.keyed_tables import PART_BYTES_SETTING
from askfolio.sources.run_store import RunStore
from askfolio.sources.tables import Log, Table
from askfolio.sources.vector_index import IndexMismatchError, VectorIndex
from tests import plain
from tests.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.doubles import QuotaLimitedEmbedder, RecordingEmbedder

EMBEDDER = HashingEmbedder()


def make_documents_df(spark, *texts):
    return spark.createDataFrame(
        list(zip("abcd", texts)), "path string, pdf_text string"
    )


def test_rebuild_overwrites_index_and_metadata(spark, folder):
    build_index(make_documents_df(spark, "old", "older"), folder, EMBEDDER)
    build_index(
        make_documents_df(spark, "new"),
        folder,
        HashingEmbedder(8, "tiny"),
        Chunking(50, 5),
    )
    index = VectorIndex.open(spark, folder, "tiny", 8)
    assert index.chunking == Chunking(50, 5)
    [passage] = index.passages().collect()
    assert (passage.chunk_text, len(passage.embedding)) == ("new", 8)


def test_index_filters_invalid_embeddings_and_rejects_model_mismatch(
    spark, odd, folder
):
    passages = odd("index_passages")
    index = VectorIndex.save(passages, folder, "vec", 64)
    valid_ids = [
        (p["passage_id"],)
        for p in collect_rows(passages)
        if plain.is_valid_embedding(p["embedding"])
    ]
    assert_same_rows(collect_rows(index.searchable().select("passage_id")), valid_ids)
    for model in [("other", 64), ("vec", 32)]:
        with pytest.raises(IndexMismatchError):
            VectorIndex.open(spark, folder, *model)


def test_document_merge_is_order_independent_and_idempotent(spark, odd, folder):
    changes = odd("policy_changes")
    bulk_store, incremental_store = (
        DocumentStore(spark, f"{folder}/{name}") for name in "ab"
    )
    for store in (bulk_store, incremental_store):
        store.load(odd("policy_documents"))
    bulk_store.merge(changes)
    incremental_store.merge(changes.filter("kind = 'delete'"))
    incremental_store.merge(changes.filter("kind != 'delete'"))
    incremental_store.merge(changes.filter("change_id % 2 = 0"))
    assert_same_frames(incremental_store.current(), bulk_store.current())


def test_refresh_embeds_only_changed_documents_and_is_idempotent(
    spark, odd, folder, journal
):
    store = DocumentStore(spark, f"{folder}/documents")
    store.load(odd("policy_documents"))
    index = build_index(
        odd("policy_documents"), f"{folder}/index", EMBEDDER, Chunking(200, 20)
    )
    refresh_index(index, store, odd("policy_changes"), RecordingEmbedder(journal))
    changed_rows = index.passages().filter("change_id IS NOT NULL").collect()
    assert set(journal.entries()) == {row.chunk_text for row in changed_rows}

    embedded_count = len(journal)
    refresh_index(index, store, odd("policy_changes"), RecordingEmbedder(journal))
    assert len(journal) == embedded_count
    rebuilt = build_index(
        store.current(), f"{folder}/rebuilt", EMBEDDER, Chunking(200, 20)
    )
    assert_same_frames(index.passages(), rebuilt.passages())


def test_embedding_store_deduplicates_texts_across_updates(spark, folder, journal):
    store = Table(spark, folder)
    embedder = RecordingEmbedder(journal)
    update_embedding_store(
        make_documents_df(spark, "gone", "kept", "kept"), store, embedder
    )
    update_embedding_store(make_documents_df(spark, "kept", "new"), store, embedder)
    assert sorted(journal.entries()) == ["gone", "kept", "new"]
    usage_counts = {"gone": 0, "kept": 1, "new": 1}
    expected = [
        (plain.sha256(text), plain.embed(text), n, n)
        for text, n in usage_counts.items()
    ]
    assert_same_rows(collect_rows(store.read()), expected)
    with pytest.raises(IndexMismatchError):
        update_embedding_store(
            make_documents_df(spark, "new"), store, HashingEmbedder(name="other")
        )


def test_experiment_index_refresh_handles_document_moved_between_collections(
    spark, odd, folder
):
    documents = odd("policy_documents")
    run_store = RunStore(spark, f"{folder}/runs")
    run_id = run_qa_experiment(documents, odd("eval_questions"), run_store)
    store = DocumentStore(spark, f"{folder}/documents")
    store.load(documents)
    refresh_index(
        Assistant.load(run_store, run_id).index, store, odd("policy_changes"), EMBEDDER
    )
    assert not store.current().filter("path LIKE 'b/%' AND collection = 'a'").isEmpty()
    rebuilt = build_index(store.current(), f"{folder}/rebuilt", EMBEDDER)
    assert_same_frames(
        Assistant.load(run_store, run_id).index.passages(), rebuilt.passages()
    )


def test_expensive_embedder_is_called_only_for_cache_misses(
    spark, folder, journal, monkeypatch
):
    monkeypatch.setattr(inference, "ROWS_PER_TASK", 2)
    cache = Log(spark, f"{folder}/cache")
    embedder = QuotaLimitedEmbedder(journal)
    for texts in (["one", "two", "two", "six"], ["two", "ten"]):
        index = build_index(
            make_documents_df(spark, *texts), f"{folder}/index", embedder, cache=cache
        )
        actual_df = index.passages().select("chunk_text", "embedding")
        assert_same_rows(
            collect_rows(actual_df), [(text, plain.embed(text)) for text in texts]
        )
    assert sorted(journal.entries()) == ["one", "six", "ten", "two"]


def test_chat_turns_prune_index_partitions_by_collection(spark, folder, configure):
    configure({PART_BYTES_SETTING: "1"})
    documents = spark.range(6).selectExpr(
        "id || '/a.pdf' AS path", "'text ' || id AS pdf_text"
    )
    assistant = Assistant.build(documents, folder)
    turns = spark.sql("SELECT '0' AS collection, 'Which?' AS user_message")
    [required_file] = assistant.index.passages(turns).inputFiles()
    for file in Path(folder).rglob("*.parquet"):
        if not required_file.endswith(str(file)):
            file.write_text("not Parquet")
    assert assistant.answer_turns(turns).first().answer == "text 0"


def test_document_without_words_does_not_mask_content_gaps(spark, folder):
    # Synthetic chat messages.
    message_rows = [
        ("", "parking rules"),
        ("", "parking rules"),
        ("", "annual leave"),
        ("", "???"),
    ]
    messages = spark.createDataFrame(
        message_rows, "collection string, user_message string"
    )
    for texts in (["annual leave"], ["annual leave", "-----"]):
        index = build_index(make_documents_df(spark, *texts), folder, EMBEDDER)
        gaps = find_content_gaps(messages, index, EMBEDDER).drop("distance")
        assert gaps.collect() == [("", 1, "parking rules", 2)]
