"""Streaming results must match batch results across restarts, replays and partial batches."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from askfolio.models.offline import HashingEmbedder
from askfolio.operators import call_log, conversations, feedback, run_analysis
from askfolio.operators.answering import named_sources
from askfolio.operators.extraction import extract_text
from askfolio.plans.assistants import Assistant
from askfolio.plans.chat import append_feedback
from askfolio.plans.indexing import build_index, build_chunk_embeddings
from askfolio.queries import indexing, surveys
from askfolio.settings import Chunking
from askfolio.sources import files
from askfolio.sources.datasets import stream_dataset
from askfolio.sources.folders import is_ingestible
from askfolio.sources.tables import Log
from askfolio.sources.vector_index import VectorIndex
from askfolio.streaming import calls, chat, documents
from askfolio.streaming.batches import ForeignCheckpoint, Schedule
from askfolio.streaming.surveys import LiveSummaries
from askfolio.workspace import get_application_folder, new_scratch_table_name
from tests.compare import assert_same_frames
from tests.doubles import RecordingChat, RecordingParser


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input directory and run a streaming query, reusing one checkpoint."""
    input_dir = str(tmp_path / "inbox")
    config = Schedule(str(tmp_path / "checkpoint"))

    def run_stream(dataset, df, start_query):
        if df is not None:
            df.write.mode("append").parquet(input_dir)
        start_query(
            stream_dataset(spark, input_dir, dataset), config
        ).awaitTermination()

    return run_stream


@pytest.fixture
def feed_with_crashes(odd, deliver, monkeypatch):
    """Stream a dataset in two batches, crashing and restarting the query after each commit."""
    original_rename = files.rename

    def commit_and_crash(spark, source, target):
        original_rename(spark, source, target)
        if "/_commits/" in target or "/rows/" in target:
            raise OSError("made-up crash")

    def run_with_crashes(dataset, start_query):
        with monkeypatch.context() as patch:
            patch.setattr(files, "rename", commit_and_crash)
            for batch_index in range(2):
                batch_df = odd(dataset).filter(
                    col("_metadata.row_index") % 2 == batch_index
                )
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    deliver(dataset, batch_df, start_query)
                assert any(try_restart(dataset, start_query) for _ in range(3))

    def try_restart(dataset, start_query):
        try:
            deliver(dataset, None, start_query)
        except StreamingQueryException as exc:
            assert "made-up crash" in str(exc)
            return False
        return True

    return run_with_crashes


def test_table_rejects_stream_with_mismatched_checkpoint(spark, odd, folder, deliver):
    activity = chat.HourlyActivity(spark, folder)
    other_config = Schedule(f"{folder}-checkpoint")
    deliver("chat_events", odd("chat_events"), activity.follow)
    with pytest.raises(StreamingQueryException, match=ForeignCheckpoint.__name__):
        deliver(
            "chat_events",
            None,
            lambda events_df, _: activity.follow(events_df, other_config),
        )
    assert activity.table.version() == 1


def test_files_in_committed_batches_are_not_reparsed(
    spark, odd, deliver, folder, journal
):
    raw_df = odd("pdf_files")
    parser = RecordingParser(journal)
    start_query = partial(
        documents.extract_arriving_files, folder=folder, parser=parser
    )
    for batch_df in (raw_df.filter("path < 'b'"), raw_df.filter("path >= 'b'"), None):
        deliver("pdf_files", batch_df, start_query)
    assert len(journal) == raw_df.count()
    assert_same_frames(spark.read.parquet(folder), extract_text(raw_df).drop("content"))


def test_streaming_document_changes_match_batch(spark, odd_dir, feed_with_crashes):
    store = indexing.build_document_store(spark, odd_dir)
    feed_with_crashes(
        "policy_changes", partial(documents.merge_arriving_changes, store=store)
    )
    assert_same_frames(store.current(), indexing.merge_document_changes(spark, odd_dir))


def test_streaming_index_matches_batch(spark, odd, folder, feed_with_crashes):
    unreadable_log = Log(spark, f"{folder}-unreadable")
    embedder = HashingEmbedder()
    index_kwargs = {
        "folder": folder,
        "unreadable": unreadable_log,
        "embedder": embedder,
    }
    feed_with_crashes(
        "pdf_files", partial(documents.index_arriving_files, **index_kwargs)
    )
    ingestible_df = odd("pdf_files").filter(is_ingestible(col("path"), col("content")))
    expected_df = build_chunk_embeddings(
        extract_text(ingestible_df).select("path", "pdf_text"), embedder
    )
    assert_same_frames(VectorIndex(spark, folder).passages(), expected_df)
    assert_same_frames(
        unreadable_log.read(), odd("pdf_files").select("path").filter("path LIKE 'b/%'")
    )


def test_new_files_extend_existing_index_using_its_chunking_settings(
    spark, odd, folder, deliver
):
    embedder = HashingEmbedder()
    unreadable_log = Log(spark, f"{folder}-unreadable")
    index = build_index(odd("policy_documents"), folder, embedder, Chunking(100, 0))
    initial_df = index.passages()
    index_kwargs = {
        "folder": folder,
        "unreadable": unreadable_log,
        "embedder": embedder,
    }
    deliver(
        "pdf_files",
        odd("pdf_files"),
        partial(documents.index_arriving_files, **index_kwargs),
    )
    assert initial_df.exceptAll(index.passages()).isEmpty()
    added_rows = index.passages().exceptAll(initial_df).collect()
    assert 0 < max(len(row.chunk_text) for row in added_rows) <= 100


def test_streaming_traces_match_batch(spark, odd, folder, feed_with_crashes):
    traces = calls.TraceLog(spark, folder)
    feed_with_crashes("run_calls", traces.follow)
    expected_df = call_log.to_traces(odd("run_calls").distinct())
    assert_same_frames(traces.read(), expected_df)
    run_id = expected_df.first().run_id
    assert_same_frames(traces.read(run_id), expected_df.filter(col("run_id") == run_id))


def test_streaming_run_scores_match_batch(spark, odd, folder, feed_with_crashes):
    scores = calls.RunScoreboard(spark, folder)
    feed_with_crashes("run_calls", scores.follow)
    assert_same_frames(scores.read(), run_analysis.compute_run_scores(odd("run_calls")))


def test_streaming_session_histories_match_batch(spark, odd, folder, feed_with_crashes):
    histories = chat.SessionHistories(spark, folder)
    feed_with_crashes("chat_events", histories.follow)
    assert_same_frames(
        histories.table.read(), conversations.build_session_states(odd("chat_events"))
    )


def test_streaming_chat_answers_match_batch(spark, odd, folder, feed_with_crashes):
    assistant = Assistant.build(odd("policy_documents"), f"{folder}-index")
    answers = chat.ChatAnswers(spark, folder)
    feed_with_crashes("chat_events", partial(answers.follow, assistant=assistant))
    turns_df = odd("chat_events").filter(conversations.IS_TURN).distinct()
    expected_df = assistant.answer_turns(turns_df, named_sources).select(
        "event_id", "sources", "answer"
    )
    assert_same_frames(answers.read(), expected_df)


def test_failed_answers_are_retried_and_scratch_is_cleaned_up(
    spark, odd, folder, deliver, journal
):
    assistant = Assistant.build(odd("policy_documents"), f"{folder}-index")
    failing_assistant = replace(
        assistant, chat=RecordingChat(journal, fails_on="Leave?")
    )
    answers = chat.ChatAnswers(spark, folder)
    folders_before = files.list_subfolders(spark, get_application_folder(spark))
    deliver(
        "chat_events",
        odd("chat_events"),
        partial(answers.follow, assistant=failing_assistant),
    )
    assert sorted(
        files.list_subfolders(spark, get_application_folder(spark))
    ) == sorted(folders_before)
    assert not answers.read().filter("error IS NOT NULL").isEmpty()

    for retry_assistant in (failing_assistant, assistant):
        answers.resend_failed(retry_assistant)
    calls_before = len(journal)
    answers.resend_failed(failing_assistant)
    assert len(journal) == calls_before
    turns_df = odd("chat_events").filter(conversations.IS_TURN).distinct()
    expected_df = assistant.answer_turns(turns_df, named_sources).select(
        "event_id", "answer", "error"
    )
    assert_same_frames(answers.read(), expected_df)


def test_streaming_latest_votes_match_batch(spark, odd, folder, feed_with_crashes):
    latest_votes = chat.Verdicts(spark, folder)
    feed_with_crashes("chat_events", latest_votes.follow)
    assert_same_frames(
        latest_votes.read(), feedback.current_verdicts(odd("chat_events"))
    )


def test_streaming_hourly_activity_matches_batch(spark, odd, folder, feed_with_crashes):
    activity = chat.HourlyActivity(spark, folder)
    feed_with_crashes("chat_events", activity.follow)
    expected_df = feedback.aggregate_hourly_activity(
        feedback.to_activity_flags(odd("chat_events").distinct())
    )
    assert_same_frames(activity.read(), expected_df)


def test_summaries_are_recomputed_only_for_affected_questions(
    spark, odd, odd_dir, folder, journal, deliver, feed_with_crashes
):
    summaries = LiveSummaries(spark, folder)
    start_query = partial(summaries.follow, chat=RecordingChat(journal))
    feed_with_crashes("survey_responses", start_query)
    calls_before = len(journal)
    deliver(
        "survey_responses", odd("survey_responses").filter("survey_id = 3"), start_query
    )
    assert len(journal) == calls_before + 1
    assert_same_frames(
        summaries.read(), surveys.survey_prompt_long(spark, odd_dir).drop("prompt")
    )


def test_failed_summaries_are_retried_on_restart(spark, odd, folder, journal, deliver):
    summaries = LiveSummaries(spark, folder)
    failing_chat = RecordingChat(journal, fails_on="Respondent 1:")
    deliver(
        "survey_responses",
        odd("survey_responses"),
        partial(summaries.follow, chat=failing_chat),
    )
    failed_count = summaries.read().filter("error IS NOT NULL").count()
    calls_before = len(journal)
    deliver(
        "survey_responses", None, partial(summaries.follow, chat=RecordingChat(journal))
    )
    assert 0 < failed_count == len(journal) - calls_before < calls_before
    assert summaries.read().filter("error IS NOT NULL").isEmpty()


def test_append_feedback_preserves_rows_from_earlier_sessions(spark, odd):
    table = new_scratch_table_name(spark, "feedback")
    events_df = odd("chat_events")
    append_feedback(events_df.filter("session_id = 0"), table)
    append_feedback(events_df.filter("session_id != 0"), table)
    assert_same_frames(
        spark.table(table),
        feedback.to_feedback_rows(feedback.extract_logged_votes(events_df)),
    )
