"""Tests that paid chat and judge replies stay cached across restarts. All texts are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from askfolio.models.hosted import Endpoint, HostedChat
from askfolio.operators.inference import generate_text
from askfolio.operators.judging import ChatJudge
from askfolio.operators.scoring import Evaluator
from askfolio.plans.assistants import Assistant, Models
from askfolio.plans.experiments import answer_from_files
from askfolio.plans.reevaluation import get_evaluation_with_costs, reevaluate
from askfolio.plans.summaries import summarize_survey
from askfolio.sources.replies import REPLY_CACHE_DIR_SETTING, ReplyCache
from askfolio.sources.run_store import RunStore
from askfolio.workspace import new_scratch_table_name
from tests.compare import assert_same_rows, collect_rows
from tests.doubles import (
    CallRecorder,
    RandomChat,
    QuotaLimitedChat,
    RecordingChat,
    RecordingEmbedder,
)


@pytest.fixture
def replies(spark, folder):
    return ReplyCache(spark, folder)


def texts(spark, n_rows):
    return spark.range(0, n_rows, 1, 2).selectExpr("id", "'text ' || id AS text")


@pytest.mark.parametrize("role", ["chat", "judge"])
def test_interrupted_job_sends_only_remaining_requests_on_resume(
    spark, replies, journal, monkeypatch, role
):
    chat = QuotaLimitedChat(journal)
    text = col("text")
    cache = replace(replies, slice_rows=10)
    original_add, written_batches = ReplyCache.add, []

    def run_job():
        if role == "chat":
            return generate_text(
                texts(spark, 40), chat, human=text, replies=cache
            ).select("reply")
        judge = ChatJudge(chat, replies=cache)
        return judge.rate(texts(spark, 40), text, text).select("judge_output")

    def interrupt_after_second_batch(*args):
        written_batches.append(original_add(*args))
        if len(written_batches) == 2:
            raise InterruptedError("made-up stop")

    monkeypatch.setattr(ReplyCache, "add", interrupt_after_second_batch)
    with pytest.raises(InterruptedError):
        run_job()
    assert 0 < len(journal) < 40
    assert run_job().dropna().count() == len(journal) == 40


def test_cache_key_includes_row_model_settings_and_messages(spark, replies, journal):
    chat = RecordingChat(journal)
    base_kwargs = {
        "rows": texts(spark, 1),
        "chat": chat,
        "human": lit("Hello"),
        "replies": replies,
    }
    overrides = [
        {},
        {"rows": texts(spark, 2)},
        {"chat": replace(chat, name="other")},
        {"temperature": 0.1},
        {"max_tokens": 7},
        {"system": lit("Be brief.")},
    ]
    for expected_calls, override in enumerate(overrides, start=1):
        generate_text(**base_kwargs | override)
        assert len(journal) == expected_calls
    generate_text(**base_kwargs)
    assert len(journal) == len(overrides)


def test_hosted_model_identity_ignores_quota():
    chat = HostedChat(Endpoint("https://models.invalid"), "made-up")
    assert (
        replace(chat, endpoint=replace(chat.endpoint, tasks=1)).identity()
        == chat.identity()
    )
    assert replace(chat, json_replies=True).identity() != chat.identity()


def test_duplicate_rows_share_one_cached_reply_across_runs(spark, replies):
    df = spark.range(3000).selectExpr(
        "IF(id < 2500, 'often', nullif(string(id % 3), '0')) text"
    )
    first, second = (
        collect_rows(
            generate_text(df, RandomChat(), human=col("text"), replies=replies)
        )
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert (len(first), len({row["reply"] for row in first})) == (3000, 4)
    assert replies.calls.read().count() == 3


def test_failed_calls_are_retried_and_empty_replies_are_cached(spark, replies, journal):
    df = spark.createDataFrame([("fails",), ("",), (None,)], "text string")
    for chat in (RecordingChat(journal, fails_on="fails"), RecordingChat(journal)):
        actual_df = generate_text(df, chat, human=col("text"), replies=replies)
        expected_result = (
            (None, "TimeoutError: made-up fault") if chat.fails_on else ("fails", None)
        )
        assert_same_rows(
            collect_rows(actual_df),
            [("fails", *expected_result), ("", "", None), (None,) * 3],
        )
    assert len(journal) == 3


def test_session_reply_cache_is_used_for_summaries_and_answers(
    spark, odd, folder, journal, configure
):
    configure({REPLY_CACHE_DIR_SETTING: f"{folder}/replies"})
    chat = QuotaLimitedChat(journal)
    table = new_scratch_table_name(spark, "summaries")
    call_counts = []
    assistant = replace(
        Assistant.build(odd("policy_documents"), f"{folder}/index"), chat=chat
    )
    for _ in range(2):
        summarize_survey(spark, odd("survey"), table, chat)
        assistant.answer(odd("eval_questions"))
        call_counts.append(len(journal))
    assert 0 < call_counts[0] == call_counts[1]


def test_resumed_job_retries_only_failed_judge_calls(spark, odd, folder, journal):
    rows = [("Why?", "fails"), ("How?", "works")]
    test_set = spark.createDataFrame(rows, "inputs string, ground_truth string")
    for fails_on, expected_failures, expected_calls in [("fails", 1, 4), (None, 0, 5)]:
        judge = ChatJudge(RecordingChat(journal, fails_on))
        models = Models(chat=RecordingChat(journal), evaluator=Evaluator(judge))
        scored_df = answer_from_files(odd("pdf_files"), test_set, folder, models=models)
        assert (scored_df.filter("judge_error IS NOT NULL").count(), len(journal)) == (
            expected_failures,
            expected_calls,
        )


def test_reevaluation_calls_models_only_for_changed_or_failed_rows(
    spark, odd, folder, journal, tmp_path
):
    store = RunStore(spark, folder)
    first_recorder = CallRecorder(tmp_path / "embedded")
    tables = odd("eval_questions"), odd("policy_documents")
    failing_models = Models(
        RecordingEmbedder(first_recorder), RecordingChat(journal, fails_on="leave")
    )
    first_run = reevaluate(*tables, odd("policy_changes"), store, models=failing_models)
    first_run_calls = len(journal)
    embedded_texts = set(first_recorder.entries())

    second_recorder = CallRecorder(tmp_path / "embedded later")
    working_models = Models(RecordingEmbedder(second_recorder), RecordingChat(journal))
    second_run = reevaluate(
        *tables, odd("policy_changes"), store, models=working_models
    )
    reported_calls = (
        get_evaluation_with_costs(store, second_run.run_id)
        .agg(F.sum("chat_calls"))
        .first()[0]
    )
    assert (
        0 < first_run.failed_calls == len(journal) - first_run_calls == reported_calls
    )
    assert (
        set(second_recorder.entries())
        == {row.inputs for row in tables[0].collect()} & embedded_texts
    )
    assert store.metrics.read().groupBy("run_id").count().collect() == [
        (second_run.run_id, 18)
    ]
