import pytest

from askfolio.models.base import CallsFailed
from askfolio.models.offline import ExcerptChat
from askfolio.operators.long_surveys import (
    current_responses,
    pack_batches,
    build_question_prompts,
)
from askfolio.operators.surveys import unpivot_responses, with_prompts
from askfolio.plans import summaries
from askfolio.queries import surveys
from askfolio.settings import LOGGED_SETTINGS, SummarySettings
from askfolio.sources.run_store import RunStore
from askfolio.workspace import new_scratch_table_name
from tests.compare import assert_same_frames, get_physical_plan
from tests.doubles import RandomChat, RecordingChat


def submissions(spark, *responses):
    df = spark.createDataFrame(
        list(enumerate(responses)), "respondent_no long, response string"
    )
    return df.selectExpr(
        "*",
        "1L AS survey_id",
        "'Why?' AS question",
        "respondent_no AS response_id",
        "TIMESTAMP_NTZ '2025-03-03' AS submitted_at",
    )


def test_respondent_columns_are_matched_by_name_and_sorted_numerically(spark):
    schema = (
        "respondent_10 int, respondent_x string, question string, respondent_9 string"
    )
    survey_df = spark.createDataFrame([(7, "ignored", "Why?", "Fast")], schema)
    expected_prompt = (
        "Question: Why?\n\nResponses:\n\nRespondent 9:\nFast\n\nRespondent 10:\n7"
    )
    assert with_prompts(survey_df).first().prompt == expected_prompt


@pytest.mark.parametrize("width", [0, 1500])
def test_supports_any_number_of_respondent_columns(spark, width):
    respondent_exprs = [f"'yes' AS respondent_{i}" for i in range(width)]
    survey_df = spark.range(1).selectExpr(
        "id AS row_id", "'Why?' AS question", *respondent_exprs
    )
    assert with_prompts(survey_df).first().prompt.count("yes") == width
    assert unpivot_responses(survey_df).count() == width


def test_summary_settings_reject_unknown_placeholder():
    with pytest.raises(ValueError, match="audience"):
        SummarySettings("For {audience}: {prompt}")


def test_summarize_survey_sends_one_message_and_overwrites_summary_table(
    spark, journal
):
    survey_table = new_scratch_table_name(spark, "survey")
    summary_table = new_scratch_table_name(spark, "summary")
    spark.sql("SELECT 'Why?' AS question, 'Fast' AS respondent_1").write.saveAsTable(
        survey_table
    )
    spark.range(5).write.saveAsTable(summary_table)
    settings = SummarySettings("Sum up.\n\n{prompt}")
    summaries.summarize_survey(
        spark, survey_table, summary_table, RecordingChat(journal), settings
    )
    message = "Sum up.\n\nQuestion: Why?\n\nResponses:\n\nRespondent 1:\nFast"
    [call] = journal.entries()
    assert call == {
        "messages": [{"role": "user", "content": message}],
        "settings": [0.8, 256],
    }
    saved_rows = spark.table(summary_table).collect()
    assert saved_rows == [
        ("Why?", "Fast", "question why responses respondent 1 fast", None)
    ]


def test_tracked_run_evaluation_and_traces_match_saved_summaries(spark, odd, folder):
    table = new_scratch_table_name(spark, "summary")
    store = RunStore(spark, folder)
    run_id = summaries.run_survey_experiment(odd("survey"), table, store, RandomChat())
    saved_df = spark.table(table).select("question", "summary")
    assert_same_frames(store.evaluation(run_id).read(), saved_df)
    assert_same_frames(store.traces(run_id).read(), saved_df)
    assert {row.key for row in store.params.read().collect()} == set(
        LOGGED_SETTINGS["survey"]
    )


def test_run_logs_metrics_only_after_failed_calls_are_retried(
    spark, odd, folder, journal
):
    survey_df = odd("survey").drop("row_id")
    table = new_scratch_table_name(spark, "summary")
    store = RunStore(spark, folder)
    run_id = summaries.run_survey_experiment(
        survey_df, table, store, RecordingChat(journal, "Why?")
    )
    assert store.attempts.read().select("status", "failed_calls").collect() == [
        ("FAILED", 1)
    ]
    assert not store.metrics.exists()

    calls_before = len(journal)
    summaries.run_survey_experiment(
        survey_df, table, store, RecordingChat(journal), run_id=run_id
    )
    assert len(journal) == calls_before + 1 and store.metrics.exists()
    assert_same_frames(spark.table(table).filter("error IS NULL"), survey_df)


def test_reading_summary_scores_makes_no_model_calls(spark, odd_dir):
    assert "Python" not in get_physical_plan(surveys.evaluate_summaries(spark, odd_dir))


def test_response_merge_is_idempotent(spark, odd, folder):
    table = summaries.get_response_table(spark, folder)
    responses_df = odd("survey_responses")
    for predicate in [
        "response_id % 2 = 0",
        "response_id % 2 != 0",
        "response_id % 2 = 0",
    ]:
        table.merge(responses_df.filter(predicate))
    assert_same_frames(table.read(), current_responses(responses_df))


@pytest.mark.parametrize(("limit", "too_long"), [(46, False), (45, True)])
def test_prompt_over_limit_is_null_instead_of_truncated(spark, limit, too_long):
    row = build_question_prompts(submissions(spark, "Fast", None), limit).first()
    assert (row.responses, row.prompt_chars, row.too_long) == (1, 46, too_long)
    assert len(row.prompt or "") == (0 if too_long else 46)


def test_response_spanning_batch_boundary_gets_its_own_batch(spark):
    lengths = [4, 6, 0, 3, 25, 1, 0, 10]
    batches_df = pack_batches(
        submissions(spark, *("x" * n for n in lengths)), max_chars=10
    )
    assert [row.batch_no for row in sorted(batches_df.collect())] == [
        0,
        0,
        1,
        1,
        2,
        3,
        3,
        4,
    ]


def test_failed_call_aborts_job_and_rerun_skips_successful_calls(
    spark, folder, journal
):
    responses_df = submissions(spark, *"abcde")
    with pytest.raises(CallsFailed, match="made-up fault"):
        summaries.summarize_large_survey(
            responses_df, folder, RecordingChat(journal, fails_on="a b"), 2
        )
    calls_before = len(journal)
    result_df = summaries.summarize_large_survey(
        responses_df, folder, RecordingChat(journal), 2
    )
    assert result_df.collect() == [(1, "Why?", 5, 3, 6, 15, "a b c d e")]
    assert len(journal) - calls_before == 1 + 1
    assert all("Why?" in call["messages"][1]["content"] for call in journal.entries())
    with pytest.raises(ValueError, match="other settings"):
        summaries.summarize_large_survey(responses_df, folder, ExcerptChat(), 3)
