"""Check deterministic queries against SQL or brute force on sample, edge-case and empty tables."""

import pytest

from askfolio.queries import (
    answers,
    calls,
    calls_sql,
    chat,
    chat_sql,
    files,
    indexing,
    indexing_sql,
    runs,
    runs_sql,
    surveys,
    surveys_sql,
)
from tests.compare import assert_matches_sql

SQL_REFERENCES = {
    indexing.embed_text: indexing_sql.MESSAGE_EMBEDDINGS,
    indexing.merge_document_changes: indexing_sql.MERGED_DOCUMENTS,
    calls.project_answer: calls_sql.FLAT_ANSWERS,
    calls.format_sources: calls_sql.QUOTED_SOURCES,
    calls.render_chat_prompt: calls_sql.CHAT_PROMPTS,
    calls.generate_text: calls_sql.REPLAYED_REPLIES,
    calls.retry_failed_calls: calls_sql.CALLS_AFTER_RETRY,
    calls.run_token_usage: calls_sql.TOKEN_USAGE,
    runs.log_run_params: runs_sql.RUN_PARAMETERS,
    runs.compare_runs: runs_sql.RUN_COMPARISON,
    runs.best_run: runs_sql.BEST_RUNS,
    runs.setting_effects: runs_sql.SCORES_BY_SETTING,
    runs.run_regressions: runs_sql.CHANGES_BETWEEN_RUNS,
    runs.hardest_questions: runs_sql.LOWEST_SCORING_QUESTIONS,
    chat.append_feedback: chat_sql.FEEDBACK_ROWS,
    chat.chat_history: chat_sql.HISTORY_PER_TURN,
    chat.reset_history: chat_sql.CONVERSATIONS,
    chat.latest_question: chat_sql.VOTED_QUESTIONS,
    chat.feedback_daily: chat_sql.DAILY_LIKES,
    chat.feedback_to_eval_set: chat_sql.LIKED_ANSWERS,
    chat.frequent_questions_approx: chat_sql.FREQUENT_QUESTIONS,
    surveys.unpivot_responses: surveys_sql.SHEET_RESPONSES,
    surveys.survey_prompt: surveys_sql.SHEET_PROMPTS,
    surveys.summarize_survey: surveys_sql.SUMMARIZED_SHEET,
    surveys.evaluate_summaries: surveys_sql.SUMMARY_SCORES,
    surveys.run_survey_experiment: surveys_sql.SUMMARY_METRICS,
    surveys.merge_survey_responses: surveys_sql.CURRENT_RESPONSES,
    surveys.survey_prompt_long: surveys_sql.QUESTION_PROMPTS,
}

QUERIES_WITH_BRUTE_FORCE_REFERENCE = [
    files.extract_pdf_pages,
    files.trace_chunks_to_pages,
    files.quarantine_bad_files,
    files.ingest_audit,
    files.scan_eval_csv,
    files.load_survey_csv,
    files.validate_csv_uploads,
    files.upload_rejections,
    indexing.chunk_documents,
    indexing.chunk_long_documents,
    indexing.chunk_settings_profile,
    indexing.embed_distinct_chunks,
    indexing.build_vector_index,
    indexing.load_vector_index,
    indexing.refresh_vector_index,
    answers.answer_questions,
    answers.answer_with_hosted_models,
    answers.answer_from_run,
    answers.answer_from_pdf_files,
    answers.deploy_best_run,
    answers.deploy_sweep_winner,
    answers.run_qa_experiment,
    answers.sweep_qa_settings,
    answers.tune_chunk_size,
    chat.answer_chat_messages,
    surveys.summarize_survey_uploads,
    surveys.summarize_large_survey,
]


@pytest.mark.parametrize("query", SQL_REFERENCES, ids=lambda query: query.__name__)
def test_query_matches_sql_reference(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_REFERENCES[query], data_dir)
