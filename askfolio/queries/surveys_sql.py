"""DuckDB reference SQL for :mod:`askfolio.queries.surveys`."""

from askfolio.queries.shared_sql import excerpt, aggregate_run_metrics, with_text_scores

_SCORES = "flesch_kincaid_grade, ari_grade, token_count, toxicity"

_PROMPT = r"""'Question: ' || question || E'\n\nResponses:\n\n' || coalesce(string_agg(
    'Respondent ' || respondent_no || E':\n' || response, E'\n\n' ORDER BY respondent_no
), '')"""

SHEET_RESPONSES = """
SELECT row_id, name[12:]::INT AS respondent_no, question, response
FROM (UNPIVOT survey ON COLUMNS('^respondent_[0-9]+$') INTO NAME name VALUE response)
"""

SHEET_PROMPTS = rf"""
SELECT row_id, prompt, E'Summarise these replies briefly.\n\n' || prompt AS message
FROM (
    SELECT row_id, {_PROMPT} AS prompt
    FROM survey LEFT JOIN (SELECT * EXCLUDE question FROM ({SHEET_RESPONSES})) USING (row_id)
    GROUP BY row_id, question
)
"""

SUMMARIZED_SHEET = f"""
SELECT survey.*, {excerpt("prompt")} AS summary FROM survey JOIN ({SHEET_PROMPTS}) USING (row_id)
"""

SUMMARY_SCORES = f"""
SELECT row_id, summary, {_SCORES} FROM {with_text_scores(f"({SUMMARIZED_SHEET})", "summary")}
"""

_SINGLE_RUN_SCORES = f"(SELECT 1 AS run_id, * FROM ({SUMMARY_SCORES}) UNION ALL BY NAME SELECT 1 AS run_id)"

SUMMARY_METRICS = (
    f"SELECT metric, value FROM {aggregate_run_metrics(_SINGLE_RUN_SCORES, _SCORES)}"
)

CURRENT_RESPONSES = """
SELECT survey_id, question, respondent_no, response_id, response, submitted_at
FROM survey_responses
QUALIFY 1 = row_number() OVER (
    PARTITION BY survey_id, question, respondent_no ORDER BY submitted_at DESC, response_id DESC
)
"""

QUESTION_PROMPTS = f"""
SELECT survey_id, question, responses, length(whole) AS prompt_chars,
    prompt_chars > 16000 AS too_long, CASE WHEN NOT too_long THEN whole END AS prompt
FROM (
    SELECT survey_id, question, count(response) AS responses, {_PROMPT} AS whole
    FROM ({CURRENT_RESPONSES})
    GROUP BY survey_id, question
)
"""
