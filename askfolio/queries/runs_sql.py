"""DuckDB reference SQL for :mod:`askfolio.queries.runs`."""

from askfolio.queries.shared_sql import JUDGED_CALLS

_FINISHED_QA_RUNS = "(FROM experiment_runs WHERE task = 'qa' AND status = 'FINISHED')"

RUN_PARAMETERS = """
SELECT run_id, key, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM experiment_runs)
UNPIVOT (value FOR key IN (
    chunk_size, chunk_overlap, num_chunks, embedding_model, chat_model, temperature,
    max_output_tokens, system_prompt, prompt_template
))
WHERE task = 'qa' AND key != 'prompt_template'
    OR task = 'survey'
        AND key IN ('prompt_template', 'chat_model', 'temperature', 'max_output_tokens')
"""

RUN_COMPARISON = f"""
SELECT *, CASE WHEN scored > 0 THEN rank() OVER (
    PARTITION BY experiment_id ORDER BY mean_answer_similarity DESC NULLS LAST
)::INT END AS place
FROM (
    SELECT run_id, experiment_id, status, chunk_size, chunk_overlap, num_chunks, chat_model,
        temperature, count(call_id) AS calls, count(score) AS scored,
        avg(score) AS mean_answer_similarity,
        count(*) FILTER (answer = ground_truth) / nullif(count(ground_truth), 0) AS exact_match
    FROM experiment_runs LEFT JOIN {JUDGED_CALLS} USING (run_id)
    WHERE task = 'qa'
    GROUP BY ALL
)
"""

BEST_RUNS = f"""
SELECT experiment_id, run_id, avg(score) AS mean_answer_similarity, count(*) AS scored,
    count(*) OVER (PARTITION BY experiment_id) AS candidates
FROM {_FINISHED_QA_RUNS} JOIN {JUDGED_CALLS} USING (run_id)
WHERE score IS NOT NULL
GROUP BY experiment_id, run_id
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY avg(score) DESC, run_id) = 1
"""

SCORES_BY_SETTING = f"""
SELECT key AS setting, value, count(DISTINCT run_id) AS runs, count(score) AS scored,
    avg(score) AS mean_score, var_pop(score) AS score_variance
FROM {_FINISHED_QA_RUNS} JOIN ({RUN_PARAMETERS}) USING (run_id) LEFT JOIN {JUDGED_CALLS} USING (run_id)
WHERE key != 'system_prompt'
GROUP BY ALL
"""

CHANGES_BETWEEN_RUNS = f"""
WITH successions AS (
    SELECT run_id,
        lag(run_id) OVER (PARTITION BY experiment_id ORDER BY started_at, run_id) AS previous_run_id
    FROM {_FINISHED_QA_RUNS}
    QUALIFY previous_run_id IS NOT NULL
), means AS (
    SELECT run_id, inputs, avg(score) AS mean
    FROM {JUDGED_CALLS} WHERE score IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT s.run_id, earlier.mean AS earlier, later.mean AS later
    FROM successions s
    JOIN means later ON later.run_id = s.run_id
    JOIN means earlier ON earlier.run_id = s.previous_run_id AND earlier.inputs = later.inputs
)
SELECT run_id, previous_run_id, count(later) AS paired,
    count(*) FILTER (later > earlier) AS better, count(*) FILTER (later < earlier) AS worse,
    avg(earlier) AS mean_before, avg(later) AS mean_after
FROM successions LEFT JOIN pairs USING (run_id)
GROUP BY ALL
"""

LOWEST_SCORING_QUESTIONS = f"""
SELECT experiment_id,
    row_number() OVER (
        PARTITION BY experiment_id ORDER BY avg(score), count(*) DESC, inputs
    )::INT AS rank,
    inputs, count(*) AS scored, count(DISTINCT run_id) AS runs, avg(score) AS mean_score,
    max(score) AS best_score
FROM experiment_runs JOIN {JUDGED_CALLS} USING (run_id)
WHERE score IS NOT NULL AND inputs IS NOT NULL
GROUP BY experiment_id, inputs
QUALIFY rank <= 5
"""
