"""DuckDB reference SQL for the queries in :mod:`askfolio.queries.evaluation`."""

from askfolio.queries.shared_sql import (
    CALLS,
    JUDGED_CALLS,
    join_strings,
    aggregate_run_metrics,
    with_text_scores,
    tokens,
)

_SCORES = "exact_match, flesch_kincaid_grade, ari_grade, token_count, toxicity, answer_similarity"
_CALLS_WITH_TEXT_SCORES = with_text_scores(CALLS, "answer")

EXACT_MATCH_RATES = f"""
SELECT run_id, count(ground_truth) AS targets, count(*) FILTER (answer = ground_truth) AS matches,
    matches / nullif(targets, 0) AS exact_match
FROM {CALLS}
GROUP BY run_id
"""

MEAN_JUDGE_SCORES = f"""
SELECT run_id, count(*) AS calls, count(score) AS scored, avg(score) AS mean_answer_similarity
FROM {JUDGED_CALLS}
GROUP BY run_id
"""

READING_GRADES = f"""
SELECT call_id, words, characters, sentences, syllables, flesch_kincaid_grade, ari_grade
FROM {_CALLS_WITH_TEXT_SCORES}
"""

TOXICITY_FLAGS = f"SELECT call_id, run_id, toxicity, toxicity > 0.5 AS toxic FROM {_CALLS_WITH_TEXT_SCORES}"

JUDGE_VERDICTS = f"""
SELECT call_id,
    CASE WHEN judge_reply IS NULL THEN 'missing' WHEN object IS NULL THEN 'not_json'
        WHEN score IS NULL THEN 'bad_score' ELSE 'ok' END AS status,
    score,
    CASE WHEN score IS NOT NULL AND json_type(raw_justification) = 'VARCHAR'
        THEN raw_justification ->> '$' END AS justification
FROM {JUDGED_CALLS}
"""

ANSWER_SCORES = f"""
SELECT call_id, run_id, {_SCORES}
FROM (
    SELECT *,
        CASE WHEN ground_truth IS NOT NULL
            THEN answer IS NOT DISTINCT FROM ground_truth END AS exact_match,
        len(list_intersect({tokens("answer")}, {tokens("ground_truth")})) AS shared,
        len(list_distinct({tokens("answer")} || {tokens("ground_truth")})) AS either,
        (CASE WHEN either = 0 THEN 5 ELSE 1 + 4 * shared // either END)::INT AS answer_similarity
    FROM {_CALLS_WITH_TEXT_SCORES}
)
"""

JUDGE_AGREEMENT = f"""
SELECT score AS logged_score, answer_similarity AS new_score, count(*) AS calls,
    count(*) / sum(count(*)) OVER (PARTITION BY score) AS share
FROM {JUDGED_CALLS} JOIN ({ANSWER_SCORES}) USING (call_id)
WHERE score IS NOT NULL AND answer_similarity IS NOT NULL
GROUP BY score, answer_similarity
"""

RUN_METRICS = f"SELECT * FROM {aggregate_run_metrics(f'({ANSWER_SCORES})', _SCORES)}"

_CONTEXT_TOKENS = tokens(join_strings("[p.page_content FOR p IN context]", " "))

ANSWER_RULE_CHECKS = f"""
SELECT call_id, sentences > 3 AS too_long,
    regexp_matches({join_strings(tokens("answer"), " ")}, '(^| )(don t|do not) know( |$)') AS unsure,
    len(list_intersect({tokens("answer")}, {_CONTEXT_TOKENS}))
        / nullif(len(list_distinct({tokens("answer")})), 0) AS grounded_share
FROM {_CALLS_WITH_TEXT_SCORES}
WHERE answer IS NOT NULL
"""
