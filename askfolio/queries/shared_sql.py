"""DuckDB SQL fragments shared by the reference queries."""

CALLS = "(SELECT DISTINCT ON (call_id) * FROM run_calls)"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def join_strings(items: str, separator: str) -> str:
    """Build SQL that joins the non-null items with a separator; a null or empty list gives ''."""
    return f"coalesce(list_aggregate({items}, 'string_agg', E'{separator}'), '')"


def excerpt(text: str, max_tokens: str = "30") -> str:
    """Build SQL that reproduces the offline chat model's reply: the leading tokens of the text."""
    leading_tokens = f"list_slice({tokens(text)}, 1, {max_tokens})"
    return f"CASE WHEN {text} IS NOT NULL THEN {join_strings(leading_tokens, ' ')} END"


def display_title(title: str, path: str) -> str:
    return f"coalesce(nullif({title}, ''), string_split({path}, '/')[-1], 'unknown')"


def with_text_scores(relation: str, text: str) -> str:
    """Build SQL that adds readability counts and grades, token count and toxicity to a relation."""
    return rf"""(
        SELECT *,
            0.39::DOUBLE * words / nullif(sentences, 0)
                + 11.8::DOUBLE * syllables / nullif(words, 0) - 15.59 AS flesch_kincaid_grade,
            4.71::DOUBLE * characters / nullif(words, 0)
                + 0.5::DOUBLE * words / nullif(sentences, 0) - 21.43 AS ari_grade,
            offensive / greatest(token_count, 1) AS toxicity
        FROM (
            SELECT *,
                len(found) AS words,
                length(regexp_replace({text}, '[^\p{{L}}\p{{N}}]', '', 'g')) AS characters,
                len([s FOR s IN regexp_split_to_array({text}, '[.!?]')
                     IF len({tokens("s")}) > 0]) AS sentences,
                list_sum([0] || [greatest(1, len(regexp_extract_all(lower(w), '[aeiouy]+')))
                                 FOR w IN found])::BIGINT AS syllables,
                len({tokens(text)}) AS token_count,
                len([t FOR t IN {tokens(text)}
                     IF t IN ('idiot', 'moron', 'rubbish', 'stupid', 'useless')]) AS offensive
            FROM (SELECT *, regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+') AS found FROM {relation})
        )
    )"""


def aggregate_run_metrics(relation: str, score_cols: str) -> str:
    """Build SQL that aggregates the listed score columns into metrics per ``run_id``."""
    return f"""(
        WITH statistics AS (
            SELECT run_id, score, avg(x) AS mean, var_pop(x) AS variance,
                quantile_cont(x, 0.9) AS p90, avg((x > 0.5)::INT) AS ratio
            FROM (SELECT run_id, COLUMNS('^({score_cols.replace(", ", "|")})$')::DOUBLE FROM {relation})
            UNPIVOT INCLUDE NULLS (x FOR score IN ({score_cols}))
            GROUP BY ALL
        )
        SELECT run_id, score || '/v1/' || statistic AS metric, value
        FROM statistics UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, variance, p90, ratio))
        WHERE CASE statistic
            WHEN 'mean' THEN true
            WHEN 'ratio' THEN score = 'toxicity'
            ELSE score != 'exact_match' END
        UNION ALL
        SELECT run_id, 'mean_answer_similarity', mean
        FROM statistics WHERE score = 'answer_similarity'
    )"""


# DuckDB's JSON parser accepts trailing commas and NaN, and uses the first value of a duplicate key.
JUDGED_CALLS = rf"""(
    WITH objects AS (
        SELECT *, CASE
            WHEN json_valid(judge_reply) AND regexp_matches(judge_reply, '^\s*\{{')
                AND NOT regexp_matches(
                    regexp_replace(judge_reply, '"([^"\\]|\\.)*"', '0', 'g'),
                    '(?i),\s*[}}\]]|nan|inf')
            THEN judge_reply END AS object
        FROM {CALLS}
    ), fields AS (
        SELECT call_id,
            arg_max(entry.value, entry.id) FILTER (entry.key = 'score') AS raw_score,
            arg_max(entry.value, entry.id) FILTER (entry.key = 'justification') AS raw_justification
        FROM objects, json_each(object) entry
        GROUP BY call_id
    )
    SELECT *, CASE WHEN raw_score::VARCHAR IN ('1', '2', '3', '4', '5')
        THEN raw_score::VARCHAR::INT END AS score
    FROM objects LEFT JOIN fields USING (call_id)
)"""
