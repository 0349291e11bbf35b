"""DuckDB reference SQL for the queries in :mod:`askfolio.queries.calls`."""

from askfolio.queries.shared_sql import (
    CALLS,
    display_title,
    excerpt,
    join_strings,
    tokens,
)

_TITLE = display_title("p.metadata.title", "p.metadata.path")
_CONTEXT_TEXT = join_strings("[p.page_content FOR p IN context]", r"\n\n")

FLAT_ANSWERS = f"""
SELECT call_id, inputs, answer, coalesce([{_TITLE} FOR p IN context], []) AS titles,
    {_CONTEXT_TEXT} AS context_text
FROM {CALLS}
"""

_SOURCE_BLOCKS = rf"""list_transform(context, lambda p, n:
    E'\n  ### Source ' || n || E':\n\n  **Document: ' || {_TITLE} || E'**\n\n  > ...'
    || replace(coalesce(p.page_content, ''), E'\n', E'\n > ')
    || E'...\n\n\n  \n\n  ' || repeat('=', 112) || E'\n    ')"""

QUOTED_SOURCES = (
    f"SELECT call_id, {join_strings(_SOURCE_BLOCKS, '')} AS sources FROM {CALLS}"
)

_RENDERED_TEMPLATE_PARTS = """[
    CASE piece WHEN '{{' THEN '{' WHEN '}}' THEN '}' WHEN '{question}' THEN inputs
        WHEN '{context}' THEN context_text ELSE piece END
    FOR piece IN pieces
]"""
_TEMPLATE_PARTS = (
    r"regexp_extract_all(system_prompt, '(?s)\{\{|\}\}|\{question\}|\{context\}|.')"
)

_PROMPTS = f"""(
    SELECT *,
        CASE WHEN status = 'ok' THEN {join_strings(_RENDERED_TEMPLATE_PARTS, "")} END AS system_message,
        CASE WHEN status = 'ok' THEN inputs END AS human_message
    FROM (
        SELECT calls.*, max_output_tokens, {_TEMPLATE_PARTS} AS pieces, {_CONTEXT_TEXT} AS context_text,
            CASE WHEN system_prompt IS NULL THEN 'no_template'
                WHEN list_has_any(pieces, ['{{', '}}']) THEN 'bad_template'
                WHEN inputs IS NULL THEN 'no_question'
                ELSE 'ok' END AS status
        FROM {CALLS} calls LEFT JOIN experiment_runs USING (run_id)
    )
)"""

CHAT_PROMPTS = f"SELECT call_id, status, system_message, human_message FROM {_PROMPTS}"

_REPLY = excerpt(
    r"regexp_replace(system_message, '(?s)^.*?\n\n', '')",
    "greatest(0, least(30, coalesce(max_output_tokens, 256)))",
)

REPLAYED_REPLIES = f"SELECT call_id, status, {_REPLY} AS reply FROM {_PROMPTS}"

CALLS_AFTER_RETRY = f"""
SELECT call_id, run_id, CASE WHEN retried THEN {_REPLY} ELSE answer END AS answer,
    CASE WHEN NOT retried THEN call_error END AS call_error, retried
FROM (SELECT *, answer IS NULL AND status = 'ok' AS retried FROM {_PROMPTS})
"""

TOKEN_USAGE = f"""
SELECT run_id, count(*) AS calls, coalesce(sum(sent), 0)::BIGINT AS prompt_tokens,
    max(sent) AS largest_prompt, coalesce(sum(received), 0)::BIGINT AS answer_tokens,
    CASE WHEN max_output_tokens IS NOT NULL
        THEN count(*) FILTER (received >= max_output_tokens) END AS at_limit
FROM (
    SELECT *, len({tokens("system_message")}) + len({tokens("human_message")}) AS sent,
        len({tokens("answer")}) AS received
    FROM {_PROMPTS}
)
GROUP BY run_id, max_output_tokens
"""
