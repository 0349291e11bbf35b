"""DuckDB reference SQL for :mod:`askfolio.queries.indexing`."""

from askfolio.queries.shared_sql import tokens

MESSAGE_EMBEDDINGS = f"""
WITH hashed AS (
    SELECT DISTINCT ON (event_id) event_id,
        [('0x' || md5(t)[:8])::BIGINT % 64 FOR t IN {tokens("user_message")}] AS buckets
    FROM chat_events WHERE kind = 'message'
), counted AS (
    SELECT *, [len([b FOR b IN buckets IF b = slot]) FOR slot IN range(64)] AS counts FROM hashed
), measured AS (
    SELECT *, greatest(1, sqrt(list_sum([n * n FOR n IN counts]))) AS norm FROM counted
)
SELECT event_id, CASE WHEN buckets IS NOT NULL
    THEN [(floor(n / norm * 4096) / 4096)::FLOAT FOR n IN counts] END AS embedding
FROM measured
"""

MERGED_DOCUMENTS = """
SELECT path, modification_time, length, collection, title, pdf_text, change_id
FROM (
    SELECT *, 'put' AS kind FROM policy_documents
    UNION ALL BY NAME
    SELECT * FROM policy_changes WHERE kind IN ('put', 'delete')
)
QUALIFY kind = 'put' AND 1 = row_number() OVER (
    PARTITION BY path ORDER BY modification_time DESC, change_id DESC NULLS LAST
)
"""
