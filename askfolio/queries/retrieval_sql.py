"""DuckDB reference SQL for :mod:`askfolio.queries.retrieval`, using brute-force search."""

from askfolio.queries.shared_sql import display_title

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)

_DISTANCES = f"""(
    SELECT qid, passage_id,
        round(pow(list_distance(q.embedding::DOUBLE[], p.embedding::DOUBLE[]), 2), 9) AS distance
    FROM (FROM question_vectors WHERE {_IS_VALID_EMBEDDING}) q, (FROM index_passages WHERE {_IS_VALID_EMBEDDING}) p
)"""

SIMILAR_PAIRS = f"SELECT * FROM {_DISTANCES} WHERE distance <= 0.25"

NEAREST_PASSAGES = f"""
SELECT qid, row_number() OVER (PARTITION BY qid ORDER BY distance, passage_id)::INT AS rank,
    passage_id, distance
FROM {_DISTANCES}
QUALIFY rank <= 4
"""

QUESTION_CONTEXTS = rf"""
SELECT qid, question, coalesce(passage_ids, []) AS passage_ids, coalesce(titles, []) AS titles,
    coalesce(context, '') AS context
FROM question_vectors LEFT JOIN (
    SELECT qid, list(passage_id ORDER BY rank) AS passage_ids,
        list({display_title("title", "path")} ORDER BY rank) AS titles,
        string_agg(page_content, E'\n\n' ORDER BY rank) AS context
    FROM ({NEAREST_PASSAGES}) JOIN index_passages USING (passage_id)
    GROUP BY qid
) USING (qid)
"""
