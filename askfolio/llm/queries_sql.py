"""Naive DuckDB SQL reference implementations of selected corpus queries."""

from askfolio.llm.quality_rules import STOP_WORDS

_STOP_WORDS = ", ".join(f"'{word}'" for word in sorted(STOP_WORDS))

QUALITY_RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
        range(3) steps(step)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 50, 'length', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(10 * len(regexp_extract_all(text, '!')) > 3 * n_words, 'exclamations', NULL),
            if(100 * len([w FOR w IN words IF lower(w) IN ({_STOP_WORDS})]) < 3 * n_words,
                'stop_words', NULL),
            if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦▪]\s')]) > 9 * len(lines),
                'bullet_lines', NULL),
            if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')])
                > 3 * len(lines), 'ellipsis_lines', NULL)
        ) AS failed_rules
    FROM parts LEFT JOIN repeats USING (row_no)
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM counts
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept,
    count(*) OVER (PARTITION BY component_id) AS group_size
FROM sizes JOIN components USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
