import re

from pyspark.sql.functions import col

from askfolio.llm import queries
from askfolio.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from askfolio.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.documents import documents, id_order, make_numbered_documents, make_prose
from tests.plain import group_rows, sha256


def reference_groups(rows):
    normalized = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    for text, members in group_rows(normalized, 1).items():
        ids = sorted((doc_id for doc_id, _ in members), key=id_order)
        yield from (
            (doc_id, ids[0], len(ids), not i, sha256(text))
            for i, doc_id in enumerate(ids)
        )


def collect_chunks(spark, *texts):
    chunked_df = make_numbered_documents(spark, texts).select(
        "doc_id", content_defined_chunks(col("text"))
    )
    return [chunks for _, chunks in sorted(chunked_df.collect())]


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(groups_df, EXACT_DUPLICATE_GROUPS, sample_dir)


def test_handles_edge_case_rows(docs, rows):
    expected = list(reference_groups(rows))
    assert_same_rows(collect_rows(find_exact_duplicates(docs)), expected)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [row[:1] for row in expected if row[3]],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = list(enumerate(f"Text {i % 900}" for i in range(1000)))
    result_df = find_exact_duplicates(documents(spark, rows), id_bytes=1)
    assert_same_rows(collect_rows(result_df), reference_groups(rows))


def test_texts_with_reordered_or_repeated_chunks_are_not_duplicates(spark):
    [chunks] = collect_chunks(spark, make_prose(0, 2000))
    first, second = chunks[1:3]
    texts = [first + second, second + first, first + second + second]
    assert collect_chunks(spark, *texts) == [
        [first, second],
        [second, first],
        [first, second, second],
    ]
    assert (
        find_exact_duplicates(make_numbered_documents(spark, texts))
        .filter("kept")
        .count()
        == 3
    )


def test_chunking_is_lossless_bounded_and_stable_under_insertion(spark):
    texts = [
        make_prose(0, 5000),
        "A new start. " + make_prose(0, 5000),
        "🙂" * 100_000,
        "No. " * 9000,
        "",
    ]
    chunked = collect_chunks(spark, *texts)
    assert ["".join(chunks) for chunks in chunked] == texts
    assert max(len(chunk) for chunks in chunked for chunk in chunks) <= 64 * 512
    assert len(chunked[0]) > 20 and len(set(chunked[0]) - set(chunked[1])) <= 2
