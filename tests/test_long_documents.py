"""Tests that chunking a long text across tasks matches chunking it in a single pass."""

import random
import tracemalloc
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from askfolio.models.offline import HashingEmbedder
from askfolio.operators.chunking import chunk_documents
from askfolio.operators.long_documents import (
    SECTION_CHARS_SETTING,
    chunk_long_documents,
    split_into_sections,
)
from askfolio.plans.indexing import build_chunk_embeddings
from askfolio.settings import Chunking
from tests import plain

SEPARATORS = {
    "paragraphs": [" "] * 30 + ["\n", "\n\n", "\n\n\n", "\n" * 5],
    "lines": [" "] * 10 + ["\r\n"],
    "words": [" "],
    "nothing": [""],
}


def generate_text(n_words, separator_style):
    rng = random.Random(n_words)
    words = ["leave", "été", "правило", "規則", "🙂", "a"]
    return "".join(
        rng.choice(words) + rng.choice(SEPARATORS[separator_style])
        for _ in range(n_words)
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    text=st.text("ab🙂 \n\xa0", max_size=120),
    size=st.integers(1, 14),
    overlap=st.integers(0, 14),
    limit=st.integers(1, 40),
)
def test_sections_are_bounded_and_contain_each_chunk_once(text, size, overlap, limit):
    overlap = min(size, overlap)
    sections = list(split_into_sections(text, Chunking(size, overlap), limit))
    numbered_chunks = [
        pair
        for section in sections
        for pair in enumerate(section.chunks(), section.first_chunk_no)
    ]
    assert numbered_chunks == list(enumerate(plain.split(text, size, overlap)))
    for section in sections:
        assert max(len(section.text), sum(map(len, section.chunks()))) <= max(
            limit, size
        )


@pytest.mark.parametrize("breaks", SEPARATORS)
def test_split_memory_usage_is_bounded_by_section_size(breaks):
    text = generate_text(5000, breaks) * 200
    tracemalloc.start()
    n_sections = sum(1 for _ in split_into_sections(text, Chunking(), 20_000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_sections > 150
    assert peak < 500_000


def test_edge_case_chunks_and_numbering_match_reference_implementation(spark):
    rows = [(style, generate_text(4000, style)) for style in SEPARATORS]
    rows += [
        rows[0],
        (None, rows[1][1]),
        ("null", None),
        ("empty", ""),
        ("blank", " \n" * 4000),
    ]
    rows += [
        ("short", "one line"),
        ("fits", "x" * 2000),
        ("gap", "a" + "\n" * 9001 + "b"),
    ]
    documents = spark.createDataFrame(rows, "path string, pdf_text string")
    expected = [
        (path, chunk_no, chunk)
        for path, text in rows
        for chunk_no, chunk in enumerate(plain.split(text or "", 900, 300))
    ]
    chunks = chunk_long_documents(documents, section_chars=2000)
    assert Counter(map(tuple, chunks.collect())) == Counter(expected)


def test_single_document_is_distributed_evenly_across_partitions(spark):
    documents = spark.createDataFrame(
        [(generate_text(100_000, "words"),)], "pdf_text string"
    )
    chunks = chunk_long_documents(documents, section_chars=5000)
    partition_sizes = Counter(
        partition_id for partition_id, in chunks.select(spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 1.2 * min(partition_sizes.values())


def test_passthrough_columns_of_any_name_and_type_are_preserved(spark):
    documents = spark.range(1).selectExpr(
        "id AS text",
        "repeat('ab cd ', 20) AS body",
        "map('k', array(id)) AS section",
        "TIMESTAMP '2025-03-09 03:30:00' AS `first.seen`",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' AS column_0",
        "string(NULL) AS pos",
    )
    expected_df = chunk_documents(documents, "body", Chunking(10, 3))
    actual_df = chunk_long_documents(
        documents, "body", Chunking(10, 3), section_chars=30
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.orderBy("chunk_no").collect()
        == expected_df.orderBy("chunk_no").collect()
    )


def test_indexing_uses_section_size_from_session_config(spark, configure):
    text = generate_text(6000, "paragraphs")
    documents = spark.createDataFrame(
        [("hr/all.pdf", text)], "path string, pdf_text string"
    )
    configure({SECTION_CHARS_SETTING: "3000"})
    chunks = build_chunk_embeddings(documents, HashingEmbedder())
    rows = chunks.withColumn("task", spark_partition_id()).collect()
    rows.sort(key=lambda row: row.chunk_no)
    assert [row.embedding for row in rows] == list(
        map(plain.embed, plain.split(text, 900, 300))
    )
    assert {(row.title, row.collection) for row in rows} == {("all.pdf", "hr")}
    assert len({row.task for row in rows}) == 8


def test_zero_section_size_is_rejected(spark):
    with pytest.raises(ValueError):
        chunk_long_documents(
            spark.range(1).selectExpr("'a' AS pdf_text"), section_chars=0
        )
