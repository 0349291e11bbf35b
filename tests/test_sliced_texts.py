"""Tests that slicing long texts for Python workers preserves chunks. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askfolio.operators import chunking
from askfolio.settings import Chunking
from askfolio.workers import byte_lengths
from tests import plain

MAX_BYTES = 300_000
TEXT_FRAGMENTS = ["a", "bcd", "é", "🙂", "🙂🙂🙂🙂🙂", " ", "\xa0", "\n", "\n\n"]


@pytest.fixture
def documents(spark):
    """Return a single 1 MB document whose chunks are all distinct."""
    text_expr = "array_join(transform(sequence(0, 30000), n -> md5(string(n + id))), ' ') AS pdf_text"
    return spark.range(0, 1, 1, 1).selectExpr(
        "'app/a.pdf' AS path", "'app' AS collection", text_expr
    )


@pytest.fixture
def small_values_only(monkeypatch):
    """Fail any job that passes a text larger than ``MAX_BYTES`` to an Arrow UDF."""
    arrow_udf = F.arrow_udf

    def guarded_arrow_udf(return_type):
        def decorator(func):
            def guarded(texts: pa.Array) -> pa.Array:
                if byte_lengths(texts).max() > MAX_BYTES:
                    raise RuntimeError("a worker was given a long text whole")
                return func(texts)

            return arrow_udf(return_type)(
                guarded if "texts" in func.__annotations__ else func
            )

        return decorator

    monkeypatch.setattr(F, "arrow_udf", guarded_arrow_udf)


@st.composite
def layouts(draw):
    fragments = draw(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=8))
    rng = draw(st.randoms(use_true_random=True))
    return "".join(rng.choices(fragments, k=draw(st.integers(0, 300))))


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(layouts(), max_size=3),
    st.integers(1, 14),
    st.integers(0, 14),
    st.integers(0, 9),
)
def test_slicing_preserves_chunks(texts, size, overlap, extra_bytes):
    config = Chunking(size, min(size, overlap))
    slice_overlap = chunking._Slicing.fitting(config).repeated
    slicing = chunking._Slicing(slice_overlap + extra_bytes, slice_overlap)
    chunker = chunking._StreamingChunker(config, slicing)
    for text in texts:
        remaining, actual = text.encode(), []
        while True:
            text_slice, remaining = (
                remaining[: slicing.length],
                remaining[slicing.step :],
            )
            spans = chunker.spans(memoryview(text_slice))
            actual += [
                (chunk_no, text_slice[start : start + length].decode())
                for chunk_no, start, length in spans
            ]
            if len(text_slice) < slicing.length:
                break
        assert actual == list(enumerate(plain.split(text, size, config.overlap)))


def test_rejects_out_of_order_slices():
    slicing = chunking._Slicing.fitting(Chunking())
    chunker = chunking._StreamingChunker(Chunking(), slicing)
    list(chunker.spans(memoryview(b"a" * slicing.length)))
    with pytest.raises(RuntimeError, match="in order"):
        list(chunker.spans(memoryview(b"b" * slicing.length)))


def test_chunks_texts_spanning_batches_or_ending_on_slice_boundary(
    spark, configure, small_values_only
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    slicing = chunking._Slicing.fitting(Chunking())
    lengths = [
        slicing.step,
        slicing.length - 1,
        slicing.length,
        slicing.length + slicing.step,
    ]
    texts = [
        "é€ 🙂a\n" * 60_000,
        None,
        "",
        " " * 600_000,
        *("x" * length for length in lengths),
    ]
    df = spark.createDataFrame(enumerate(texts * 2), "id int, pdf_text string")
    assert sorted(chunking.chunk_documents(df).collect()) == [
        (doc_id, chunk_no, chunk)
        for doc_id, text in enumerate(texts * 2)
        for chunk_no, chunk in enumerate(plain.split(text or "", 900, 300))
    ]


def test_profile_counts_sliced_document_once(spark, small_values_only):
    texts = ["leave " * 100_000, " " * 600_000, " " * 600_000 + "late", None, "short"]
    df = spark.createDataFrame(
        [("app", text) for text in texts], ["collection", "pdf_text"]
    )
    profile = chunking.profile_chunkings(df, [Chunking(500, 10), Chunking(900, 300)])
    assert sorted(row[:6] for row in profile.collect()) == [
        (
            *config,
            "app",
            5,
            2,
            sum(len(plain.split(text or "", *config)) for text in texts),
        )
        for config in [(500, 10), (900, 300)]
    ]


def test_max_chunk_size_yields_single_chunk(documents):
    chunks = chunking.chunk_documents(documents, chunking=Chunking(2**31 - 1, 0))
    assert [row.chunk_text for row in chunks.collect()] == [documents.first().pdf_text]


@pytest.mark.parametrize("overlap", [300, 800, 890, 900])
def test_chunk_bytes_per_slice_are_bounded_with_large_overlap(overlap):
    config = Chunking(900, overlap)
    slicing = chunking._Slicing.fitting(config)
    spans = chunking._StreamingChunker(config, slicing).spans(
        memoryview(b"x" * slicing.length)
    )
    assert sum(length for _, _, length in spans) < 16 << 20


def test_max_overlap_matches_reference_splitter(documents):
    texts = documents.selectExpr("left(pdf_text, 40000) AS pdf_text")
    chunks = chunking.chunk_documents(texts, chunking=Chunking(900, 900))
    assert sorted(chunks.collect()) == list(
        enumerate(plain.split(texts.first()[0], 900, 900))
    )


def test_iter_byte_spans_does_not_copy_text():
    content = memoryview(b"Leave is granted. " * 500_000)
    tracemalloc.start()
    try:
        assert sum(1 for _ in chunking.iter_byte_spans(content, Chunking())) > 10_000
        assert tracemalloc.get_traced_memory()[1] < len(content) / 8
    finally:
        tracemalloc.stop()
