import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askfolio.models.offline import HashingEmbedder
from askfolio.operators.chunking import (
    iter_byte_spans,
    chunk_documents,
    split_text,
    to_documents,
)
from askfolio.settings import Chunking
from tests import plain


@pytest.mark.parametrize(
    ("text", "size", "overlap", "chunks"),
    [
        ("aa bb cc dd ee", 8, 3, ["aa bb cc", "cc dd", "dd ee"]),
        ("abcdefghij", 4, 1, ["abcd", "defg", "ghij"]),
        ("aaa\n\nbbb\n\nccc", 10, 0, ["aaa\n\nbbb", "ccc"]),
        ("hi\naa bb cc dd\nyo", 8, 3, ["hi", "aa bb", "bb cc", "cc dd", "yo"]),
        ("\xa0été ", 900, 300, ["été"]),
        (" \n ", 900, 300, []),
    ],
)
def test_split_text_returns_expected_chunks(text, size, overlap, chunks):
    assert split_text(text, Chunking(size, overlap)) == chunks


@settings(max_examples=3000, deadline=None, database=None)
@given(st.text("ab🙂 \n\xa0", max_size=80), st.integers(1, 14), st.integers(0, 14))
def test_split_text_matches_reference(text, size, overlap):
    overlap = min(size, overlap)
    assert split_text(text, Chunking(size, overlap)) == plain.split(text, size, overlap)


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.text("aé€🙂 \n\xa0\u3000\ufeff", max_size=80),
    st.integers(1, 14),
    st.integers(0, 14),
)
def test_byte_spans_match_reference_chunks(text, size, overlap):
    content = text.encode()
    overlap = min(size, overlap)
    spans = iter_byte_spans(memoryview(content), Chunking(size, overlap))
    chunks = [content[start : start + length].decode() for start, length in spans]
    assert chunks == plain.split(text, size, overlap)


@pytest.mark.parametrize(("size", "overlap"), [(4, 5), (0, 0), (4, -1)])
def test_invalid_settings_are_rejected(size, overlap):
    with pytest.raises(ValueError):
        Chunking(size, overlap)


def test_long_multibyte_texts_are_chunked_correctly(spark):
    texts = [
        None,
        "é€ 🙂a\u3000\n" * 20_000,
        "",
        " \xa0",
        "𠮟€" * 30_000,
        "\xa0one\n\ntwo ",
    ]
    df = spark.createDataFrame(enumerate(texts), "id int, pdf_text string")
    assert sorted(chunk_documents(df).collect()) == [
        (doc_id, chunk_no, chunk)
        for doc_id, text in enumerate(texts)
        for chunk_no, chunk in enumerate(plain.split(text or "", 900, 300))
    ]


def test_chunks_keep_metadata_and_drop_binary_content(spark):
    schema = "path string, body string, owner string, content binary"
    df = spark.createDataFrame([("a/b.pdf", "one two", "hr", b"%PDF")], schema)
    chunks = chunk_documents(to_documents(df), "body", Chunking(5, 0))
    assert chunks.columns == [
        "path",
        "owner",
        "title",
        "collection",
        "chunk_no",
        "chunk_text",
    ]
    metadata = "a/b.pdf", "hr", "b.pdf", "a"
    assert sorted(chunks.collect()) == [(*metadata, 0, "one"), (*metadata, 1, "two")]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBΣςİ½_-. \t\xa0𠮟🙂") | st.text(), min_size=1, max_size=5))
def test_hashing_embedder_matches_reference(texts):
    assert HashingEmbedder().embed(texts).tolist() == [
        plain.embed(text) for text in texts
    ]
