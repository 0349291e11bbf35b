import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from askfolio.llm import bpe, queries
from askfolio.llm.tokenizing import TOKEN_DTYPE, Codec, Vocabulary
from askfolio.llm.word_encoder import WordEncoder
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, make_prose, unpacked
from tests.plain import table

FRAGMENTS = [
    *[
        "a",
        "A",
        "ab",
        "the",
        "'s",
        "'",
        "!",
        ".",
        "7",
        " ",
        "  ",
        "\n",
        "\xa0",
        "é",
        "Σ",
        "İ",
        "規",
    ],
    *[
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "\u11a8",
        "🙂",
        "<|endoftext|>",
        "<|",
        "J\u030c",
    ],
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 151])),
    max_size=40,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


def vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    path = vocabulary_path(request.param)
    return Codec(Path(path).read_text()), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return WordEncoder(tokenizer)


def encode_as_tree(text, leaf_chars, codec):
    leaves = bpe.split_into_leaves(text, leaf_chars)
    ids = (
        np.frombuffer(packed, TOKEN_DTYPE)
        for packed in codec.encode([leaf.encode() for leaf in leaves])
    )
    return bpe.merge_leaves(list(map(bpe.EncodedText, leaves, ids)), codec).ids.tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        TEXTS | st.text() | st.text(st.characters(max_codepoint=0x52F)), max_size=4
    )
)
def test_word_encoder_matches_reference_tokenizer(word_encoder, ids_of, texts):
    actual = word_encoder.encode([text.encode() for text in texts])
    assert list(map(unpacked, actual)) == list(map(ids_of, texts))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, leaf_chars=st.sampled_from([7, 50, 130, 400]))
def test_merged_leaves_match_full_text_encoding(codec_and_library, text, leaf_chars):
    codec, reference = codec_and_library
    expected = reference.encode(text, add_special_tokens=False).ids
    assert encode_as_tree(text, leaf_chars, codec) == expected


def test_merges_within_long_word_use_small_windows(codec_and_library, monkeypatch):
    codec, reference = codec_and_library
    text = "".join(filter(str.isalpha, make_prose(0, 8000)))
    encode = codec.encode
    calls = []
    monkeypatch.setattr(
        codec, "encode", lambda texts: calls.append(texts) or encode(texts)
    )
    assert (
        encode_as_tree(text, 3000, codec)
        == reference.encode(text, add_special_tokens=False).ids
    )
    assert max(len(window) for *_, window in calls[1:]) <= 512


def test_word_cache_size_is_bounded(monkeypatch, word_encoder, ids_of):
    monkeypatch.setattr("askfolio.llm.word_encoder._MAX_KNOWN_WORDS", 40)
    for text in (make_prose(seed, 50) for seed in range(20)):
        assert unpacked(word_encoder.encode([text.encode()])[0]) == ids_of(text)
        assert len(word_encoder) <= 40


def test_codec_ignores_tokenizer_truncation_and_padding(ids_of):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    assert unpacked(Codec(tokenizer.to_str()).encode([b"1234"])[0]) == ids_of("1234")


@pytest.mark.parametrize("leaf_chars", [200, bpe.DEFAULT_LEAF_CHARS])
def test_handles_edge_case_rows(docs, rows, vocabulary, tokenizer, ids_of, leaf_chars):
    result_df = bpe.encode_documents(docs, vocabulary, leaf_chars, decode=True)
    expected_ids = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert_same_rows(
        [row | {"ids": unpacked(row["ids"])} for row in collect_rows(result_df)],
        [
            (doc_id, ids, tokenizer.decode(ids, False), len(ids))
            for doc_id, ids in expected_ids
        ],
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary(spark, vocabulary_path("byte_bpe_50k.json"))
    encoded_df = bpe.encode_documents(
        documents(spark, EDGE_CASE_ROWS), vocabulary, 5000
    )
    decoded_df = bpe.decode_documents(encoded_df, vocabulary).select(
        "doc_id", "decoded"
    )
    assert_same_rows(
        collect_rows(decoded_df),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_query_returns_digests_of_ids_and_decoded_text(
    spark, sample_dir, tokenizer, ids_of
):
    expected = []
    for row in table(sample_dir, "documents"):
        ids = ids_of(row["text"])
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)
