"""Distributed divide-and-conquer BPE encoding, and decoding.

A long text is split recursively at its midpoint, regardless of token boundaries, and the resulting
*leaves* are encoded in separate tasks. The encodings are then merged bottom-up. Splitting changes
the tokens near a boundary, so a window around each boundary is re-encoded, doubling in size until
its ends match the tokens on both sides. In the worst case it covers both halves, so the result
always equals that of encoding the text in a single pass.
"""

import itertools
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from askfolio.llm.batches import batch_portions, utf8_values
from askfolio.llm.corpus import row_key, repartition_small_input, text_or_empty
from askfolio.llm.tokenizing import ENCODING_BATCH_BYTES, TOKEN_DTYPE, Codec, Vocabulary

DEFAULT_LEAF_CHARS = 32_768

# Initial window size on each side of a boundary. It is longer than any special token.
_INITIAL_CONTEXT_CHARS = 64
_MIN_MATCHING_TOKENS = 4
_LEAF_SCHEMA = "doc_id long, key binary, place long, text string"
_ENCODED_SCHEMA = "doc_id long, ids binary"

Batches = Iterator[pa.RecordBatch]


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = DEFAULT_LEAF_CHARS,
    *,
    decode: bool = False,
) -> DataFrame:
    """Encode each document into a row of ``doc_id``, binary token ``ids`` and ``n_tokens``.

    Texts of up to ``leaf_chars`` characters are encoded map-side; only longer ones are split into
    leaves and shuffled. A null or empty text yields no tokens. Null and duplicate document ids are
    passed through, and duplicate input rows produce duplicate output rows. Other columns are
    ignored, and an empty input produces an empty result.

    Args:
        decode: Also add the ``decoded`` column. Unlike a separate call to
            :func:`decode_documents`, this needs no second Python worker per task.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")

    def encode_batches(batches: Batches) -> Batches:
        for batch in batch_portions(batches, "text", ENCODING_BATCH_BYTES):
            ids = vocabulary.codec().encode(utf8_values(batch["text"]))
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    def split_documents(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            leaves = split_into_leaves(row["text"][0].as_py(), leaf_chars)
            leaf_keys = row.select(["doc_id", "key"]).take([0] * len(leaves))
            indexed_keys = leaf_keys.append_column(
                "place", pa.array(range(len(leaves)))
            )
            yield indexed_keys.append_column("text", pa.array(leaves))

    def reassemble_documents(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            records = row["leaves"][0].as_py()
            leaves = [
                EncodedText(leaf["text"], np.frombuffer(leaf["ids"], TOKEN_DTYPE))
                for leaf in records
            ]
            ids = pa.array([merge_leaves(leaves, vocabulary.codec()).ids.tobytes()])
            yield from itertools.repeat(
                row.append_column("ids", ids), row["copies"][0].as_py()
            )

    def apply_encoder(
        df: DataFrame, encoder: Callable[[Batches], Batches]
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            encoded = (batch.select(["doc_id", "ids"]) for batch in encoder(batches))
            return _decode_batches(encoded, vocabulary) if decode else encoded

        return df.mapInArrow(
            process_partition,
            f"{_ENCODED_SCHEMA}, decoded string" if decode else _ENCODED_SCHEMA,
        )

    texts = repartition_small_input(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    grouped_leaves = (
        texts.filter(is_long)
        .withColumn("key", row_key())
        .mapInArrow(split_documents, _LEAF_SCHEMA)
        # The shuffle that counts duplicate rows also distributes the leaves across tasks.
        .groupBy("doc_id", "key", "place", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(encode_batches, f"{_LEAF_SCHEMA}, copies long, ids binary")
        .groupBy("doc_id", "key", "copies")
        .agg(sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves"))
    )
    encoded = apply_encoder(texts.filter(~is_long), encode_batches).union(
        apply_encoder(grouped_leaves, reassemble_documents)
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, into a new or replaced ``decoded`` column.

    Null ids decode to an empty string. The round trip may be lossy, since some tokenizers drop
    case and whitespace.
    """
    df = encoded.drop("decoded")
    schema = StructType([*df.schema, StructField("decoded", StringType())])
    return df.mapInArrow(lambda batches: _decode_batches(batches, vocabulary), schema)


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text to fit ``leaf_chars``, never splitting before a combining mark."""
    mid = _cluster_start(text, len(text) // 2)
    if len(text) <= leaf_chars or not mid:
        return [text]
    halves = (text[:mid], text[mid:])
    return [leaf for half in halves for leaf in split_into_leaves(half, leaf_chars)]


def merge_leaves(leaves: Sequence[EncodedText], codec: Codec) -> EncodedText:
    """Merge the encodings of consecutive texts into the encoding of their concatenation."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _merge_encodings(
        merge_leaves(leaves[:mid], codec), merge_leaves(leaves[mid:], codec), codec
    )


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in batch_portions(batches, "ids"):
        texts = vocabulary.codec().decode(
            [ids or b"" for ids in batch["ids"].to_pylist()]
        )
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def _merge_encodings(
    left: EncodedText, right: EncodedText, codec: Codec
) -> EncodedText:
    context_chars = _INITIAL_CONTEXT_CHARS
    while True:
        before = left.text[
            _cluster_start(left.text, max(len(left.text) - context_chars, 0)) :
        ]
        after = right.text[: _cluster_start(right.text, context_chars)]
        texts = [text.encode() for text in (before, after, before + after)]
        tail, head, window = (
            np.frombuffer(ids, TOKEN_DTYPE) for ids in codec.encode(texts)
        )

        left_splice = _find_splice_point(
            left.ids[::-1], tail[::-1], window[::-1], len(before) == len(left.text)
        )
        right_splice = _find_splice_point(
            right.ids, head, window, len(after) == len(right.text)
        )
        if left_splice and right_splice:
            (left_replaced, left_unused), (right_replaced, right_unused) = (
                left_splice,
                right_splice,
            )
            parts = (
                left.ids[: len(left.ids) - left_replaced],
                window[left_unused : len(window) - right_unused],
                right.ids[right_replaced:],
            )
            return EncodedText(left.text + right.text, np.concatenate(parts))
        context_chars *= 2


def _find_splice_point(
    side_ids: np.ndarray,
    context_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_side: bool,
) -> tuple[int, int] | None:
    """Find where to splice a window into the side after the boundary; None if they differ too much.

    ``context_ids`` encodes only the part of the window on this side. Its prefix matches
    ``side_ids`` where the window's outer edge has no effect, and its suffix matches ``window_ids``
    where the boundary has none. Where the two overlap, all three encodings agree. Returns the
    number of side tokens to replace and the number of trailing window tokens to discard.
    """
    if covers_side:
        return len(side_ids), 0
    prefix_len = _common_prefix_length(context_ids, side_ids)
    suffix_len = _common_prefix_length(context_ids[::-1], window_ids[::-1])
    if prefix_len + suffix_len - len(context_ids) < _MIN_MATCHING_TOKENS:
        return None
    return prefix_len, len(context_ids) - prefix_len


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _cluster_start(text: str, index: int) -> int:
    """Move ``index`` back to the start of its combining character sequence.

    Unicode normalisation may reorder a run of combining marks of any length, so a run must never
    be split.
    """
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index -= 1
    return index
