"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Each text is split at content-defined boundaries and represented by its *recipe*, the list of its
chunk IDs. Chunk contents are shuffled once, deduplicated within each task, to verify that there
are no ID collisions. Equal recipes then imply equal texts, so later stages shuffle only the
recipes, which are about 1% of the size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from askfolio.llm.corpus import (
    digest,
    mark_duplicates,
    filter_kept_documents,
    let,
    row_key,
    repartition_small_input,
    text_or_empty,
)
from askfolio.workspace import materialize

DEFAULT_ID_BYTES = 8

# Matches whitespace runs other than a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))"
# Matches text through the next period, up to a maximum of 512 characters.
_SENTENCE = r"(?s)[^.]{0,511}."
_MEAN_CHUNK_SENTENCES = 16
_MAX_CHUNK_SENTENCES = 64
_DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, id_bytes: int = DEFAULT_ID_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; null text is treated as empty. Exactly one row per group is kept, even if rows or IDs
    repeat: the one with the smallest ``doc_id``, nulls last. Repeated rows count toward
    ``group_size``. Texts of any length are compared in full, other columns are ignored, and an
    empty input gives an empty result.

    Args:
        id_bytes: The initial chunk ID width in bytes. It is doubled until there are no
            collisions, so it never affects the result.
    """
    flagged_df = _flag_exact_duplicates(docs, id_bytes)
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, id_bytes: int = DEFAULT_ID_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_documents(docs, _flag_exact_duplicates(docs, id_bytes))


def content_defined_chunks(text: Column) -> Column:
    """Split text losslessly into chunks, starting one at each anchor sentence selected by hash.

    An edit changes only nearby chunks, and a passage is chunked the same way wherever it appears.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def index_if_anchor(sentence: Column, index: Column) -> Column:
            is_anchor = pmod(xxhash64(sentence), lit(_MEAN_CHUNK_SENTENCES)) == 0
            return when((index == 0) | is_anchor, index)

        def concat_sentences(start: Column, end: Column) -> Column:
            indices = sequence(start, least(end, start + _MAX_CHUNK_SENTENCES) - 1)
            return concat_ws(
                "", transform(indices, lambda index: get(sentences, index))
            )

        def split_at_anchors(anchors: Column) -> Column:
            def chunk_span(anchor: Column, index: Column) -> Column:
                end = coalesce(get(anchors, index + 1), size(sentences))
                starts = sequence(anchor, end - 1, lit(_MAX_CHUNK_SENTENCES))
                return transform(starts, lambda start: concat_sentences(start, end))

            return flatten(transform(anchors, chunk_span))

        return let(
            array_compact(transform(sentences, index_if_anchor)), split_at_anchors
        )

    return let(regexp_extract_all(text, lit(_SENTENCE), 0), chunk_sentences)


def _flag_exact_duplicates(docs: DataFrame, id_bytes: int) -> DataFrame:
    normalized = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")
    texts_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", row_key().alias("row_key"), normalized.alias("text")
    )
    chunks = content_defined_chunks(col("text"))
    width = _collision_free_id_bytes(
        texts_df.select(explode(chunks).alias("chunk")), id_bytes
    )
    recipes_df = texts_df.select(
        monotonically_increasing_id().alias("row_no"),
        "row_key",
        "doc_id",
        transform(chunks, lambda chunk: digest(chunk, width)).alias("recipe"),
        sha2("text", 256).alias("text_sha256"),
    )
    return mark_duplicates(materialize(recipes_df, "recipes"), "recipe")


def _collision_free_id_bytes(chunks_df: DataFrame, width: int) -> int:
    """Return a digest width, in bytes, at which distinct chunks have no ID collisions."""
    if not 0 < width <= _DIGEST_BYTES:
        raise ValueError(f"id_bytes must be between 1 and {_DIGEST_BYTES}")
    digests_df = chunks_df.distinct().select(
        digest(col("chunk"), _DIGEST_BYTES).alias("digest")
    )
    digests_df = materialize(digests_df, "chunk-digests")
    while (
        not digests_df.groupBy(substring("digest", 1, width))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if width == _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256")
        width = min(2 * width, _DIGEST_BYTES)
    return width
