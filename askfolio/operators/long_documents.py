"""Distributed chunking for documents that are too long to process in a single task.

The task that reads a long text only computes its chunk boundaries and emits the text as *sections*
of bounded size. Sections split at chunk boundaries and duplicate the overlap, so any text can be
split, even one with no separators. Each section stores its first chunk number, so sections need
no key and no second pass. They are then shuffled, and the downstream tasks extract, embed and
write the chunks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, posexplode, zeroifnull
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from askfolio.operators.chunking import chunk_documents, locate_chunks
from askfolio.partitioning import repartition_evenly
from askfolio.settings import Chunking

SECTION_CHARS_SETTING = "spark.askfolio.chunking.sectionChars"
DEFAULT_SECTION_CHARS = 1 << 16

_SECTION_TYPE = pa.struct(
    {
        "first_chunk_no": pa.int32(),
        "text": pa.string(),
        "starts": pa.list_(pa.int32()),
        "ends": pa.list_(pa.int32()),
    }
)


class Section(NamedTuple):
    """Consecutive chunks of a document, stored as a substring and the chunk offsets within it."""

    first_chunk_no: int
    text: str
    starts: list[int]
    ends: list[int]

    def chunks(self) -> list[str]:
        return [self.text[start:end] for start, end in zip(self.starts, self.ends)]


def split_into_sections(
    text: str, chunking: Chunking, section_chars: int
) -> Iterator[Section]:
    """Yield sections that contain each chunk of the text exactly once, in order.

    Unless a section has a single chunk, neither its text length nor its total chunk length exceeds
    ``section_chars``.
    """
    first_chunk_no = 0
    for spans in _batch_chunk_spans(locate_chunks(text, chunking), section_chars):
        base_offset = spans[0][0]
        starts, ends = (
            [offset - base_offset for offset in offsets] for offsets in zip(*spans)
        )
        yield Section(
            first_chunk_no, text[base_offset : base_offset + max(ends)], starts, ends
        )
        first_chunk_no += len(spans)


def get_configured_section_chars(spark: SparkSession) -> int | None:
    """Return the section length for index jobs from the session config, or None if unset."""
    value = spark.conf.get(SECTION_CHARS_SETTING, None)
    return int(value) if value else None


def chunk_long_documents(
    documents: DataFrame,
    text_column: str = "pdf_text",
    chunking: Chunking = Chunking(),
    section_chars: int = DEFAULT_SECTION_CHARS,
) -> DataFrame:
    """Return the same rows as :func:`chunk_documents`, distributing long texts across tasks.

    Only texts longer than ``section_chars`` code points are shuffled. They are selected in a
    separate scan, so ``documents`` should be a materialized table. Rows need no key and may be
    duplicated; a null or blank text produces no rows.
    """
    if section_chars < 1:
        raise ValueError(
            f"a section must hold at least one character, not {section_chars}"
        )
    is_long = zeroifnull(length(text_column)) > section_chars
    short_doc_chunks = chunk_documents(documents.where(~is_long), text_column, chunking)

    metadata_df = documents.drop(text_column)
    long_texts = documents.where(is_long).select(metadata_df["*"], text_column)
    # Use positional names so that input columns cannot collide with the columns added here.
    passthrough_columns = [f"column_{i}" for i in range(len(metadata_df.columns))]
    sections = _explode_sections(
        long_texts.toDF(*passthrough_columns, "text"), chunking, section_chars
    )
    return short_doc_chunks.union(
        _explode_chunks(repartition_evenly(sections), passthrough_columns)
    )


def _batch_chunk_spans(
    chunks: Iterator[tuple[int, str]], max_chars: int
) -> Iterator[list[tuple[int, int]]]:
    spans, total_chars = [], 0
    for start, chunk in chunks:
        if spans and max(total_chars, start - spans[0][0]) + len(chunk) > max_chars:
            yield spans
            spans, total_chars = [], 0
        spans.append((start, start + len(chunk)))
        total_chars += len(chunk)
    if spans:
        yield spans


def _explode_sections(
    texts: DataFrame, chunking: Chunking, section_chars: int
) -> DataFrame:
    """Explode ``text`` into one row per ``section``, streaming each out as it is produced."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                passthrough = {
                    name: batch[name].slice(row_index, 1)
                    for name in batch.schema.names[:-1]
                }
                for section in split_into_sections(
                    text.as_py(), chunking, section_chars
                ):
                    yield pa.record_batch(
                        passthrough | {"section": pa.array([section], _SECTION_TYPE)}
                    )

    section_field = StructField("section", from_arrow_type(_SECTION_TYPE))
    return texts.mapInArrow(
        split_batches, StructType([*texts.drop("text").schema, section_field])
    )


def _explode_chunks(sections: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    @arrow_udf("array<string>")
    def extract_chunks(column: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.string())
        chunks = [
            pa.array([Section(**fields.as_py()).chunks()], list_type)
            for fields in column
        ]
        return pa.chunked_array(chunks, list_type).combine_chunks()

    first_chunk_no = col("section.first_chunk_no")
    exploded_df = sections.select(
        *passthrough_columns,
        first_chunk_no.alias("first"),
        posexplode(extract_chunks("section")),
    )
    return exploded_df.selectExpr(
        *passthrough_columns, "first + pos AS chunk_no", "col AS chunk_text"
    )
