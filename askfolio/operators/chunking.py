"""Split documents into overlapping chunks at paragraph, line or word boundaries."""

import codecs
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType

from askfolio.functions.citations import display_title, top_level_folder
from askfolio.functions.text import token_count
from askfolio.partitioning import repartition_if_small
from askfolio.settings import Chunking
from askfolio.workers import iter_byte_views, prepare_workers, release_memory

# Separators in priority order. If none applies, the text is split between characters.
SEPARATORS = ("\n\n", "\n", " ")

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SLICE_STEP_BYTES = 1 << 18
_CHUNK_BYTES_PER_SLICE = 1 << 20
# Exceeds the maximum length of a Spark string.
_MAX_SLICE_BYTES = (1 << 31) - 2

_SPAN = pa.struct({"chunk_no": pa.int32(), "start": pa.int32(), "length": pa.int32()})
_PAGED_CHUNKS_TYPE = pa.list_(
    pa.struct(
        {
            "chunk_no": pa.int32(),
            "chunk_text": pa.string(),
            "start_offset": pa.int64(),
            "first_page": pa.int32(),
            "last_page": pa.int32(),
        }
    )
)


def split_text(text: str, chunking: Chunking) -> list[str]:
    """Split a text into whitespace-trimmed chunks. Overlaps consist of whole segments."""
    return [chunk for _, chunk in locate_chunks(text, chunking)]


def locate_chunks(text: str, chunking: Chunking) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` for each chunk of :func:`split_text`, with offsets in code points."""
    for start, end, _ in _iter_windows(text, 0, (len(text),), chunking):
        if stripped := text[start:end].lstrip(WHITE_SPACE):
            yield end - len(stripped), stripped.rstrip(WHITE_SPACE)


def iter_byte_spans(
    content: memoryview, chunking: Chunking
) -> Iterator[tuple[int, int]]:
    """Yield the byte offset and length of each :func:`split_text` chunk in UTF-8 text.

    The text is decoded one slice at a time, because a single emoji makes Python store the whole
    string at four bytes per character.
    """
    slicing = _Slicing.fitting(chunking)
    chunker = _StreamingChunker(chunking, slicing)
    for slice_start in range(
        0, max(len(content) - slicing.repeated, 0) + 1, slicing.step
    ):
        for _, start, length in chunker.spans(
            content[slice_start : slice_start + slicing.length]
        ):
            yield slice_start + start, length


class _Slicing(NamedTuple):
    """Layout of byte slices that start ``step`` bytes apart and overlap by ``repeated`` bytes.

    A slice is shorter than ``length`` if and only if it is the last slice of its text.
    """

    step: int
    repeated: int

    @classmethod
    def fitting(cls, *chunkings: Chunking) -> "_Slicing":
        """Size the slice overlap to hold two windows and a separator at four bytes per character.

        A large chunk overlap duplicates each character across many chunks, so it reduces the
        slice size.
        """
        size = max(chunking.size for chunking in chunkings)
        overlap_bytes = min(4 * (2 * size + len(SEPARATORS[0])), _MAX_SLICE_BYTES // 2)
        duplication_factor = max(
            c.size // max(c.size - c.overlap, 1) for c in chunkings
        )
        step = min(_SLICE_STEP_BYTES, _CHUNK_BYTES_PER_SLICE // duplication_factor)
        return cls(max(step, overlap_bytes), overlap_bytes)

    @property
    def length(self) -> int:
        return self.step + self.repeated

    def slices(self, text_column: str) -> Column:
        """Return an ordered array of each text's slices. A null text produces one null slice."""

        def slice_bytes(content: Column) -> Column:
            max_start = greatest(F.length(content) - self.repeated, lit(0))
            starts = sequence(lit(0), max_start, lit(self.step))
            return transform(
                starts, lambda start: content.substr(start + 1, lit(self.length))
            )

        # Bind the text to a lambda argument so it is cast to binary once, not once per slice.
        return transform(F.array(col(text_column).cast("binary")), slice_bytes)[0]


class _StreamingChunker:
    """Compute chunk spans incrementally from text slices, which must arrive in order.

    Windows near the end of a slice depend on the text that follows, so the chunker stops at the
    last fully determined window and resumes from it in the next slice.
    """

    def __init__(self, chunking: Chunking, slicing: _Slicing):
        self.chunking = chunking
        self.slicing = slicing
        self._begin_text()

    def _begin_text(self) -> None:
        self.chunk_no, self.offset, self.searched, self.repeated = 0, 0, [], b""

    def spans(self, content: memoryview) -> Iterator[tuple[int, int, int]]:
        """Yield the number, byte offset and byte length of each chunk finalized by this slice."""
        if bytes(content[: len(self.repeated)]) != self.repeated:
            raise RuntimeError("the slices of a text did not arrive in order")
        is_last = len(content) < self.slicing.length
        text, _ = codecs.utf_8_decode(content[self.offset :], "strict", is_last)
        max_start = (
            len(text)
            if is_last
            else len(text) - self.chunking.size - len(SEPARATORS[0])
        )
        windows = _iter_windows(text, 0, (len(text),), self.chunking, self.searched)
        char_offset, offset, segment_ends = 0, self.offset, ()
        if self.repeated:
            _, _, segment_ends = next(windows)
        for start, end, ends in windows:
            if start > max_start:
                break
            char_offset, offset, segment_ends = (
                start,
                offset + len(text[char_offset:start].encode()),
                ends,
            )
            if stripped := text[start:end].lstrip(WHITE_SPACE):
                leading_bytes = len(text[start : end - len(stripped)].encode())
                yield self.chunk_no, offset + leading_bytes, len(
                    stripped.rstrip(WHITE_SPACE).encode()
                )
                self.chunk_no += 1
        if is_last:
            self._begin_text()
        else:
            # The last character may be the first half of a separator.
            self.searched = [
                min(end, len(text) - 1) - char_offset for end in segment_ends[1:]
            ]
            self.offset = offset - self.slicing.step
            self.repeated = bytes(content[self.slicing.step :])


def _iter_windows(
    text: str,
    start: int,
    ends: tuple[int, ...],
    chunking: Chunking,
    resume_offsets: Sequence[int] = (),
) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Greedily pack whole segments of a text range into windows, yielding ``(start, end, ends)``.

    Only split points near window boundaries are searched, so runtime scales with the number of
    windows rather than segments, and memory is constant.

    Args:
        ends: End offsets of the text and of each enclosing oversized segment, outermost first.
        resume_offsets: For each further nested oversized segment containing ``start``, the offset
            at which to resume searching for its end.
    """
    size, overlap = chunking.size, chunking.overlap
    end = ends[-1]
    separators = SEPARATORS[len(ends) - 1 :]
    if resume_offsets:
        separator_pos = text.find(separators[0], resume_offsets[0], end)
        segment_end = end if separator_pos < 0 else separator_pos
        yield from _iter_windows(
            text, start, (*ends, segment_end), chunking, resume_offsets[1:]
        )
        start = segment_end
    if end - start <= size or not separators:
        while end - start > size:
            yield start, start + size, ends
            start += max(size - overlap, 1)
        yield start, end, ends
        return

    split_points = _SplitPoints(text, separators[0], end)
    cursor = start
    while cursor < end:
        segment_end = split_points.after(cursor)
        if segment_end - cursor >= size:
            yield from _iter_windows(text, cursor, (*ends, segment_end), chunking)
            start = cursor = segment_end
            continue
        if (min_start := max(cursor - overlap, segment_end - size)) > start:
            start = split_points.after(split_points.last_between(start, min_start - 1))
        cursor = split_points.last_between(start, start + size)
        yield start, cursor, ends


class _SplitPoints(NamedTuple):
    """Segment boundaries: the start of each separator, matched left to right, plus ``end``."""

    text: str
    separator: str
    end: int

    def after(self, split_point: int) -> int:
        """Return the next split point after a known one."""
        text, separator, end = self
        prefix_length = len(separator) if text.startswith(separator, split_point) else 0
        separator_pos = text.find(separator, split_point + prefix_length, end)
        return end if separator_pos < 0 else separator_pos

    def last_between(self, split_point: int, limit: int) -> int:
        """Return the last split point between a known one and ``limit``, inclusive."""
        text, separator, end = self
        if limit >= end:
            return end
        candidate = max(
            split_point,
            text.rfind(separator, split_point, min(limit + len(separator), end)),
        )
        # rfind may pair consecutive newlines differently than a left-to-right scan, so realign.
        run_start = split_point + len(text[split_point:candidate].rstrip(separator))
        return candidate - (candidate - run_start) % len(separator)


def split_paged_text(pages: Column | str, chunking: Chunking) -> Column:
    """Join pages with newlines and return their chunks with offsets and 1-based page ranges."""

    def iter_paged_chunks(page_texts: list[str]) -> Iterator[tuple]:
        page_starts = list(
            accumulate((len(text) + 1 for text in page_texts), initial=0)
        )
        for chunk_no, (offset, chunk) in enumerate(
            locate_chunks("\n".join(page_texts), chunking)
        ):
            bounds = (offset, offset + len(chunk) - 1)
            yield chunk_no, chunk, offset, *(
                bisect_right(page_starts, bound) for bound in bounds
            )

    @arrow_udf(from_arrow_type(_PAGED_CHUNKS_TYPE))
    def split_pages(documents: pa.Array) -> pa.Array:
        chunks = [
            list(iter_paged_chunks(page_texts or []))
            for page_texts in documents.to_pylist()
        ]
        return pa.array(chunks, _PAGED_CHUNKS_TYPE)

    return split_pages(pages)


def _spans(
    text_column: str, span_fn: Callable[[memoryview], Iterable[tuple[int, ...]]]
) -> Column:
    """Compute chunk spans in a UDF. Spark extracts the chunk text, so Python workers never hold it."""

    @arrow_udf(from_arrow_type(pa.list_(_SPAN)))
    def find_spans(texts: pa.Array) -> pa.Array:
        chunk_nos = array("i")
        starts = array("i")
        lengths = array("i")
        list_offsets = [0]
        for content in iter_byte_views(texts):
            for chunk_no, start, length in span_fn(content):
                chunk_nos.append(chunk_no)
                starts.append(start)
                lengths.append(length)
            list_offsets.append(len(starts))
        release_memory()
        fields = [np.asarray(values) for values in (chunk_nos, starts, lengths)]
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(fields, _SPAN.names)
        )

    # Mark as nondeterministic so the optimizer neither duplicates the UDF nor pushes filters below it.
    return find_spans.asNondeterministic()(text_column)


def _extract_span(content: Column, span: Column) -> Column:
    return content.substr(span["start"] + 1, span["length"]).cast("string")


def _spans_to_chunks(text_column: str, spans: Column) -> Column:
    def extract_chunks(content: Column, chunk_spans: Column) -> Column:
        return transform(
            chunk_spans,
            lambda span: struct(
                span["chunk_no"].alias("chunk_no"),
                _extract_span(content, span).alias("chunk_text"),
            ),
        )

    # Bind the text to a lambda argument so it is cast to binary once, not once per span.
    return zip_with(
        F.array(col(text_column).cast("binary")), F.array(spans), extract_chunks
    )[0]


def _chunk_array(text_column: str, chunking: Chunking) -> Column:
    """Return a document's chunk texts as an array. This sends the full text to a Python worker."""

    def enumerate_spans(content: memoryview) -> Iterator[tuple[int, ...]]:
        return (
            (chunk_no, *span)
            for chunk_no, span in enumerate(iter_byte_spans(content, chunking))
        )

    return _spans_to_chunks(text_column, _spans(text_column, enumerate_spans))[
        "chunk_text"
    ]


def to_documents(df: DataFrame) -> DataFrame:
    """Drop binary columns and keep the rest as chunk metadata.

    ``title`` defaults to the file name and ``collection`` to the top-level folder of the path.
    """
    path = col("path")
    defaults = {"title": lit(None).cast("string"), "collection": top_level_folder(path)}
    binary_columns = [
        column.name for column in df.schema if column.dataType == BinaryType()
    ]
    return (
        df.drop(*binary_columns)
        .withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        .withColumn("title", display_title(col("title"), path))
    )


def chunk_documents(
    documents: DataFrame, text_column: str = "pdf_text", chunking: Chunking = Chunking()
) -> DataFrame:
    """Explode documents into one row per chunk, with a 0-based ``chunk_no`` and ``chunk_text``.

    All columns except the text are preserved. Null or blank texts produce no rows. The task that
    reads a text streams it to Python in slices, so worker memory is independent of text length.
    Filters on the result are not pushed down to the scan, so filter the documents first.
    """
    prepare_workers(documents.sparkSession)
    slicing = _Slicing.fitting(chunking)
    spans = _spans(text_column, _StreamingChunker(chunking, slicing).spans)
    return (
        repartition_if_small(documents)
        .withColumn(text_column, explode(slicing.slices(text_column)))
        .select("*", inline(_spans_to_chunks(text_column, spans)))
        .drop(text_column)
    )


def get_distinct_chunks(
    documents: DataFrame, text_column: str = "pdf_text", chunking: Chunking = Chunking()
) -> DataFrame:
    """Return each distinct ``chunk_text`` with its occurrence (``uses``) and ``documents`` counts."""
    prepare_workers(documents.sparkSession)
    # Concatenate each document's distinct chunks with its full chunk list. Counting the two parts
    # separately shuffles the texts once, whereas a distinct count of paths would shuffle them twice.
    return (
        repartition_if_small(documents.select(text_column))
        .select(_chunk_array(text_column, chunking).alias("chunks"))
        .withColumn("different", array_distinct("chunks"))
        .withColumn("listed", F.size("different"))
        .selectExpr(
            "listed", "posexplode(concat(different, chunks)) AS (place, chunk_text)"
        )
        .groupBy("chunk_text")
        .agg(
            expr("count_if(place >= listed) AS uses"),
            expr("count_if(place < listed) AS documents"),
        )
    )


def profile_chunkings(
    documents: DataFrame,
    chunkings: Sequence[Chunking],
    group_column: str = "collection",
    text_column: str = "pdf_text",
) -> DataFrame:
    """Compute index size and embedding volume per chunking setting and group in a single scan."""
    prepare_workers(documents.sparkSession)
    slicing = _Slicing.fitting(*chunkings)
    spans_per_setting = [
        struct(
            lit(chunking.size).alias("chunk_size"),
            lit(chunking.overlap).alias("chunk_overlap"),
            _spans("_slice", _StreamingChunker(chunking, slicing).spans).alias(
                "_spans"
            ),
        )
        for chunking in dict.fromkeys(chunkings)
    ]
    # Extract chunks after exploding the settings, so a task holds one setting's chunks at a time.
    chunks = _spans_to_chunks("_slice", col("_spans"))
    n_documents = expr("count_if(_slice_no = 0 AND zeroifnull(_place) = 0)")
    return (
        repartition_if_small(documents.select(group_column, text_column))
        .select(
            group_column,
            posexplode(slicing.slices(text_column)).alias("_slice_no", "_slice"),
        )
        .select("*", inline(F.array(*spans_per_setting)))
        .select("*", posexplode_outer(chunks).alias("_place", "_chunk"))
        .select("*", "_chunk.*")
        .groupBy("chunk_size", "chunk_overlap", group_column)
        .agg(
            n_documents.alias("documents"),
            (n_documents - expr("count_if(chunk_no = 0)")).alias("empty_documents"),
            expr("count(chunk_no) AS chunks"),
            expr("coalesce(sum(length(chunk_text)), 0) AS chunk_chars"),
            zeroifnull(F.sum(token_count(col("chunk_text")))).alias("tokens"),
            expr("max(length(chunk_text)) AS longest_chunk"),
        )
    )
