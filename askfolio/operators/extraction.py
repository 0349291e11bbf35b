"""Text extraction from a DataFrame of PDF files."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    posexplode,
    when,
)

from askfolio.functions.citations import top_level_folder
from askfolio.functions.text import is_blank_text
from askfolio.operators.chunking import split_paged_text
from askfolio.partitioning import repartition_if_small
from askfolio.settings import Chunking
from askfolio.sources.folders import is_ingestible
from askfolio.sources.pdf import PdfParser, UnreadablePdfError, parse_text_export
from askfolio.workers import map_values, prepare_workers

_PARSE_RESULT_TYPE = pa.struct(
    {"pages": pa.list_(pa.string()), "reason": pa.string(), "error": pa.string()}
)


def _parse_file(parser: PdfParser, content: bytes | None) -> dict:
    if content is None:
        return {"reason": "empty", "error": "the file has no content"}
    try:
        return {"pages": list(parser(content))}
    except ImportError:
        # A missing parser is a setup error. Swallowing it would mark every file as unreadable.
        raise
    except Exception as error:
        reason = error.reason if isinstance(error, UnreadablePdfError) else "damaged"
        return {"reason": reason, "error": f"{type(error).__name__}: {error}"}


def _with_parse_result(files_df: DataFrame, parser: PdfParser) -> DataFrame:
    prepare_workers(files_df.sparkSession)

    @arrow_udf("struct<pages: array<string>, reason: string, error: string>")
    def parse_pdf(contents: pa.Array) -> pa.Array:
        return map_values(
            contents, lambda content: _parse_file(parser, content), _PARSE_RESULT_TYPE
        )

    # Mark the UDF nondeterministic so that filter pushdown does not parse every file twice.
    return repartition_if_small(files_df).withColumn(
        "_parsed", parse_pdf.asNondeterministic()("content")
    )


def extract_text(
    files_df: DataFrame, parser: PdfParser = parse_text_export
) -> DataFrame:
    """Add ``pages`` and ``pdf_text`` to a batch or streaming DataFrame with a ``content`` column.

    Unreadable files are retained with both columns null, an error code in ``reason`` and the
    parser's message in ``parse_error``.
    """
    columns = {
        "pages": array_size("_parsed.pages"),
        "pdf_text": array_join("_parsed.pages", "\n"),
        "reason": col("_parsed.reason"),
        "parse_error": col("_parsed.error"),
    }
    return _with_parse_result(files_df, parser).withColumns(columns).drop("_parsed")


def extract_pages(
    files_df: DataFrame, parser: PdfParser = parse_text_export
) -> DataFrame:
    """Return ``path``, ``page_no`` (1-based) and ``page_text`` for each page of a readable file."""
    return (
        _with_parse_result(files_df, parser)
        .select("path", posexplode("_parsed.pages").alias("position", "page_text"))
        .selectExpr("path", "position + 1 AS page_no", "page_text")
    )


def chunk_pages(
    files_df: DataFrame,
    parser: PdfParser = parse_text_export,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Split ingestible files into chunks, each with its offset and its first and last page."""
    ingestible_df = files_df.filter(is_ingestible(col("path"), col("content")))
    chunks = inline(split_paged_text("_parsed.pages", chunking))
    return _with_parse_result(ingestible_df, parser).select("path", chunks)


def audit_files(
    files_df: DataFrame, parser: PdfParser = parse_text_export
) -> DataFrame:
    """Count the skipped, unreadable, textless and usable files in each top-level folder."""
    should_ingest = is_ingestible(col("path"), col("content"))
    candidates_df = files_df.select(
        top_level_folder(col("path")).alias("folder"),
        "length",
        should_ingest.alias("counted"),
        when(should_ingest, col("content")).alias("content"),
    )
    status = (
        when(~col("counted"), "skipped")
        .when(isnull("pdf_text"), "unreadable")
        .when(is_blank_text(col("pdf_text")), "textless")
        .otherwise("usable")
    )
    return (
        extract_text(candidates_df, parser)
        .withColumn("fate", status)
        .groupBy("folder")
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            *(
                count_if(col("fate") == name).alias(name)
                for name in ("skipped", "unreadable", "textless", "usable")
            ),
            expr("sum(IF(fate = 'usable', pages, 0)) AS pages"),
        )
    )
