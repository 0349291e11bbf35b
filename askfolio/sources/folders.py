"""Readers that recursively load a folder of documents as one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from askfolio.functions.citations import file_name
from askfolio.sources import files

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
PDF_GLOB = "*.pdf"
# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"
# Hadoop looks for a checksum file next to each local file, and fails if the name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def is_hidden(path: Column) -> Column:
    """Check whether any segment of a relative path starts with ``_`` or ``.``."""
    return path.rlike(r"(^|/)[_.]")


def is_ingestible(path: Column, content: Column) -> Column:
    """Check whether a file is eligible for ingestion: a non-hidden, non-empty ``.pdf``."""
    return path.endswith(".pdf") & ~is_hidden(path) & (length(content) > 0)


def read_folder(spark: SparkSession, folder: str, glob: str = PDF_GLOB) -> DataFrame:
    """Recursively read the non-hidden, non-empty files whose names match ``glob``.

    Paths are relative to the folder. Modification times are in UTC, truncated to seconds.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    return _normalize_file_listing(
        reader.options(**_NO_CHECKSUM_OPTIONS).load(folder), folder
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    glob: str = PDF_GLOB,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream files as they arrive, with the same schema and filters as :func:`read_folder`."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=glob,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _normalize_file_listing(
        reader.options(**_NO_CHECKSUM_OPTIONS).load(folder), folder
    )


def read_lines(
    spark: SparkSession, folder: str, glob: str, size_threshold: int = 0
) -> DataFrame:
    """Read the :func:`read_folder` files over ``size_threshold`` bytes as one row per ``line``.

    Files are read in parallel by input split. Sort by ``split`` and then ``line_no`` to restore a
    file's line order. The bytes of each line are neither validated nor modified.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=glob, lineSep="\n"
    )
    lines = reader.options(**_NO_CHECKSUM_OPTIONS).text(folder)
    decoded_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    path = _relative_path(
        spark, regexp_replace(decoded_uri, "^file:/+", "file:/"), folder
    )
    return lines.filter(
        (col("_metadata.file_size") > size_threshold) & ~is_hidden(path)
    ).select(
        path.alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )


def _relative_path(spark: SparkSession, path: Column, folder: str) -> Column:
    prefix = files.qualify_path(spark, folder).rstrip("/") + "/"
    relative = substr(path, lit(len(prefix) + 1))
    # The relative path is empty if ``folder`` is a single file, so fall back to the file name.
    return when(relative != "", relative).otherwise(file_name(path))


def _normalize_file_listing(files_df: DataFrame, folder: str) -> DataFrame:
    utc_time = "timestampadd(SECOND, unix_seconds(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return files_df.select(
        _relative_path(files_df.sparkSession, col("path"), folder).alias("path"),
        expr(utc_time).alias("modification_time"),
        "length",
        "content",
    ).filter(~is_hidden(col("path")) & (col("length") > 0))
