"""Ingesting PDF files from a landing folder into tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit

from askfolio.operators.extraction import extract_text
from askfolio.session import default_settings
from askfolio.sources.files import make_folder
from askfolio.sources.folders import PDF_GLOB, stream_folder
from askfolio.sources.pdf import PdfParser, parse_text_export
from askfolio.streaming.batches import Schedule

log = logging.getLogger(__name__)


class TriageResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def ingest_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    raw_table: str,
    *,
    glob: str = PDF_GLOB,
    run_no: int | None = None,
    table_format: str = "parquet",
) -> None:
    """Append files not yet recorded in the checkpoint to a catalog table, then stop.

    Each path is ingested once; later in-place edits are not detected. If ``run_no`` is given, it
    is stored with the new rows as ``ingest_run``.
    """
    # By default, Spark launches one listing task per file and reads 32 files per task.
    listing_tasks = 4 * spark.sparkContext.defaultParallelism
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "512k",
        # Avoid fetching every file's block locations on each listing.
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    with default_settings(spark, small_files_conf):
        new_files = stream_folder(spark, folder, glob)
        if run_no is not None:
            new_files = new_files.withColumn("ingest_run", lit(run_no))
        writer = Schedule(checkpoint).writer(new_files)
        writer.toTable(raw_table, format=table_format).awaitTermination()
    spark.catalog.refreshTable(raw_table)


def ingest_documents(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    raw_table: str,
    document_table: str,
    *,
    parser: PdfParser = parse_text_export,
    table_format: str = "parquet",
) -> DataFrame:
    """Ingest new PDFs and overwrite the document table with the raw rows and their ``pdf_text``.

    Returns the ``path`` and ``parse_error`` of the unreadable files, which remain in the table.
    """
    ingest_files(spark, folder, checkpoint, raw_table, table_format=table_format)
    observation = Observation()
    documents = extract_text(spark.table(raw_table), parser).drop("pages", "reason")
    observed = documents.observe(observation, count("parse_error").alias("unreadable"))
    observed.write.saveAsTable(document_table, format=table_format, mode="overwrite")
    if unreadable_count := observation.get.get("unreadable"):
        log.warning(
            "%d files are unreadable; see parse_error in %s",
            unreadable_count,
            document_table,
        )
    return spark.table(document_table).select("path", "parse_error").dropna()


def triage_files(
    files: DataFrame, folder: str, parser: PdfParser = parse_text_export
) -> TriageResult:
    """Write each file, with its raw bytes, to the accepted or quarantine table in a new folder.

    The two tables are partitions of a single write, so each file is parsed once and lands in
    exactly one of them.
    """
    spark = files.sparkSession
    parsed = extract_text(files, parser)
    outcome = expr("IF(reason IS NULL, 'accepted', 'quarantined')")
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)

    def read_partition(name: str) -> DataFrame:
        make_folder(spark, f"{folder}/outcome={name}")
        return spark.read.schema(parsed.schema).parquet(f"{folder}/outcome={name}")

    return TriageResult(read_partition("accepted"), read_partition("quarantined"))
