"""Queries over source PDF files and uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.operators import extraction
from askfolio.plans import ingestion, uploads
from askfolio.sources import csv_uploads
from askfolio.sources.datasets import read_dataset
from askfolio.sources.tables import create_scratch_table
from askfolio.workspace import new_scratch_path


def extract_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract per-page text from each readable file so that passages can be traced to pages."""
    return extraction.extract_pages(read_dataset(spark, data_dir, "pdf_files"))


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's page count and text, or its parse error."""
    parsed = extraction.extract_text(read_dataset(spark, data_dir, "pdf_files"))
    return parsed.select("path", "pages", "pdf_text", "parse_error")


def trace_chunks_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk of the ingested PDFs with its position and pages, for source lookup."""
    return extraction.chunk_pages(read_dataset(spark, data_dir, "pdf_files"))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files quarantined as unreadable, each with an actionable reason."""
    files = read_dataset(spark, data_dir, "pdf_files")
    triage = ingestion.triage_files(files, new_scratch_path(spark, "triage"))
    return triage.quarantined.select("path", "length", "reason")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files are indexed per top-level folder and where the rest are dropped."""
    return extraction.audit_files(read_dataset(spark, data_dir, "pdf_files"))


def scan_eval_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the questions and expected answers from all uploaded test sets."""
    files = read_dataset(spark, data_dir, "csv_uploads")
    return uploads.load_test_sets(files, create_scratch_table(spark, "rejects"))


def load_survey_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all uploaded surveys, regardless of column count, into one row per response."""
    files = read_dataset(spark, data_dir, "csv_uploads")
    responses = create_scratch_table(spark, "responses")
    uploads.load_survey_responses(
        files, responses, create_scratch_table(spark, "rejects")
    )
    return responses.read().select(
        "path", "record_no", "respondent_no", "question", "response"
    )


def validate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's validation status and warnings before any model is called."""
    files = read_dataset(spark, data_dir, "csv_uploads")
    return csv_uploads.upload_report(csv_uploads.parse_uploads(files))


def upload_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected file and record with its reason so that the uploader can fix it."""
    files = read_dataset(spark, data_dir, "csv_uploads")
    return csv_uploads.rejections(csv_uploads.parse_uploads(files))
