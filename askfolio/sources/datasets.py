"""The standard input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.sources.folders import UNLIMITED_FILE_AGE

CONTEXT_TYPE = (
    "array<struct<page_content: string, metadata: struct<title: string, path: string>>>"
)

# The wide ``survey`` sheet is not listed: its respondent columns are inferred from its files.
SCHEMAS = {
    "pdf_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "policy_documents": """
        path string, modification_time timestamp_ntz, length bigint, collection string,
        title string, pdf_text string""",
    "policy_changes": """
        change_id bigint, path string, kind string, modification_time timestamp_ntz,
        received_at timestamp_ntz, length bigint, collection string, title string,
        pdf_text string""",
    "csv_uploads": "path string, kind string, modification_time timestamp_ntz, content binary",
    "eval_questions": "question_id bigint, inputs string, ground_truth string",
    "eval_sources": "label_id bigint, question_id bigint, path string",
    "index_passages": """
        passage_id bigint, path string, chunk_no int, title string, page_content string,
        embedding array<float>""",
    "question_vectors": "qid bigint, question string, embedding array<float>",
    "experiment_runs": """
        run_id string, experiment_id bigint, task string, started_at timestamp_ntz, status string,
        chunk_size int, chunk_overlap int, num_chunks int, embedding_model string,
        chat_model string, temperature double, max_output_tokens int, system_prompt string,
        prompt_template string""",
    "run_calls": f"""
        call_id bigint, run_id string, called_at timestamp_ntz, inputs string, ground_truth string,
        context {CONTEXT_TYPE}, answer string, call_error string, latency_ms int,
        judge_reply string""",
    "chat_events": """
        event_id bigint, session_id bigint, user_name string, collection string,
        event_time timestamp_ntz, received_at timestamp_ntz, kind string, user_message string,
        bot_message string, liked string, voted_event_id bigint""",
    "survey_responses": """
        response_id bigint, survey_id bigint, question string, respondent_no bigint,
        response string, submitted_at timestamp_ntz, received_at timestamp_ntz""",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files of a standard table as they arrive under ``input_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(input_dir)
    )
