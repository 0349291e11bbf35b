"""Queries that reshape and summarise free-text surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askfolio.models.configured import get_configured_chat
from askfolio.models.offline import ExcerptChat
from askfolio.operators import long_surveys, surveys
from askfolio.operators.scoring import TEXT_SCORES, Evaluator
from askfolio.plans import summaries
from askfolio.sources.datasets import read_dataset
from askfolio.sources.run_store import RunStore
from askfolio.sources.tables import create_scratch_table
from askfolio.workspace import materialize, new_scratch_path, new_scratch_table_name

SHORT_TEMPLATE = "Summarise these replies briefly.\n\n{prompt}"
IN_FIRST_LOAD = "received_at < TIMESTAMP_NTZ '2025-03-17 00:00:00'"


def unpivot_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide survey sheet into one row per response."""
    responses = surveys.unpivot_responses(read_dataset(spark, data_dir, "survey"))
    return responses.select("row_id", "respondent_no", "question", "response")


def survey_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt from each question and its labelled responses, and render it as a message."""
    prompts = surveys.with_prompts(read_dataset(spark, data_dir, "survey"))
    return surveys.with_messages(prompts, SHORT_TEMPLATE).select(
        "row_id", "prompt", "message"
    )


def summarize_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the survey sheet with a summary of the responses to each question."""
    table_name = new_scratch_table_name(spark, "survey_summary")
    summaries.summarize_survey(
        spark, read_dataset(spark, data_dir, "survey"), table_name, ExcerptChat()
    )
    return spark.table(table_name).drop("error")


def summarize_with_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the survey with a hosted chat model, which must be set in the session config."""
    table_name = new_scratch_table_name(spark, "survey_summary")
    chat = get_configured_chat(spark)
    summaries.summarize_survey(
        spark, read_dataset(spark, data_dir, "survey"), table_name, chat
    )
    summary_df = spark.table(table_name).select(
        "row_id", "question", "summary", "error"
    )
    return summary_df.withColumn("chat_model", lit(chat.name))


def evaluate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readability grades, token count and toxicity of each summary."""
    prompts = surveys.with_prompts(read_dataset(spark, data_dir, "survey"))
    summary_df = surveys.summarize_prompts(
        prompts.select("row_id", "prompt"), ExcerptChat()
    )
    materialized = materialize(summary_df.select("row_id", "summary"), "summaries")
    return (
        Evaluator()
        .score_texts(materialized, "summary")
        .select("row_id", "summary", *TEXT_SCORES)
    )


def run_survey_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the survey sheet as a tracked run and return the logged metrics."""
    sheet = read_dataset(spark, data_dir, "survey")
    table_name = new_scratch_table_name(spark, "survey_summary")
    store = RunStore(spark, new_scratch_path(spark, "runs"))
    run_id = summaries.run_survey_experiment(sheet, table_name, store, ExcerptChat())
    return store.metrics_of([run_id]).drop("run_id")


def summarize_survey_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every question in the uploaded survey files, whose column counts may vary."""
    uploads = read_dataset(spark, data_dir, "csv_uploads")
    table = create_scratch_table(spark, "summaries")
    summaries.summarize_uploads(
        uploads, table, create_scratch_table(spark, "rejects"), ExcerptChat()
    )
    return table.read().drop("error")


def merge_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submissions in two loads and return each respondent's latest response."""
    submissions = read_dataset(spark, data_dir, "survey_responses")
    table = summaries.get_response_table(spark, new_scratch_path(spark, "responses"))
    table.merge(submissions.filter(IN_FIRST_LOAD))
    table.merge(submissions.filter(f"NOT {IN_FIRST_LOAD}"))
    return table.read()


def survey_prompt_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one prompt per question of the long-format table, or null if over the input limit."""
    return long_surveys.build_question_prompts(
        read_dataset(spark, data_dir, "survey_responses")
    )


def pack_survey_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question's responses to batches that fit the model's input limit."""
    return long_surveys.pack_batches(read_dataset(spark, data_dir, "survey_responses"))


def summarize_large_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise any number of responses per question hierarchically, and count the model calls."""
    submissions = read_dataset(spark, data_dir, "survey_responses")
    levels_path = new_scratch_path(spark, "levels")
    return summaries.summarize_large_survey(submissions, levels_path, ExcerptChat())
