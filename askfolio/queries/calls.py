"""Queries that transform the model call log or replay its prompts."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.models.offline import ExcerptChat
from askfolio.operators import call_log
from askfolio.operators.rows import deduplicate_by_key
from askfolio.plans import calls as jobs
from askfolio.sources.datasets import read_dataset
from askfolio.sources.tables import create_scratch_table
from askfolio.workspace import new_scratch_path


def project_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested answer record into its answer, source titles and context text."""
    return call_log.flatten_answers(read_dataset(spark, data_dir, "run_calls"))


def format_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each answer's source passages as numbered, titled Markdown blockquotes."""
    return call_log.format_call_sources(read_dataset(spark, data_dir, "run_calls"))


def render_chat_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each call's system and human messages from its run's prompt template."""
    calls = deduplicate_by_key(read_dataset(spark, data_dir, "run_calls"), "call_id")
    prompts = call_log.render_prompts(
        calls, read_dataset(spark, data_dir, "experiment_runs")
    )
    return prompts.select("call_id", "status", "system_message", "human_message")


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged prompts against a different chat model and return its replies."""
    calls = read_dataset(spark, data_dir, "run_calls")
    runs = read_dataset(spark, data_dir, "experiment_runs")
    replies = create_scratch_table(spark, "replies")
    jobs.replay_calls(calls, runs, ExcerptChat(), replies)
    return replies.read().select("call_id", "status", "reply")


def retry_failed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the calls that have no answer and return the updated calls table."""
    calls = read_dataset(spark, data_dir, "run_calls")
    calls_table = jobs.store_calls(calls, new_scratch_path(spark, "calls"))
    jobs.retry_failed_calls(
        calls_table, read_dataset(spark, data_dir, "experiment_runs"), ExcerptChat()
    )
    return calls_table.read().select(
        "call_id", "run_id", "answer", "call_error", "retried"
    )


def run_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's prompt and answer token counts and how often it hit its output limit."""
    calls = read_dataset(spark, data_dir, "run_calls")
    return call_log.summarize_token_usage(
        calls, read_dataset(spark, data_dir, "experiment_runs")
    )
