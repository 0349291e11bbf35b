"""Queries over the raw event log of the chat apps."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.operators import conversations, feedback
from askfolio.plans import chat, learning, uploads
from askfolio.plans.assistants import Assistant, save_run
from askfolio.sources.datasets import read_dataset
from askfolio.sources.run_store import RunStore
from askfolio.sources.tables import create_scratch_table
from askfolio.workspace import new_scratch_path, new_scratch_table_name


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "chat_events")


def answer_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each turn from its app's documents using a saved run, and hash the sources."""
    store = RunStore(spark, new_scratch_path(spark, "runs"))
    run_id = save_run(read_dataset(spark, data_dir, "policy_documents"), store)
    answers = create_scratch_table(spark, "answers")
    chat.answer_chat_messages(
        _read_events(spark, data_dir), Assistant.load(store, run_id), answers
    )
    return answers.read().selectExpr(
        "event_id",
        "session_id",
        "answer",
        "sha2(sources, 256) AS sources_sha256",
        "history_length",
    )


def append_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid votes to the feedback table and return its contents."""
    table_name = new_scratch_table_name(spark, "feedback")
    chat.append_feedback(_read_events(spark, data_dir), table_name)
    return spark.table(table_name)


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat history as of each turn, resetting it after each clear event."""
    return conversations.build_chat_history(_read_events(spark, data_dir))


def reset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session at its clear events and return one row per conversation."""
    return conversations.describe_conversations(_read_events(spark, data_dir))


def latest_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest question as of each vote, and the one actually voted on if they differ."""
    return conversations.resolve_voted_questions(_read_events(spark, data_dir))


def feedback_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like rate per chat app and day, along with a seven-day rolling rate."""
    return feedback.aggregate_daily_feedback(_read_events(spark, data_dir))


def feedback_to_eval_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export liked answers as CSV test sets for future experiments and read them back."""
    folder = new_scratch_path(spark, "test-sets")
    return uploads.export_liked_answers(_read_events(spark, data_dir), folder)


def frequent_questions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions that account for at least 0.2% of messages across all chat apps."""
    return feedback.find_frequent_questions(_read_events(spark, data_dir))


def predict_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each answer's like probability with a model trained on the votes."""
    model_folder = new_scratch_path(spark, "model")
    return learning.train_vote_model(
        _read_events(spark, data_dir), model_folder
    ).predictions
