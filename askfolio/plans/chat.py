"""Backend jobs for the chat apps: answering messages and recording votes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from askfolio.functions.citations import format_sources
from askfolio.operators.conversations import (
    IS_TURN,
    deduplicate_events,
    compute_history_lengths,
)
from askfolio.operators.feedback import extract_logged_votes, to_feedback_rows
from askfolio.plans.assistants import Assistant
from askfolio.session import default_settings
from askfolio.sources.tables import Table
from askfolio.workspace import materialize

# Schema of the feedback table.
FEEDBACK_SCHEMA = "id string, date date, user string, user_message string, bot_message string, liked boolean"

# Adjacent answers quote the same chunks, but the repeats fall outside Snappy's compression window.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def quoted_sources(context: Column) -> dict[str, Column]:
    return {"sources": format_sources(context["title"], context["chunk_text"])}


def answer_chat_messages(
    events: DataFrame, assistant: Assistant, output_table: Table
) -> None:
    """Answer every turn from its app's documents and store it with its formatted sources.

    Chat history is never sent to the model, so all turns are answered in parallel.
    """
    messages = deduplicate_events(events, IS_TURN, "collection", "user_message").drop(
        "kind"
    )
    with default_settings(events.sparkSession, _ZSTD_COMPRESSION_CONF):
        turns = materialize(
            messages.join(compute_history_lengths(events), "event_id"), "turns"
        )
        output_table.overwrite(assistant.answer_turns(turns, quoted_sources))


def create_feedback_table(spark: SparkSession, table: str) -> None:
    """Create the catalog table in the session's default format if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({FEEDBACK_SCHEMA})",
        {"name": table},
    )


def append_votes(
    votes: DataFrame, table: str, user: str | None = None, time: datetime | None = None
) -> None:
    """Append a DataFrame of votes to a catalog table; see :func:`feedback.to_feedback_rows`."""
    spark = votes.sparkSession
    create_feedback_table(spark, table)
    to_feedback_rows(votes, user, time).to(spark.table(table).schema).write.insertInto(
        table
    )


def append_feedback(events: DataFrame, table: str) -> None:
    """Extract the valid votes from chat events and append them to a catalog table."""
    append_votes(extract_logged_votes(events), table)
