"""Jobs over the model call log: replaying, retrying, evaluating and logging metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from askfolio.models.base import ChatModel
from askfolio.operators.call_log import render_prompts, send_prompts
from askfolio.operators.rows import deduplicate_by_key
from askfolio.operators.scoring import Evaluator, summarize_scores
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.replies import get_reply_cache
from askfolio.sources.run_store import RunStore
from askfolio.sources.tables import Table
from askfolio.workspace import materialize


def replay_calls(
    calls: DataFrame, runs: DataFrame, chat: ChatModel, output_table: Table
) -> None:
    """Send every logged prompt to a model with its run's settings, and store the replies.

    Replies from paid models are cached incrementally under the table's path, so a restart sends
    only the remaining prompts.
    """
    reply_cache = get_reply_cache(
        output_table.spark, f"{output_table.path}/calls", chat
    )
    results = send_prompts(
        render_prompts(deduplicate_by_key(calls, "call_id"), runs), chat, reply_cache
    )
    columns = ["call_id", "run_id", "status", "reply", "error"]
    output_table.overwrite(results.select(*columns), {"chat_model": chat.name})


def store_calls(calls: DataFrame, folder: str) -> KeyedTable:
    """Store a call log deduplicated by ``call_id``, with ``retried`` set to false."""
    table = KeyedTable(calls.sparkSession, folder, ["call_id"])
    table.overwrite(calls.dropDuplicates(["call_id"]).withColumn("retried", lit(False)))
    return table


def retry_failed_calls(
    call_table: KeyedTable, runs: DataFrame, chat: ChatModel
) -> None:
    """Retry the calls that have a prompt but no answer, and upsert the results."""
    failed = call_table.read().filter("answer IS NULL")
    reply_cache = get_reply_cache(call_table.spark, f"{call_table.path}/retries", chat)
    results = send_prompts(
        render_prompts(failed, runs).filter("status = 'ok'"), chat, reply_cache
    )
    updates = {"answer": col("reply"), "call_error": col("error"), "retried": lit(True)}
    call_table.merge(results.withColumns(updates).select(*failed.columns))


def score_calls(calls: DataFrame, evaluator: Evaluator = Evaluator()) -> DataFrame:
    """Deduplicate calls by ``call_id`` and return their text columns with all scores."""
    texts = calls.select("call_id", "run_id", "inputs", "ground_truth", "answer")
    return evaluator.score_answers(deduplicate_by_key(texts, "call_id"))


def log_call_metrics(
    calls: DataFrame, store: RunStore, evaluator: Evaluator = Evaluator()
) -> None:
    """Score the calls of runs that have no metrics yet, and log each run's metrics."""
    if store.metrics.exists():
        logged_runs = materialize(
            store.metrics.read().select("run_id").distinct(), "logged"
        )
        calls = calls.join(logged_runs, "run_id", "left_anti")
    score_columns = evaluator.answer_scores
    evaluator = evaluator.keeping(store.replies.by("call_id"))
    scores = materialize(
        score_calls(calls, evaluator).select("run_id", *score_columns), "scores"
    )
    store.log_metrics(summarize_scores(scores, ["run_id"], score_columns))
