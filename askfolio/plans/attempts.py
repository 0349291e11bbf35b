"""Resumable attempts at answering and scoring a test set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json, transform

from askfolio.operators.answering import named_sources, system_message, with_contexts
from askfolio.operators.inference import generate_text, iter_quota_slices
from askfolio.operators.rows import get_latest_rows, row_digest
from askfolio.operators.scoring import Evaluator
from askfolio.plans.assistants import Assistant
from askfolio.sources.replies import ReplyCache
from askfolio.sources.run_store import RunAttempt, RunStore

ITEM_KEY = "item_key"

_OUTCOME_COLUMNS = ("call_id", "context", "sources", "answer", "call_error")


def attempt_run(
    test_set: DataFrame,
    store: RunStore,
    run_id: str,
    assistant: Assistant,
    evaluator: Evaluator,
    replies: ReplyCache | None = None,
) -> RunAttempt:
    """Answer the rows that have no stored answer, and score those that have no stored scores.

    Each test row with ``inputs`` gets its own model call; only exact duplicate rows share one.
    Failed chat model or judge calls are retried by the next attempt.

    A run reuses its own replies after a restart, and those of runs sharing its ``replies`` cache.
    """
    replies = replies and replies.by(ITEM_KEY)
    judge_cache = replies or ReplyCache(
        store.spark, store.path(run_id, "ratings"), [ITEM_KEY]
    )
    attempt_no = store.begin_attempt(run_id)
    traces = store.traces(run_id)
    evaluation = store.evaluation(run_id)
    items = test_set.withColumn(ITEM_KEY, row_digest(test_set)).drop(*_OUTCOME_COLUMNS)

    unanswered = traces.missing(
        items.dropDuplicates([ITEM_KEY]), [ITEM_KEY], "answer IS NOT NULL"
    )
    top_k = assistant.settings.num_chunks
    prepared = with_contexts(unanswered, assistant.index, assistant.embedder, top_k)
    run_columns = {"run_id": lit(run_id), "attempt": lit(attempt_no)}
    for batch in iter_quota_slices(prepared, assistant.chat):
        traces.append(
            _run_traced_calls(batch, assistant, replies).withColumns(run_columns)
        )

    completed = None
    if evaluation.exists():
        completed = evaluation.read().filter("NOT failed")
        items = items.join(completed.select(ITEM_KEY), ITEM_KEY, "left_anti")
    outcomes = get_latest_rows(traces.read(), [ITEM_KEY], ["attempt"]).select(
        ITEM_KEY, *_OUTCOME_COLUMNS
    )
    scored = evaluator.keeping(judge_cache).score_answers(
        items.join(outcomes, ITEM_KEY, "left")
    )
    scored = scored.withColumn("failed", has_failed_call(scored, "call_error"))
    if completed is not None:
        scored = scored.unionByName(completed, allowMissingColumns=True)
    evaluation.overwrite(scored, {"judge": evaluator.judge.name})
    return RunAttempt(
        run_id,
        attempt_no,
        assistant.chat.name,
        evaluation.read().filter("failed").count(),
    )


def has_failed_call(scored: DataFrame, chat_error_column: str) -> Column:
    """Return whether a row's chat model call or judge call (if the judge makes calls) failed."""
    error_columns = [
        name for name in (chat_error_column, "judge_error") if name in scored.columns
    ]
    return coalesce(*error_columns).isNotNull()


def read_call_log(store: RunStore, run_id: str) -> DataFrame:
    """Return a run's chat calls and their judge ratings in the standard call log schema.

    The result works with any call log consumer. It also includes the test set's own columns,
    ``attempt``, ``system_message``, ``sources`` and ``answer_similarity``.
    """
    judge_reply = expr(
        "struct(answer_similarity AS score, judge_justification AS justification)"
    )
    ratings = (
        store.evaluation(run_id)
        .read()
        .filter("call_id IS NOT NULL AND answer_similarity IS NOT NULL")
        .select(
            "call_id", "answer_similarity", to_json(judge_reply).alias("judge_reply")
        )
        .dropDuplicates(["call_id"])
    )
    return store.traces(run_id).read().drop(ITEM_KEY).join(ratings, "call_id", "left")


def _run_traced_calls(
    df: DataFrame, assistant: Assistant, replies: ReplyCache | None
) -> DataFrame:
    settings = assistant.settings
    context = col("context")
    message = system_message(settings.system_prompt, context, col("inputs"))
    calls = generate_text(
        df.withColumn("system_message", message),
        assistant.chat,
        system=col("system_message"),
        human=col("inputs"),
        temperature=settings.temperature,
        max_tokens=settings.max_output_tokens,
        output="answer",
        error="call_error",
        traced=True,
        replies=replies,
    )
    return calls.withColumns(
        named_sources(context) | {"context": transform(context, _to_context_struct)}
    )


def _to_context_struct(chunk: Column) -> Column:
    metadata = struct(chunk["title"].alias("title"), chunk["path"].alias("path"))
    return struct(chunk["chunk_text"].alias("page_content"), metadata.alias("metadata"))
