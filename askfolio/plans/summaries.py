"""Summarise survey sheets, uploaded files, and questions with too many responses for one prompt."""

import uuid
from dataclasses import asdict
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from askfolio.functions.templates import render_template
from askfolio.functions.text import token_count
from askfolio.models.base import CallsFailed, ChatModel
from askfolio.operators.inference import TRACE_COLUMNS, generate_text, iter_quota_slices
from askfolio.operators.long_surveys import (
    QUESTION_KEYS,
    RESPONSE_KEYS,
    current_responses,
    number_responses,
)
from askfolio.operators.rows import number_duplicates, row_digest
from askfolio.operators.scoring import TEXT_SCORES, Evaluator, summarize_scores
from askfolio.operators.surveys import (
    ITEM_SEPARATOR,
    summarize_prompts,
    format_survey_prompt,
    with_prompts,
)
from askfolio.plans.uploads import load_surveys
from askfolio.settings import SummarySettings
from askfolio.sources import files
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.replies import ReplyCache, get_reply_cache
from askfolio.sources.run_store import RunAttempt, RunStore, new_run_id
from askfolio.sources.tables import Log, Table


def summarize_survey(
    spark: SparkSession,
    survey: DataFrame | str,
    summary_table: str,
    chat: ChatModel,
    settings: SummarySettings = SummarySettings(),
    reply_cache: ReplyCache | None = None,
) -> None:
    """Overwrite a catalog table with a survey sheet and each row's ``summary`` or ``error``.

    ``survey`` is a DataFrame or a catalog table name. With a ``reply_cache``, a resumed or
    repeated job sends only the rows that have no cached reply.
    """
    sheet = spark.table(survey) if isinstance(survey, str) else survey
    summarized = summarize_prompts(
        with_prompts(sheet), chat, settings, replies=reply_cache
    )
    _save_summaries(summarized, summary_table)


def run_survey_experiment(
    sheet: DataFrame,
    summary_table: str,
    store: RunStore,
    chat: ChatModel,
    settings: SummarySettings = SummarySettings(),
    evaluator: Evaluator = Evaluator(),
    run_id: str | None = None,
) -> str:
    """Summarise a sheet as a tracked run and return the run id.

    Calls are persisted first so that the scored summaries match the saved ones. No metrics are
    logged for a run with failed calls. Pass its ``run_id`` to retry only the failed rows.
    """
    run_id = run_id or new_run_id()
    run_config = asdict(settings) | {"chat_model": chat.name}
    store.save_setup(run_id, run_config, "survey")
    attempt = store.begin_attempt(run_id)
    traces = store.traces(run_id)
    evaluation = store.evaluation(run_id)

    items = number_duplicates(
        sheet.withColumn("item_key", row_digest(sheet)), "item_key", "copy_no"
    )
    for batch in iter_quota_slices(
        traces.missing(items, ["item_key", "copy_no"], "error IS NULL"), chat
    ):
        summarized = summarize_prompts(with_prompts(batch), chat, settings, traced=True)
        traces.append(summarized.drop("prompt").withColumn("attempt", lit(attempt)))

    calls = traces.read().filter(isnull("error") | (col("attempt") == attempt))
    _save_summaries(
        calls.drop("item_key", "copy_no", "attempt", *TRACE_COLUMNS), summary_table
    )
    evaluation.overwrite(
        evaluator.score_texts(calls.select("question", "summary"), "summary")
    )
    store.log_settings(run_id, run_config)
    if not (failed_count := calls.filter("error IS NOT NULL").count()):
        metrics = summarize_scores(evaluation.read(), [], TEXT_SCORES)
        store.log_metrics(metrics.withColumn("run_id", lit(run_id)), [run_id])
    store.log_attempt(RunAttempt(run_id, attempt, chat.name, failed_count))
    return run_id


def summarize_uploads(
    uploads: DataFrame,
    summaries: Table,
    rejects: Table,
    chat: ChatModel,
    settings: SummarySettings = SummarySettings(),
) -> None:
    """Overwrite ``summaries`` with one row per record of the uploaded survey files."""
    prompt = format_survey_prompt(col("question"), col("responses"))
    prompts = load_surveys(uploads, rejects).withColumn("prompt", prompt)
    reply_cache = get_reply_cache(summaries.spark, f"{summaries.path}/calls", chat)
    summaries.overwrite(
        summarize_prompts(prompts, chat, settings, replies=reply_cache).selectExpr(
            "path",
            "record_no",
            "question",
            "size(responses) AS responses",
            "bigint(length(prompt)) AS prompt_chars",
            "summary",
            "error",
        )
    )


def get_response_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a table that keeps each respondent's latest submission, regardless of merge order."""
    return KeyedTable(spark, folder, RESPONSE_KEYS, current_responses)


def summarize_large_survey(
    submissions: DataFrame,
    folder: str,
    chat: ChatModel,
    group_size: int = 20,
    settings: SummarySettings = SummarySettings(),
) -> DataFrame:
    """Summarise each question's responses hierarchically, in groups, until one summary remains.

    Each level's replies and errors are stored under ``folder``. Skipping a failed group would
    drop its responses, so a level with failed calls raises :class:`CallsFailed`; a rerun
    sends only the groups that have no reply. Responses are numbered once; after that, a group's
    number becomes its position in the next level.
    """
    if group_size < 2:
        raise ValueError(f"a group must hold at least two items, not {group_size}")
    run_config = asdict(settings) | {"group_size": group_size, "chat_model": chat.name}
    spark = submissions.sparkSession
    settings_path = f"{folder}/settings.json"
    if not files.exists(spark, settings_path):
        files.write_json(spark, settings_path, run_config)
    elif files.read_json(spark, settings_path) != run_config:
        raise ValueError(f"{folder} was begun with other settings: see {settings_path}")
    items = number_responses(submissions).selectExpr(
        *QUESTION_KEYS,
        "responses",
        "position",
        "response AS text",
        "0L AS model_calls",
        "0L AS tokens_sent",
    )
    final_summaries = []
    for level in count(1):
        reply_log = Log(spark, f"{folder}/level-{level}")
        keys = [*QUESTION_KEYS, "position"]
        pending_groups = reply_log.missing(
            _groups(items, group_size), keys, "error IS NULL"
        )
        attempt = lit(uuid.uuid4().hex)
        for batch in iter_quota_slices(pending_groups, chat):
            reply_log.append(
                _summarize_groups(batch, chat, settings).withColumn("attempt", attempt)
            )
        attempt_error = when(col("attempt") == attempt, col("error"))
        max_responses, error = (
            reply_log.read().agg(F.max("responses"), F.min(attempt_error)).first()
        )
        if error:
            raise CallsFailed(
                f"calls at level {level} failed, one of them with {error}"
            )
        level_summaries = reply_log.read().filter("error IS NULL")
        is_final = col("responses") <= group_size**level
        final_summaries.append(
            level_summaries.filter(is_final).withColumn("rounds", lit(level))
        )
        if (max_responses or 0) <= group_size**level:
            break
        items = level_summaries.filter(~is_final)
    return reduce(DataFrame.unionByName, final_summaries).selectExpr(
        *QUESTION_KEYS,
        "responses",
        "rounds",
        "model_calls",
        "tokens_sent",
        "text AS summary",
    )


def _groups(items: DataFrame, group_size: int) -> DataFrame:
    """Concatenate each group's texts into ``material``, with cumulative call and token counts.

    The counts include the call that will summarise the group.
    """
    sorted_texts = sort_array(collect_list(struct("position", "text")))["text"]
    groups = items.groupBy(
        *QUESTION_KEYS, "responses", expr(f"position div {group_size} AS group_no")
    ).agg(
        array_join(sorted_texts, ITEM_SEPARATOR).alias("material"),
        (F.sum("model_calls") + 1).alias("model_calls"),
        F.sum("tokens_sent").alias("tokens_sent"),
    )
    total_tokens = col("tokens_sent") + token_count(col("material"))
    return groups.withColumnRenamed("group_no", "position").withColumn(
        "tokens_sent", total_tokens
    )


def _summarize_groups(
    groups: DataFrame, chat: ChatModel, settings: SummarySettings
) -> DataFrame:
    """Return the next level's items: each group's summary as ``text``, or its ``error``."""
    replies = generate_text(
        groups,
        chat,
        system=render_template(settings.prompt_template, {"prompt": col("material")}),
        human=concat(lit("The replies answer this question: "), "question"),
        temperature=settings.temperature,
        max_tokens=settings.max_output_tokens,
        output="text",
    )
    return replies.drop("material")


def _save_summaries(summarized: DataFrame, table_name: str) -> None:
    summarized.drop("prompt", "message").write.saveAsTable(table_name, mode="overwrite")
