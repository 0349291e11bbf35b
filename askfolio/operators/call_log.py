"""Transformations of the raw model call log, where rows with the same ``call_id`` are duplicates.

Results that are smaller than their source text are computed before deduplication, to avoid
shuffling the text columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    transform,
    when,
)

from askfolio.functions import citations
from askfolio.functions.readability import sentence_count
from askfolio.functions.templates import (
    render_template_tokens,
    is_valid_template,
    tokenize_template,
)
from askfolio.functions.text import (
    contains_dont_know,
    coverage_ratio,
    token_count,
    tokens,
)
from askfolio.models.base import ChatModel
from askfolio.operators.inference import generate_text
from askfolio.operators.judging import Judge, parse_replies
from askfolio.operators.rows import deduplicate_by_key
from askfolio.operators.scoring import Evaluator, estimate_quantiles, exact_match
from askfolio.partitioning import repartition_if_small
from askfolio.settings import DEFAULT_MAX_OUTPUT_TOKENS, DEFAULT_TEMPERATURE
from askfolio.sources.replies import ReplyCache

MAX_ANSWER_SENTENCES = 3


def _source_titles() -> Column:
    titles = transform(
        "context.metadata", lambda m: citations.display_title(m.title, m.path)
    )
    return coalesce(titles, array())


def _context_text() -> Column:
    return citations.context_text(col("context.page_content"))


def flatten_answers(calls: DataFrame) -> DataFrame:
    """Return each call's question and answer with its source ``titles`` and ``context_text``."""
    return calls.dropDuplicates(["call_id"]).select(
        "call_id",
        "inputs",
        "answer",
        _source_titles().alias("titles"),
        _context_text().alias("context_text"),
    )


def format_call_sources(calls: DataFrame) -> DataFrame:
    """Format each call's passages as Markdown ``sources`` for display in a chat app."""
    sources = citations.format_sources(col("titles"), col("context.page_content"))
    calls_with_titles = deduplicate_by_key(calls, "call_id").withColumn(
        "titles", _source_titles()
    )
    return calls_with_titles.select("call_id", sources.alias("sources"))


def render_prompts(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``system_message``, ``human_message`` and the run's generation settings to calls.

    ``status`` is ``ok``, or the reason the messages are null: ``no_template``, ``bad_template`` or
    ``no_question``. Templates are parsed once per run rather than once per call.
    """
    variables = {"context": _context_text(), "question": col("inputs")}
    templates = runs.select(
        "run_id",
        "temperature",
        "max_output_tokens",
        tokenize_template(col("system_prompt")).alias("_pieces"),
    ).withColumn("_valid", is_valid_template(col("_pieces"), variables))
    status = """CASE
        WHEN _pieces IS NULL THEN 'no_template'
        WHEN NOT _valid THEN 'bad_template'
        WHEN inputs IS NULL THEN 'no_question'
        ELSE 'ok' END"""
    is_renderable = col("status") == "ok"
    messages = {
        "system_message": when(
            is_renderable, render_template_tokens(col("_pieces"), variables)
        ),
        "human_message": when(is_renderable, col("inputs")),
    }
    return (
        calls.join(templates, "run_id", "left")
        .withColumn("status", expr(status))
        .withColumns(messages)
        .drop("_pieces", "_valid")
    )


def send_prompts(
    prompts: DataFrame, chat: ChatModel, reply_cache: ReplyCache | None = None
) -> DataFrame:
    """Add ``reply`` and ``error`` to the result of :func:`render_prompts`."""
    return generate_text(
        prompts,
        chat,
        system=col("system_message"),
        human=col("human_message"),
        temperature=coalesce("temperature", lit(DEFAULT_TEMPERATURE)),
        max_tokens=coalesce("max_output_tokens", lit(DEFAULT_MAX_OUTPUT_TOKENS)),
        replies=reply_cache and reply_cache.by("call_id"),
    )


def summarize_token_usage(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum prompt and answer tokens per run, and count answers that hit the output token limit."""
    prompt_tokens = token_count(col("system_message")) + token_count(
        col("human_message")
    )
    return (
        render_prompts(repartition_if_small(calls, "call_id"), runs)
        .withColumns({"sent": prompt_tokens, "received": token_count(col("answer"))})
        .dropDuplicates(["call_id"])
        .groupBy("run_id")
        .agg(
            expr("count(*) AS calls"),
            expr("coalesce(sum(sent), 0) AS prompt_tokens"),
            expr("max(sent) AS largest_prompt"),
            expr("coalesce(sum(received), 0) AS answer_tokens"),
            when(
                count("max_output_tokens") > 0,
                expr("count_if(received >= max_output_tokens)"),
            ).alias("at_limit"),
        )
    )


def check_answer_rules(calls: DataFrame) -> DataFrame:
    """Flag ``too_long`` and ``unsure`` answers, and measure their token coverage by the context."""
    answer = col("answer")
    return (
        repartition_if_small(calls.filter(answer.isNotNull()), "call_id")
        .select(
            "call_id",
            (sentence_count(answer) > MAX_ANSWER_SENTENCES).alias("too_long"),
            contains_dont_know(answer).alias("unsure"),
            coverage_ratio(tokens(answer), tokens(_context_text())).alias(
                "grounded_share"
            ),
        )
        .dropDuplicates(["call_id"])
    )


def to_traces(calls: DataFrame) -> DataFrame:
    """Add the number of ``passages`` and whether the call ``failed``."""
    return calls.selectExpr(
        "*",
        "coalesce(array_size(context), 0) AS passages",
        "answer IS NULL OR call_error IS NOT NULL AS failed",
    )


def to_outcome_rows(calls: DataFrame) -> DataFrame:
    """Select each log row's outcome columns, with the ``score`` from a valid judge reply."""
    return parse_replies(calls, "judge_reply").select(
        "call_id",
        "run_id",
        "called_at",
        "inputs",
        "score",
        isnull("answer").alias("failed"),
        exact_match(col("answer"), col("ground_truth")).alias("matched"),
    )


def get_call_outcomes(calls: DataFrame) -> DataFrame:
    """Return the result of :func:`to_outcome_rows`, deduplicated by ``call_id``."""
    return to_outcome_rows(repartition_if_small(calls, "call_id")).dropDuplicates(
        ["call_id"]
    )


def compute_judge_agreement(calls: DataFrame, judge: Judge) -> DataFrame:
    """Rescore calls and return the distribution of ``new_score`` for each ``logged_score``."""
    parsed_calls = parse_replies(
        repartition_if_small(calls, "call_id"), "judge_reply"
    ).dropDuplicates(["call_id"])
    complete_calls = parsed_calls.dropna(subset=["score", "answer", "ground_truth"])
    return (
        judge.rate(complete_calls, col("answer"), col("ground_truth"))
        .groupBy(
            col("score").alias("logged_score"), col("judge_score").alias("new_score")
        )
        .agg(count("*").alias("calls"))
        .withColumn(
            "share", expr("calls / sum(calls) OVER (PARTITION BY logged_score)")
        )
    )


def quantiles_by_chat_model(
    calls: DataFrame, runs: DataFrame, evaluator: Evaluator = Evaluator()
) -> DataFrame:
    """Estimate the median and p90 of readability grades, answer length and latency per model."""
    scored_calls = (
        evaluator.score_texts(repartition_if_small(calls, "call_id"), "answer")
        .dropDuplicates(["call_id"])
        .join(runs.select("run_id", "chat_model"), "run_id", "left")
        .fillna({"chat_model": "unknown"})
    )
    metric_columns = ["flesch_kincaid_grade", "ari_grade", "token_count", "latency_ms"]
    return estimate_quantiles(scored_calls, ["chat_model"], metric_columns)
