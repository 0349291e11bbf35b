"""Operators for wide survey tables with one row per question and one column per respondent."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, expr, inline, lit, transform

from askfolio.functions.templates import render_template
from askfolio.models.base import ChatModel
from askfolio.operators.inference import generate_text
from askfolio.settings import SummarySettings
from askfolio.sources.replies import ReplyCache

ITEM_SEPARATOR = "\n\n"
_RESPONSES_TYPE = "array<struct<respondent_no: int, response: string>>"


def format_response_item(respondent_no: Column, response: Column) -> Column:
    """Prefix a response with its respondent label. Return null if the response is null."""
    return concat(
        lit("Respondent "), respondent_no.cast("string"), lit(":\n"), response
    )


def format_question_heading(question: Column) -> Column:
    return concat(lit("Question: "), question, lit("\n\nResponses:\n\n"))


def format_survey_prompt(question: Column, responses: Column) -> Column:
    """Format a question and an ordered array of ``respondent_no`` and ``response`` as a prompt.

    Null responses are skipped. The result is null if the question is null.
    """
    items = transform(
        responses, lambda r: format_response_item(r.respondent_no, r.response)
    )
    return concat(format_question_heading(question), array_join(items, ITEM_SEPARATOR))


def response_columns_to_array(columns: Sequence[str]) -> Column:
    """Combine all ``respondent_<n>`` columns into an array of structs, in numeric order."""
    matches = filter(
        None, (re.fullmatch("respondent_([0-9]+)", name) for name in columns)
    )
    struct_exprs = [
        f"struct({number} AS respondent_no, string({name}) AS response)"
        for number, name in sorted((int(match[1]), match[0]) for match in matches)
    ]
    return expr(f"array({', '.join(struct_exprs)})").cast(_RESPONSES_TYPE)


def unpivot_responses(
    df: DataFrame, id_columns: Sequence[str] = ("row_id", "question")
) -> DataFrame:
    """Unpivot to one row per non-null response, with ``respondent_no`` and ``response``."""
    unpivoted = df.select(*id_columns, inline(response_columns_to_array(df.columns)))
    return unpivoted.filter("response IS NOT NULL")


def with_prompts(df: DataFrame) -> DataFrame:
    """Add a ``prompt`` column built from each row's question and responses."""
    prompt = format_survey_prompt(
        col("question"), response_columns_to_array(df.columns)
    )
    return df.withColumn("prompt", prompt)


def with_messages(prompts: DataFrame, template: str) -> DataFrame:
    """Add a ``message`` column by rendering the template with each ``prompt``."""
    return prompts.withColumn(
        "message", render_template(template, {"prompt": col("prompt")})
    )


def summarize_prompts(
    prompts: DataFrame,
    chat: ChatModel,
    settings: SummarySettings = SummarySettings(),
    traced: bool = False,
    replies: ReplyCache | None = None,
) -> DataFrame:
    """Summarize each non-null ``prompt``, adding ``message``, ``summary`` and ``error`` columns."""
    return generate_text(
        with_messages(prompts, settings.prompt_template),
        chat,
        human=col("message"),
        temperature=settings.temperature,
        max_tokens=settings.max_output_tokens,
        output="summary",
        traced=traced,
        replies=replies,
    )
