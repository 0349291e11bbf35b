"""Operators for surveys stored as one row per submission, which may be heavily skewed by question.

A question's responses are collected into one row only after checking that their total size fits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from askfolio.operators.rows import get_latest_rows
from askfolio.operators.running import with_running_aggregates
from askfolio.operators.surveys import (
    ITEM_SEPARATOR,
    format_question_heading,
    format_response_item,
    format_survey_prompt,
)

QUESTION_KEYS = ("survey_id", "question")
RESPONSE_KEYS = (*QUESTION_KEYS, "respondent_no")
RESPONSE_COLUMNS = (*RESPONSE_KEYS, "response_id", "response", "submitted_at")
MAX_PROMPT_CHARS = 16_000
MAX_BATCH_CHARS = 4_000

_SUBMISSION_ORDER = ("submitted_at", "response_id")


def current_responses(
    submissions: DataFrame, keys: Sequence[str] = RESPONSE_KEYS
) -> DataFrame:
    """Return each respondent's latest submission per question. A null response is a tombstone."""
    return get_latest_rows(
        submissions.select(*RESPONSE_COLUMNS), keys, _SUBMISSION_ORDER
    )


def _with_preceding_responses(
    responses: DataFrame, **aggregates: Mapping[str, Column]
) -> DataFrame:
    # Respondent numbers are unique within a question, so bucketing by their high bits bounds the
    # bucket size regardless of how the numbers are distributed.
    buckets = [shiftright("respondent_no", 36), shiftright("respondent_no", 12)]
    return with_running_aggregates(
        responses, QUESTION_KEYS, ["respondent_no"], buckets, **aggregates
    )


def number_responses(submissions: DataFrame) -> DataFrame:
    """Return non-null current responses with a 0-based ``position`` and a ``responses`` count."""
    one = lit(1).cast("long")
    non_null_df = current_responses(submissions).filter("response IS NOT NULL")
    return _with_preceding_responses(
        non_null_df, sums={"position": one}, totals={"responses": one}
    )


def prompt_chars() -> Column:
    """Return the prompt length for a ``question`` whose items total ``item_chars`` characters."""
    body_chars = greatest(col("item_chars") - len(ITEM_SEPARATOR), lit(0))
    return length(format_question_heading(col("question"))) + body_chars


def _sizes() -> dict[str, Column]:
    """Return one response's contribution to its question's ``responses`` and ``item_chars``."""
    item = format_response_item(col("respondent_no"), col("response"))
    return {
        "responses": isnotnull("response").cast("long"),
        "item_chars": zeroifnull(length(item).cast("long") + len(ITEM_SEPARATOR)),
    }


def compute_size_deltas(
    existing_responses: DataFrame, new_submissions: DataFrame
) -> DataFrame:
    """Return signed rows that sum to the change in each question's size after new submissions.

    ``existing_responses`` holds the current responses, if any, of the respondents in
    ``new_submissions``.
    """
    existing_df, new_df = (
        df.select(*RESPONSE_COLUMNS) for df in (existing_responses, new_submissions)
    )

    def select_signed_sizes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *QUESTION_KEYS,
            *((sign * size).alias(name) for name, size in _sizes().items()),
        )

    return select_signed_sizes(current_responses(existing_df.union(new_df)), 1).union(
        select_signed_sizes(existing_df, -1)
    )


def assemble_prompts(df: DataFrame, max_chars: int) -> DataFrame:
    """Build one prompt row per question from rows with its total size and responses to include."""
    item = when(isnotnull("response"), struct("respondent_no", "response"))
    prompt = format_survey_prompt(col("question"), sort_array("items"))
    return (
        df.groupBy(*QUESTION_KEYS)
        .agg(
            F.max("responses").alias("responses"),
            F.max(prompt_chars()).alias("prompt_chars"),
            collect_list(item).alias("items"),
        )
        .withColumn("too_long", col("prompt_chars") > max_chars)
        .withColumn("prompt", when(~col("too_long"), prompt))
        .drop("items")
    )


def build_question_prompts(
    submissions: DataFrame, max_chars: int = MAX_PROMPT_CHARS
) -> DataFrame:
    """Build each question's ``prompt`` and size. A ``too_long`` prompt is null, never truncated."""
    salt = pmod(xxhash64(shiftright("respondent_no", 10)), lit(1 << 16))
    current_df = current_responses(submissions)
    sized_df = with_running_aggregates(
        current_df, QUESTION_KEYS, order=[], slices=[salt], totals=_sizes()
    )
    response_if_fits = when(prompt_chars() <= max_chars, col("response"))
    return assemble_prompts(
        sized_df.withColumn("response", response_if_fits), max_chars
    )


def pack_batches(submissions: DataFrame, max_chars: int = MAX_BATCH_CHARS) -> DataFrame:
    """Assign each non-null current response a 0-based ``batch_no`` in respondent order.

    Greedy packing would be sequential. Instead, the cumulative response length is divided at every
    multiple of ``max_chars``: responses between two boundaries form a batch, and a response that
    crosses a boundary gets its own batch.
    """
    if max_chars < 1:
        raise ValueError(f"max_chars must be positive, not {max_chars}")
    # Compute lengths first to avoid shuffling the response text.
    sized_df = submissions.withColumn("chars", length("response").cast("long"))
    offsets_df = _with_preceding_responses(
        get_latest_rows(sized_df, RESPONSE_KEYS, _SUBMISSION_ORDER).filter(
            "chars IS NOT NULL"
        ),
        sums={"start": col("chars")},
        maxima={"previous": struct("respondent_no", "chars")},
    )

    def get_batch_key(start: str, chars: str) -> Column:
        crosses_boundary = f"({start}) % {max_chars} + {chars} > {max_chars}"
        return expr(f"2 * (({start}) div {max_chars}) + int({crosses_boundary})")

    is_batch_start = get_batch_key("start", "chars") != get_batch_key(
        "start - previous.chars", "previous.chars"
    )
    flagged_df = offsets_df.withColumn("opens", zeroifnull(is_batch_start.cast("long")))
    return _with_preceding_responses(
        flagged_df, sums={"opened": col("opens")}
    ).selectExpr(*RESPONSE_KEYS, "chars", "opened + opens AS batch_no")
