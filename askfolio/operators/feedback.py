"""Feedback and usage metrics for chat apps, derived from votes and messages in the raw chat log."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_user,
    desc,
    expr,
    lit,
    raise_error,
    sha2,
    unix_date,
    when,
)

from askfolio.functions.text import WORD, normalize_quotes, normalized
from askfolio.operators.conversations import (
    IS_VOTE,
    deduplicate_events,
    votes_with_latest_turn,
)
from askfolio.operators.rows import get_top_n_rows
from askfolio.partitioning import repartition_if_small

VERDICT = r"IF(liked RLIKE r'(?i)\A(true|false)\z', try_cast(liked AS boolean), NULL)"
IS_USABLE_VOTE = f"({IS_VOTE} AND ({VERDICT}) IS NOT NULL)"
IS_TARGETED_VOTE = f"({IS_USABLE_VOTE} AND voted_event_id IS NOT NULL)"
IS_MESSAGE = "(kind = 'message')"
HOURLY_COUNTS = {
    "messages": IS_MESSAGE,
    "failed": f"{IS_MESSAGE} AND bot_message IS NULL",
    "likes": f"{IS_VOTE} AND ({VERDICT})",
    "dislikes": f"{IS_VOTE} AND NOT ({VERDICT})",
    "late": "received_at > event_time + INTERVAL 10 MINUTES",
}


def feedback_id(user: Column, timestamp: Column, suffix: Column | str = "") -> Column:
    """Return the SHA-256 of the concatenated user name, vote timestamp and optional suffix."""
    return sha2(concat(user, timestamp.cast("string"), lit(suffix)), 256)


def to_feedback_rows(
    votes_df: DataFrame, user: str | None = None, time: datetime | None = None
) -> DataFrame:
    """Convert votes with both messages and a valid ``liked`` value to the feedback table schema.

    A null or missing ``user`` or ``time`` column falls back to the corresponding argument, then to
    the session user or the current UTC time. Many votes may share the fallback time, so those votes
    require a ``vote_id``, which is included in the hashed id.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in votes_df.columns else lit(None)).cast(data_type)

    voter = coalesce(column_or_null("user", "string"), lit(user), current_user())
    default_time = lit((time or datetime.now(UTC)).isoformat()).cast("timestamp_ntz")
    vote_time = column_or_null("time", "timestamp_ntz")
    vote_id = coalesce(
        column_or_null("vote_id", "string"),
        raise_error("a vote lacks time and vote_id"),
    )
    suffix = when(vote_time.isNull(), concat(lit("#"), vote_id)).otherwise("")
    timestamp = coalesce(vote_time, default_time)
    return (
        votes_df.withColumn("liked", col("liked").cast("string"))
        .withColumn("liked", expr(VERDICT))
        .dropna(subset=["user_message", "bot_message", "liked"])
        .select(
            feedback_id(voter, timestamp, suffix).alias("id"),
            timestamp.cast("date").alias("date"),
            voter.alias("user"),
            normalize_quotes(col("user_message")).alias("user_message"),
            normalize_quotes(col("bot_message")).alias("bot_message"),
            "liked",
        )
    )


def extract_logged_votes(events: DataFrame) -> DataFrame:
    """Extract the votes from the chat log, each with the latest question as of the vote time."""
    return votes_with_latest_turn(
        events, "user_name", "bot_message", "liked"
    ).selectExpr(
        "latest_question AS user_message",
        "bot_message",
        "liked",
        "user_name AS user",
        "event_time AS time",
    )


def tally_votes(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the valid vote count, latest vote and its time per voted message and ``group_cols``."""
    keys = ["session_id", "message_id", *group_cols]
    return (
        deduplicate_events(
            events, IS_TARGETED_VOTE, "voted_event_id", "liked", *group_cols
        )
        .withColumn("message_id", col("voted_event_id"))
        .groupBy(*keys)
        .agg(
            expr("count(*) AS votes"),
            expr(f"max(struct(event_time, event_id, {VERDICT} AS liked)) AS latest"),
        )
        .selectExpr(*keys, "votes", "latest.liked", "latest.event_time AS voted_at")
    )


def current_verdicts(events: DataFrame) -> DataFrame:
    """Return each user's latest vote per message, joined to that message within the session."""
    message_cols = ["collection", "user_message", "bot_message"]
    messages_df = deduplicate_events(events, IS_MESSAGE, *message_cols).selectExpr(
        "session_id", "event_id AS message_id", *message_cols
    )
    return tally_votes(events, "user_name").join(
        messages_df, ["session_id", "message_id"]
    )


def get_most_liked_answers(events: DataFrame) -> DataFrame:
    """Return the answer with the highest positive net likes for each chat app and question."""
    answers_df = (
        current_verdicts(events)
        .filter("user_message != '' AND bot_message != ''")
        .withColumnsRenamed({"user_message": "inputs", "bot_message": "ground_truth"})
        .groupBy("collection", "inputs", "ground_truth")
        .agg(expr("sum(IF(liked, 1, -1)) AS net_likes"))
        .filter("net_likes > 0")
    )
    sort_order = [desc("net_likes"), "ground_truth"]
    return get_top_n_rows(answers_df, ["collection", "inputs"], sort_order, 1).drop(
        "rank"
    )


def aggregate_daily_feedback(events: DataFrame) -> DataFrame:
    """Count votes, likes and voters per chat app and day, with daily and rolling 7-day like rates."""
    window_7d = (
        Window.partitionBy("collection").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        deduplicate_events(events, IS_USABLE_VOTE, "collection", "user_name", "liked")
        .groupBy("collection", col("event_time").cast("date").alias("day"))
        .agg(
            expr("count(*) AS votes"),
            expr(f"count_if({VERDICT}) AS likes"),
            expr("count(DISTINCT user_name) AS voters"),
        )
        .withColumns(
            {
                "like_rate": expr("likes / votes"),
                "like_rate_7d": F.sum("likes").over(window_7d)
                / F.sum("votes").over(window_7d),
            }
        )
    )


def to_activity_flags(events: DataFrame) -> DataFrame:
    """Project each event to its id, time, collection and one boolean flag per hourly metric."""
    flags = [expr(condition).alias(name) for name, condition in HOURLY_COUNTS.items()]
    return events.select("event_id", "event_time", "collection", *flags)


def aggregate_hourly_activity(flags_df: DataFrame) -> DataFrame:
    """Aggregate already deduplicated :func:`to_activity_flags` rows per chat app and hour."""
    hour_start = (
        "timestampadd(HOUR, hour(event_time), CAST(date(event_time) AS timestamp_ntz))"
    )
    counts = [count_if(name).alias(name) for name in HOURLY_COUNTS]
    return flags_df.groupBy("collection", expr(hour_start).alias("hour_start")).agg(
        *counts
    )


def find_frequent_questions(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the questions that make up at least ``min_share`` of messages, ignoring punctuation.

    Counts are exact. Frequent questions are partially aggregated in each task before the shuffle.
    """
    text = col("user_message")
    counts_df = (
        repartition_if_small(
            events.filter(IS_MESSAGE).filter(text.rlike(WORD)), "event_id"
        )
        .select("event_id", normalized(text).alias("question"))
        .distinct()
        .groupBy("question")
        .agg(count("*").alias("asked"))
    )
    return counts_df.filter(
        col("asked") / counts_df.agg(F.sum("asked")).scalar() >= min_share
    )
