"""Reconstruct conversations from the raw chat log, where rows sharing an ``event_id`` are duplicates.

A session's events are ordered by ``event_time``, then ``event_id``. A *turn* is a message with
non-null text, and a ``clear`` event starts a new conversation. One shared session can heavily
skew the log, so sessions are processed in time buckets rather than in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from askfolio.operators.running import time_buckets, with_running_aggregates

IS_TURN = "(kind = 'message' AND user_message IS NOT NULL)"
IS_CLEAR = "(kind = 'clear')"
IS_VOTE = "(kind = 'vote')"
IS_TURN_OR_CLEAR = f"({IS_TURN} OR {IS_CLEAR})"
EVENT_ORDER = ("event_time", "event_id")

_SESSION_BUCKETS = 4096


def deduplicate_events(events: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Filter and deduplicate events, keeping the session ID, sort key, kind and given columns."""
    return (
        events.filter(condition)
        .select("session_id", *EVENT_ORDER, "kind", *columns)
        .distinct()
    )


def _with_preceding_in_session(
    events: DataFrame, **aggregates: Mapping[str, Column]
) -> DataFrame:
    buckets = time_buckets("event_time")
    return with_running_aggregates(
        events, ["session_id"], EVENT_ORDER, buckets, **aggregates
    )


def _with_conversation_no(events: DataFrame) -> DataFrame:
    return _with_preceding_in_session(
        events, sums={"conversation_no": expr(f"bigint({IS_CLEAR})")}
    )


def build_chat_history(events: DataFrame) -> DataFrame:
    """Return each turn with its ``turn_no`` and the chat ``history`` up to and including it."""
    deduplicated = deduplicate_events(
        events, IS_TURN_OR_CLEAR, "user_message", "bot_message"
    )
    turns = _with_conversation_no(deduplicated).filter(IS_TURN)
    # A conversation's last row holds its full history, so a window partition is no larger than
    # one output row.
    history_window = (
        Window.partitionBy("session_id", "conversation_no")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    entry = expr("struct(user_message AS message, bot_message AS answer)")
    return turns.withColumn(
        "history", collect_list(entry).over(history_window)
    ).selectExpr(
        "event_id", "session_id", "bigint(size(history)) AS turn_no", "history"
    )


def compute_history_lengths(events: DataFrame) -> DataFrame:
    """Return each turn's ``event_id`` and ``history_length``, its 1-based position in the conversation."""
    deduplicated = deduplicate_events(events, IS_TURN_OR_CLEAR)
    with_counts = _with_preceding_in_session(
        deduplicated, sums={"turns": expr(f"bigint(NOT {IS_CLEAR})")}
    )
    with_offsets = _with_preceding_in_session(
        with_counts, maxima={"cleared": expr(f"IF({IS_CLEAR}, turns, 0)")}
    )
    length_expr = "turns - coalesce(cleared, 0) + 1 AS history_length"
    return with_offsets.filter(f"NOT {IS_CLEAR}").selectExpr("event_id", length_expr)


def describe_conversations(events: DataFrame) -> DataFrame:
    """Return turn and vote counts, time range and first question for each conversation with a turn."""
    turn_filter = f"FILTER (WHERE {IS_TURN})"
    deduplicated = deduplicate_events(
        events, f"{IS_TURN_OR_CLEAR} OR {IS_VOTE}", "user_message"
    )
    return (
        _with_conversation_no(deduplicated)
        .groupBy("session_id", "conversation_no")
        .agg(
            expr(f"count_if({IS_TURN}) AS turns"),
            expr(f"count_if({IS_VOTE}) AS votes"),
            expr(
                f"min(struct(event_time, event_id, user_message)) {turn_filter} AS opening"
            ),
            expr(f"max(event_time) {turn_filter} AS ended_at"),
        )
        .filter("turns > 0")
        .selectExpr(
            "session_id",
            "conversation_no",
            "turns",
            "votes",
            "opening.event_time AS started_at",
            "ended_at",
            "opening.user_message AS first_question",
        )
    )


def votes_with_latest_turn(events: DataFrame, *columns: str) -> DataFrame:
    """Return each vote's ``columns`` with the preceding turn's ``latest_event_id`` and ``latest_question``."""
    # A clear event produces a marker with a null turn, which masks all earlier turns.
    marker = f"""IF({IS_VOTE}, NULL, struct(
        event_time, event_id, IF({IS_TURN}, struct(event_id, user_message), NULL) AS turn
    ))"""
    # Only votes need bot_message, so null it out on other events to reduce shuffle size.
    pruned = events.withColumn("bot_message", expr(f"IF({IS_VOTE}, bot_message, NULL)"))
    deduplicated = deduplicate_events(
        pruned, f"{IS_TURN_OR_CLEAR} OR {IS_VOTE}", "user_message", *columns
    )
    return (
        _with_preceding_in_session(deduplicated, maxima={"_marker": expr(marker)})
        .filter(IS_VOTE)
        .withColumns(
            {
                "latest_event_id": col("_marker.turn.event_id"),
                "latest_question": col("_marker.turn.user_message"),
            }
        )
        .drop("_marker")
    )


def resolve_voted_questions(events: DataFrame) -> DataFrame:
    """Return each vote with the latest question and the ``question`` it applies to.

    ``question`` comes from the turn referenced by ``voted_event_id``, falling back to the latest.
    """
    turns = deduplicate_events(events, IS_TURN, "user_message").selectExpr(
        "session_id", "event_id AS target", "user_message AS named_question"
    )
    return (
        votes_with_latest_turn(events, "voted_event_id")
        # Avoid skew from null join keys by falling back to the vote's own ID, which matches no turn.
        .withColumn("target", coalesce("voted_event_id", "event_id"))
        .join(turns, ["session_id", "target"], "left")
        .selectExpr(
            "event_id",
            "latest_event_id",
            "latest_question",
            "coalesce(named_question, latest_question) AS question",
            "named_question IS NOT NULL AND NOT target <=> latest_event_id AS other_turn",
        )
    )


def build_session_states(events: DataFrame) -> DataFrame:
    """Return each session's ``last_event_time``, its last clear's sort key and the ``turns`` after it."""
    sort_key = "struct(event_time, event_id)"
    entry = "struct(user_message AS message, bot_message AS answer)"
    is_visible = f"{IS_TURN} AND (cleared IS NULL OR {sort_key} > cleared)"
    with_last_clear = with_running_aggregates(
        events,
        ["session_id"],
        order=[],
        slices=[pmod(xxhash64("event_id"), lit(_SESSION_BUCKETS))],
        peaks={"cleared": expr(f"IF({IS_CLEAR}, {sort_key}, NULL)")},
    )
    turn = expr(
        f"IF({is_visible}, struct({sort_key} AS place, {entry} AS entry), NULL)"
    )
    return with_last_clear.groupBy("session_id").agg(
        F.max("event_time").alias("last_event_time"),
        F.max("cleared").alias("cleared"),
        sort_array(collect_set(turn)).alias("turns"),
    )


def merge_session_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`build_session_states` results from arbitrary, possibly overlapping parts of the log."""
    visible_turns = "filter(turns, turn -> cleared IS NULL OR turn.place > cleared)"
    deduplicated_turns = (
        "filter(turns, (turn, i) -> NOT turn.place <=> get(turns, i - 1).place)"
    )
    return (
        states.withColumn("cleared", F.max("cleared").over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.max("last_event_time").alias("last_event_time"),
            F.max("cleared").alias("cleared"),
            sort_array(flatten(collect_list(expr(visible_turns)))).alias("turns"),
        )
        .withColumn("turns", expr(deduplicated_turns))
    )
