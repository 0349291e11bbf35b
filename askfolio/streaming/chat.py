"""Streaming jobs over the raw chat log, whose events can be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from askfolio.operators.answering import Citation, named_sources
from askfolio.operators.conversations import (
    EVENT_ORDER,
    IS_TURN,
    merge_session_states,
    build_session_states,
)
from askfolio.operators.feedback import (
    IS_TARGETED_VOTE,
    IS_MESSAGE,
    to_activity_flags,
    current_verdicts,
    aggregate_hourly_activity,
)
from askfolio.plans.assistants import APP_KEYS, Assistant
from askfolio.sources.keyed_tables import KeyedTable, added_up
from askfolio.sources.lookups import prefilter_by_key
from askfolio.sources.replies import get_reply_cache
from askfolio.sources.tables import BatchKey, Log
from askfolio.streaming.batches import (
    ORIGIN,
    Schedule,
    for_each_stateful_batch,
    for_each_batch_with_origins,
)
from askfolio.workspace import materialize

_TURN_COLUMNS = ("event_id", "session_id", "collection", "event_time", "user_message")


class SessionHistories:
    """The current ``history`` and ``last_event_time`` of each chat session.

    Sessions are sorted by start time, so the sessions of one batch are stored close together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, [ORIGIN, "session_id"], merge_session_states
        )

    def follow(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, origins: DataFrame, batch: BatchKey
        ) -> None:
            self.table.merge(
                build_session_states(batch_df).join(origins, "session_id"), batch
            )

        session_events = events.select(
            "session_id", *EVENT_ORDER, "kind", "user_message", "bot_message"
        )
        folder = self.table.path
        return for_each_batch_with_origins(
            session_events, "session_id", "event_time", schedule, folder, process_batch
        )

    def read(self) -> DataFrame:
        history_expr = "turns.entry AS history"
        return self.table.read().selectExpr(
            "session_id", history_expr, "last_event_time"
        )


class ChatAnswers:
    """One stored answer per turn, generated from the documents of that turn's app.

    A batch reads only the part of the index that holds its turns' collections or, for a large
    index, only the cells that can contain a match. The cells are saved before the stream starts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Log(spark, folder)
        self.resent = Log(spark, f"{folder}/resent")

    def follow(
        self,
        events: DataFrame,
        schedule: Schedule,
        assistant: Assistant,
        cite: Citation = named_sources,
    ) -> StreamingQuery:
        spark, folder = self.table.spark, self.table.path

        def process_batch(batch_df: DataFrame, batch: BatchKey) -> None:
            if not self.table.holds(batch):
                reply_cache = get_reply_cache(
                    spark, f"{folder}/replies/{batch.name}", assistant.chat
                )
                self.table.append(
                    assistant.answer_turns(batch_df, cite, reply_cache), batch
                )

        assistant.index.prepare(APP_KEYS)
        turns = (
            events.filter(IS_TURN).select(*_TURN_COLUMNS).dropDuplicates(["event_id"])
        )
        return for_each_stateful_batch(turns, schedule, folder, process_batch)

    def resend_failed(
        self, assistant: Assistant, cite: Citation = named_sources
    ) -> None:
        """Retry the turns whose model calls have failed so far."""
        if self.table.exists() and not self._failed().isEmpty():
            failed_turns = materialize(self._failed().select(*_TURN_COLUMNS), "turns")
            self.resent.append(
                assistant.answer_turns(failed_turns, cite).filter("error IS NULL")
            )

    def read(self) -> DataFrame:
        if not self.resent.exists():
            return self.table.read()
        answered_df = (
            self.table.read().filter("error IS NULL").unionByName(self.resent.read())
        )
        return answered_df.unionByName(self._failed())

    def _failed(self) -> DataFrame:
        return self.resent.missing(
            self.table.read().filter("error IS NOT NULL"), ["event_id"]
        )


class Verdicts:
    """Each voter's latest verdict on each answer, even if the vote arrives before the message.

    Messages and votes are keyed by message id and sorted by when that id was first seen. A batch
    reads only the affected parts of the table and recomputes only the affected messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.filed = KeyedTable(
            spark, f"{folder}/events", [ORIGIN, "concerns", "event_id"]
        )
        self.table = KeyedTable(
            spark, f"{folder}/verdicts", [ORIGIN, "message_id", "user_name"]
        )

    def follow(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        def process_batch(
            batch_df: DataFrame, origins: DataFrame, batch: BatchKey
        ) -> None:
            self.filed.append(batch_df.join(origins, "concerns"), batch)
            verdicts = current_verdicts(self._voted_on(origins))
            message_origins = origins.withColumnRenamed("concerns", "message_id")
            self.table.merge(verdicts.join(message_origins, "message_id"), batch)

        keyed_events = events.filter(f"{IS_MESSAGE} OR {IS_TARGETED_VOTE}").withColumn(
            "concerns", expr(f"IF({IS_MESSAGE}, event_id, voted_event_id)")
        )
        return for_each_batch_with_origins(
            keyed_events, "concerns", "event_time", schedule, self.folder, process_batch
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(ORIGIN)

    def _voted_on(self, origins: DataFrame) -> DataFrame:
        """Return the votes on the given messages, together with the messages voted on.

        Most messages have no votes, so they are prefiltered to keep them out of the shuffle.
        """
        stored_events = self.filed.parts_of(origins)
        votes = stored_events.filter(IS_TARGETED_VOTE).drop(
            "collection", "user_message", "bot_message"
        )
        votes = materialize(votes.join(origins, origins.columns, "left_semi"), "votes")
        messages = prefilter_by_key(stored_events.filter(IS_MESSAGE), votes, "concerns")
        return messages.unionByName(votes, allowMissingColumns=True)


class HourlyActivity:
    """Hourly message, failure and vote counts per chat app. Late events update their own hour."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["hour_start", "collection"], added_up)

    def follow(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch: BatchKey) -> None:
            self.table.merge(aggregate_hourly_activity(batch_df), batch)

        deduplicated_flags = to_activity_flags(events).dropDuplicates(["event_id"])
        return for_each_stateful_batch(
            deduplicated_flags, schedule, self.table.path, process_batch
        )

    def read(self) -> DataFrame:
        return self.table.read()
