"""A streaming job that updates survey summaries as responses are added, edited or withdrawn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askfolio.models.base import ChatModel
from askfolio.operators.long_surveys import (
    MAX_PROMPT_CHARS,
    QUESTION_KEYS,
    RESPONSE_KEYS,
    assemble_prompts,
    current_responses,
    prompt_chars,
    compute_size_deltas,
)
from askfolio.operators.surveys import summarize_prompts
from askfolio.settings import SummarySettings
from askfolio.sources.keyed_tables import KeyedTable, added_up
from askfolio.sources.replies import get_reply_cache
from askfolio.sources.tables import BatchKey
from askfolio.streaming.batches import ORIGIN, Schedule, for_each_batch_with_origins
from askfolio.workspace import materialize

_SORT_KEYS = (ORIGIN, *QUESTION_KEYS)


class LiveSummaries:
    """One summary per question. Each batch recomputes only the summaries of affected questions.

    Each question's size is maintained as a running total, so the responses to a question that
    exceeds the prompt limit are never collected, no matter how often it is updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.submissions = KeyedTable(
            spark, f"{folder}/submissions", [ORIGIN, *RESPONSE_KEYS]
        )
        self.sizes = KeyedTable(spark, f"{folder}/sizes", _SORT_KEYS, added_up)
        self.table = KeyedTable(spark, f"{folder}/summaries", _SORT_KEYS)

    def follow(
        self,
        submissions: DataFrame,
        schedule: Schedule,
        chat: ChatModel,
        settings: SummarySettings = SummarySettings(),
        max_chars: int = MAX_PROMPT_CHARS,
    ) -> StreamingQuery:
        """Retry the model calls that failed in earlier runs, then start the stream."""

        def process_batch(
            batch_df: DataFrame, origins: DataFrame, batch: BatchKey
        ) -> None:
            if not self.table.holds(batch):
                keyed_df = batch_df.join(origins, "survey_id")
                self._record(keyed_df, origins, batch)
                self._summarize(
                    keyed_df.select(*_SORT_KEYS), chat, settings, max_chars, batch
                )

        self.resend_failed(chat, settings, max_chars)
        return for_each_batch_with_origins(
            submissions,
            "survey_id",
            "submitted_at",
            schedule,
            self.folder,
            process_batch,
        )

    def resend_failed(
        self,
        chat: ChatModel,
        settings: SummarySettings = SummarySettings(),
        max_chars: int = MAX_PROMPT_CHARS,
    ) -> None:
        """Retry the questions whose last model call failed. The stream must not be running."""
        if self.table.exists():
            failed_questions = (
                self.table.read().filter("error IS NOT NULL").select(*_SORT_KEYS)
            )
            if not failed_questions.isEmpty():
                self._summarize(failed_questions, chat, settings, max_chars)

    def read(self) -> DataFrame:
        return self.table.read().drop(ORIGIN)

    def _record(self, batch_df: DataFrame, origins: DataFrame, batch: BatchKey) -> None:
        # Update sizes first: the deltas are computed against the responses from before this batch.
        previous_responses = batch_df.limit(0)
        if self.submissions.exists():
            response_keys = batch_df.select(*self.submissions.keys)
            previous_responses = current_responses(
                self.submissions.lookup(response_keys)
            )
        self.sizes.merge(
            compute_size_deltas(previous_responses, batch_df).join(
                origins, "survey_id"
            ),
            batch,
        )
        self.submissions.append(batch_df, batch)

    def _summarize(
        self,
        questions: DataFrame,
        chat: ChatModel,
        settings: SummarySettings,
        max_chars: int,
        batch: BatchKey | None = None,
    ) -> None:
        sizes = materialize(self.sizes.lookup(questions), "sizes")
        questions_within_limit = sizes.filter(prompt_chars() <= max_chars).select(
            *_SORT_KEYS
        )
        responses = current_responses(self.submissions.lookup(questions_within_limit))
        prompt_parts = sizes.unionByName(responses, allowMissingColumns=True)
        prompts = assemble_prompts(prompt_parts, max_chars).join(
            sizes.select(*_SORT_KEYS), [*QUESTION_KEYS]
        )
        cache_path = f"{self.folder}/replies/after-{self.table.version()}"
        reply_cache = get_reply_cache(self.table.spark, cache_path, chat)
        summaries = summarize_prompts(prompts, chat, settings, replies=reply_cache)
        self.table.merge(summaries.drop("prompt", "message"), batch)
