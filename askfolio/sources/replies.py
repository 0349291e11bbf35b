"""A persistent cache of chat and judge model calls, to avoid paying for the same reply twice."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from askfolio.models.base import Model
from askfolio.operators.rows import row_digest, get_top_n_rows
from askfolio.sources.lookups import prefilter_stored_keys, prefilter_stored_rows
from askfolio.sources.tables import Log

REPLY_CACHE_DIR_SETTING = "spark.askfolio.replies.dir"


@dataclass(frozen=True)
class ReplyCache:
    """A cache of model calls, keyed by a hash of the input row, model, settings and messages.

    Replies are reused across jobs and sessions whenever the key matches. Failed calls are logged
    too, but are retried. Any number of jobs may use the cache concurrently. A job with up to a few
    million calls shuffles only its own replies, regardless of the size of the cache.

    Attributes:
        row_key: The columns that identify a row. Defaults to all columns. If empty, all rows with
            the same messages share a reply.
        sender: The label that this job's calls are logged under, such as a run id.
        slice_rows: The number of calls sent before their replies are persisted, and so the most
            that an interrupted job repeats. The default is derived from the number of tasks.
    """

    spark: SparkSession
    folder: str
    row_key: Sequence[str] | None = None
    sender: str = ""
    slice_rows: int | None = None

    @property
    def calls(self) -> Log:
        """The log of ``call_key``, ``row``, ``sender``, ``purpose``, ``model`` and ``outcome``."""
        return Log(self.spark, self.folder)

    def by(self, *row_key: str) -> Self:
        return replace(self, row_key=row_key)

    def row(self, rows: DataFrame) -> Column:
        """Return a hash of the ``row_key`` columns."""
        return row_digest(rows, self.row_key)

    def call_key(self, row_hash: Column, model: Model, request: Column) -> Column:
        model_identity = lit(json.dumps(model.identity(), sort_keys=True))
        return unhex(
            sha2(concat_ws("\n", row_hash, model_identity, to_json(request)), 256)
        )

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the cache misses: requests whose ``call_key`` has no successful reply yet."""
        if not self.calls.exists():
            return requests
        successful_df = self.calls.read().filter("outcome.error IS NULL")
        cached_keys = prefilter_stored_keys(successful_df, requests, "call_key")
        return requests.join(cached_keys, "call_key", "left_anti")

    def add(self, calls_df: DataFrame, model: Model, purpose: str) -> None:
        """Atomically append the given calls and their ``outcome`` to the log."""
        labels = {"sender": self.sender, "purpose": purpose, "model": model.name}
        label_columns = [lit(value).alias(name) for name, value in labels.items()]
        self.calls.append(calls_df.select("call_key", "row", *label_columns, "outcome"))

    def with_outcomes(self, keys: DataFrame) -> DataFrame:
        """Add ``outcome`` to each distinct ``call_key``: its first reply, else its latest error."""
        calls_df = prefilter_stored_rows(self.calls.read(), keys, "call_key").select(
            "call_key", "outcome"
        )
        called_at = col("outcome.called_at")
        replied_at = when(isnull("outcome.error"), called_at)
        order_by = [replied_at.asc_nulls_last(), called_at.desc(), "outcome.call_id"]
        return get_top_n_rows(
            keys.join(calls_df, "call_key", "left"), ["call_key"], order_by, 1
        ).drop("rank")


def get_reply_cache(
    spark: SparkSession, folder: str | None, model: Model
) -> ReplyCache | None:
    """Return a cache in ``folder``, or None if no folder is set or the model is cheap to call."""
    return ReplyCache(spark, folder) if folder and not model.is_cheap else None
