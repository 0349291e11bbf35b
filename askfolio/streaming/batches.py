"""Idempotent micro-batch processing that tolerates replays, duplicates and late data.

No job here drops late rows, yet the cost of a batch depends on its own size, not on the history.
Spark's state store holds only the small amount of data that needs a lookup by key: the ids seen so
far, and the start time of each session, message, run or survey. Everything else is stored in tables
sorted by that time, so live traffic touches only their newest parts.
"""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askfolio.session import default_settings
from askfolio.sources import files
from askfolio.sources.tables import BatchKey
from askfolio.workspace import new_scratch_path, scratch_scope

ORIGIN = "origin"

# Keep state in RocksDB on the executors' disks, and checkpoint only each batch's changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, BatchKey], None]
"""Writes the result of a batch. Must be idempotent: replaying a committed batch is a no-op."""


class ForeignCheckpoint(ValueError):
    """A job's tables were written under a different checkpoint and depend on its state."""


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a stream.

    Without an ``interval`` such as ``"1 minute"``, the stream processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint
        )


def for_each_batch(
    stream: DataFrame, schedule: Schedule, handler: BatchHandler
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with the new or updated rows of each batch.

    Scratch data created by the handler is deleted after each batch.
    """
    stream_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch_df, BatchKey(stream_id.result(), batch_id))

    query = (
        schedule.writer(stream).outputMode("update").foreachBatch(process_batch).start()
    )
    stream_id.set_result(str(query.id))
    return query


def for_each_stateful_batch(
    stream: DataFrame, schedule: Schedule, folder: str, handler: BatchHandler
) -> StreamingQuery:
    """Like :func:`for_each_batch`, for a stateful stream that writes to the tables in ``folder``."""
    spark = stream.sparkSession
    stream_id_path = f"{folder}/stream.json"

    def process_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        if not files.exists(spark, stream_id_path):
            files.write_json(spark, stream_id_path, batch.stream_id)
        elif files.read_json(spark, stream_id_path) != batch.stream_id:
            raise ForeignCheckpoint(
                f"{folder} was not filled under {schedule.checkpoint}"
            )
        # Computing the batch updates the state, so materialize it exactly once, even on a replay.
        # Reading it back in the caller's session restores adaptive execution, which streams lack.
        staging_path = new_scratch_path(spark, "batch")
        batch_df.write.parquet(staging_path)
        handler(spark.read.schema(batch_df.schema).parquet(staging_path), batch)

    with default_settings(spark, STATE_STORE_SETTINGS):
        return for_each_batch(stream, schedule, process_batch)


def with_arrival_time(stream: DataFrame, time_column: str) -> DataFrame:
    """Add the batch start time and each row's event time, as required by :func:`origin`."""
    return stream.withColumn(
        "_arrival", struct(current_timestamp(), col(time_column).alias(ORIGIN))
    )


def origin() -> Column:
    """Return a streaming aggregate: the earliest event time in the first batch containing a key.

    Late rows never change it, so it is a stable sort key for locating the key's rows in a table.
    Batches are ordered by start time, so the application's clock must not go back between them.
    """
    return F.min("_arrival")[ORIGIN].alias(ORIGIN)


def for_each_batch_with_origins(
    stream: DataFrame,
    key_column: str,
    time_column: str,
    schedule: Schedule,
    folder: str,
    handler: Callable[[DataFrame, DataFrame, BatchKey], None],
) -> StreamingQuery:
    """Call ``handler`` with each batch's rows and the :func:`origin` of each key in the batch."""

    def process_batch(combined_df: DataFrame, batch: BatchKey) -> None:
        batch_df = combined_df.filter(isnull("_is_origin")).select(*stream.columns)
        handler(
            batch_df, combined_df.filter("_is_origin").select(ORIGIN, key_column), batch
        )

    origins = (
        with_arrival_time(stream, time_column)
        .groupBy(key_column)
        .agg(origin(), lit(True).alias("_is_origin"))
    )
    combined_stream = stream.unionByName(origins, allowMissingColumns=True)
    return for_each_stateful_batch(combined_stream, schedule, folder, process_batch)
