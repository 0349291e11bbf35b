"""Streaming jobs that consume the model call log while runs are in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askfolio.operators.call_log import to_outcome_rows, to_traces
from askfolio.operators.run_analysis import aggregate_run_totals, with_run_rates
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.tables import Log
from askfolio.streaming.batches import (
    ORIGIN,
    Schedule,
    for_each_stateful_batch,
    origin,
    with_arrival_time,
)


class TraceLog:
    """Deduplicated model calls with their full context, partitioned by run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Log(spark, folder, partition_by="run_id")

    def follow(self, calls: DataFrame, schedule: Schedule) -> StreamingQuery:
        traces = to_traces(calls.dropDuplicates(["call_id"]))
        return for_each_stateful_batch(
            traces, schedule, self.table.path, self.table.append
        )

    def read(self, run_id: str | None = None) -> DataFrame:
        """Return the traces of all runs, or of a single run using partition pruning."""
        return self.table.read() if run_id is None else self.table.partition(run_id)


class RunScoreboard:
    """The running call count and mean judge score of each run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, [ORIGIN, "run_id"])

    def follow(self, calls: DataFrame, schedule: Schedule) -> StreamingQuery:
        outcomes = to_outcome_rows(calls).drop("inputs").dropDuplicates(["call_id"])
        totals = aggregate_run_totals(
            with_arrival_time(outcomes, "called_at"), origin()
        )
        return for_each_stateful_batch(
            totals, schedule, self.table.path, self.table.merge
        )

    def read(self) -> DataFrame:
        return with_run_rates(self.table.read().drop(ORIGIN))
