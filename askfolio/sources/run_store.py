"""Storage for the settings, metrics, indexes and evaluation tables of experiment runs."""

import hashlib
import re
import uuid
from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode, lit, map_from_arrays

from askfolio.sources import files
from askfolio.sources.replies import ReplyCache
from askfolio.sources.tables import Log, Table

FINISHED = "FINISHED"
FAILED = "FAILED"


class UnknownRunError(LookupError):
    """Raised when the store has no saved setup for a run id."""


class RunAttempt(NamedTuple):
    """The result of one attempt at a run."""

    run_id: str
    attempt: int
    chat_model: str
    failed_calls: int


def new_run_id() -> str:
    return uuid.uuid4().hex


class RunStore:
    """Stores one folder per run, plus shared ``params``, ``metrics`` and ``attempts`` logs.

    Any number of runs, across any number of applications, may use a store concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.params = Log(spark, f"{root}/params", sort_by=["run_id"])
        self.metrics = Log(spark, f"{root}/metrics", sort_by=["run_id"])
        self.attempts = Log(spark, f"{root}/attempts")
        self.replies = ReplyCache(spark, f"{root}/replies")
        self.deployment = Table(spark, f"{root}/deployment")

    def path(self, run_id: str, name: str) -> str:
        if not re.fullmatch(r"[\w-]+", run_id):
            raise UnknownRunError(f"{run_id!r} is not a run id")
        return f"{self.root}/runs/{run_id}/{name}"

    def evaluation(self, run_id: str) -> Table:
        """Return the table of a run's rows with their predictions and scores."""
        return Table(self.spark, self.path(run_id, "evaluation"))

    def traces(self, run_id: str) -> Log:
        """Return the log of a run's chat call inputs and outputs, including failed calls."""
        return Log(self.spark, self.path(run_id, "traces"))

    def embeddings(self, model: str, dimension: int) -> Log:
        """Return a model's embedding cache, which is keyed by text hash and shared by all runs."""
        model_hash = hashlib.sha256(model.encode()).hexdigest()[:32]
        return Log(self.spark, f"{self.root}/embeddings/{model_hash}-{dimension}")

    def begin_attempt(self, run_id: str) -> int:
        """Register a new attempt and return its 1-based number. Crashed attempts also count."""
        attempt = 1
        while files.exists(self.spark, self.path(run_id, f"attempt-{attempt}")):
            attempt += 1
        files.write_new_file(self.spark, self.path(run_id, f"attempt-{attempt}"), b"")
        return attempt

    def log_attempt(self, attempt: RunAttempt) -> None:
        """Append an attempt's result, with a ``status`` derived from its failed call count."""
        columns = {name: lit(value) for name, value in attempt._asdict().items()} | {
            "failed_calls": lit(attempt.failed_calls).cast("long"),
            "status": lit(FAILED if attempt.failed_calls else FINISHED),
            "ended_at": current_timestamp(),
        }
        self.attempts.append(self._one_row().withColumns(columns))

    def finished_runs(self) -> DataFrame:
        """Return the ``run_id`` of each run that completed an attempt with no failed calls."""
        return (
            self.attempts.read()
            .filter(col("status") == FINISHED)
            .select("run_id")
            .distinct()
        )

    def log_params(
        self, params: DataFrame, run_ids: Collection[str] | None = None
    ) -> None:
        """Append the ``run_id``, ``key`` and ``value`` rows that have not been logged yet.

        Pass the ``run_ids`` that the rows belong to in order to avoid scanning all other runs.
        """
        keys = ["run_id", "key"]
        new_df = self.params.missing(
            params.select(*keys, "value"), keys, _run_id_filter(run_ids)
        )
        self.params.append(new_df)

    def log_settings(self, run_id: str, settings: Mapping[str, Any]) -> None:
        settings_map = map_from_arrays(
            lit(list(settings)), lit(list(map(str, settings.values())))
        )
        params = self._one_row().select(
            lit(run_id).alias("run_id"), explode(settings_map)
        )
        self.log_params(params, [run_id])

    def log_metrics(
        self, metrics: DataFrame, run_ids: Collection[str] | None = None
    ) -> None:
        """Like :meth:`log_params`, for rows of ``run_id``, ``metric`` and ``value``."""
        keys = ["run_id", "metric"]
        new_df = self.metrics.missing(
            metrics.select(*keys, "value"), keys, _run_id_filter(run_ids)
        )
        self.metrics.append(new_df)

    def metrics_of(self, run_ids: Collection[str]) -> DataFrame:
        return self.metrics.read().filter(_run_id_filter(run_ids))

    def save_setup(
        self, run_id: str, setup: dict[str, Any], section: str = "setup"
    ) -> None:
        """Save one section of a run's configuration. It is immutable once saved."""
        if not self.has_setup(run_id, section):
            files.write_json(self.spark, self.path(run_id, f"{section}.json"), setup)
        elif self.load_setup(run_id, section) != setup:
            raise ValueError(f"run {run_id} was saved with other settings")

    def has_setup(self, run_id: str, section: str = "setup") -> bool:
        return files.exists(self.spark, self.path(run_id, f"{section}.json"))

    def load_setup(self, run_id: str, section: str = "setup") -> dict[str, Any]:
        if not self.has_setup(run_id, section):
            raise UnknownRunError(
                f"no {section} of a run {run_id} is saved in {self.root}"
            )
        return files.read_json(self.spark, self.path(run_id, f"{section}.json"))

    def _one_row(self) -> DataFrame:
        return self.spark.range(0, 1, 1, 1).select()


def _run_id_filter(run_ids: Collection[str] | None) -> Column:
    return lit(True) if run_ids is None else col("run_id").isin(list(run_ids))
