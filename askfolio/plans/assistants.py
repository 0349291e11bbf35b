"""Question-answering assistants: saving them under a run id, loading and deploying them."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from askfolio.models.base import (
    ChatModel,
    Embedder,
    Model,
    describe_model,
    restore_model,
)
from askfolio.models.offline import ExcerptChat, HashingEmbedder
from askfolio.operators.answering import Citation, answer_questions, whole_context
from askfolio.operators.run_analysis import get_candidate_runs
from askfolio.operators.scoring import Evaluator
from askfolio.plans.indexing import build_index
from askfolio.settings import QaSettings
from askfolio.sources.files import qualify_path
from askfolio.sources.replies import ReplyCache
from askfolio.sources.run_store import RunStore, new_run_id
from askfolio.sources.tables import Log
from askfolio.sources.vector_index import VectorIndex

APP_KEYS = ("collection",)
HAS_USABLE_SETTINGS = (
    "chunk_size > 1 AND chunk_overlap BETWEEN 0 AND chunk_size AND num_chunks > 0"
)


@dataclass(frozen=True)
class Models:
    """The models used by a job. Defaults to the offline models."""

    embedder: Embedder = HashingEmbedder()
    chat: ChatModel = ExcerptChat()
    evaluator: Evaluator = field(default_factory=Evaluator)

    @property
    def have_quota(self) -> bool:
        return any(
            model.max_tasks
            for model in (self.embedder, self.chat, self.evaluator.judge)
        )


@dataclass(frozen=True)
class Assistant:
    """A vector index with the settings and models used to answer questions from it."""

    index: VectorIndex
    settings: QaSettings = QaSettings()
    embedder: Embedder = HashingEmbedder()
    chat: ChatModel = ExcerptChat()

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        settings: QaSettings = QaSettings(),
        models: Models = Models(),
        cache: Log | None = None,
    ) -> "Assistant":
        """Index documents into a folder, reusing cached embeddings if a cache is given."""
        index = build_index(
            documents, folder, models.embedder, settings.chunking, cache=cache
        )
        return cls(index, settings, models.embedder, models.chat)

    @classmethod
    def load(
        cls,
        store: RunStore,
        run_id: str,
        *,
        embedder: Embedder | None = None,
        chat: ChatModel | None = None,
    ) -> "Assistant":
        """Load a saved run and restore its models. Pass only models that cannot be restored."""
        setup = store.load_setup(run_id)
        model_specs = store.load_setup(run_id, "models")
        embedder = restore_model(model_specs["embedder"], embedder)
        index = VectorIndex.open(
            store.spark, setup["index"], embedder.name, embedder.dimension
        )
        settings = QaSettings(**setup["settings"])
        return cls(index, settings, embedder, restore_model(model_specs["chat"], chat))

    def save(self, store: RunStore, run_id: str, **other_models: Model) -> None:
        """Save the settings, the index path, and each model's type and settings."""
        models = {"embedder": self.embedder, "chat": self.chat, **other_models}
        store.save_setup(run_id, self.setup())
        store.save_setup(
            run_id, {role: describe_model(m) for role, m in models.items()}, "models"
        )

    def setup(self) -> dict[str, Any]:
        """Return the settings and the fully qualified index path."""
        folder = qualify_path(self.index.table.spark, self.index.folder)
        return {"index": folder, "settings": asdict(self.settings)}

    def logged_settings(self) -> dict[str, Any]:
        model_names = {
            "embedding_model": self.embedder.name,
            "chat_model": self.chat.name,
        }
        return asdict(self.settings) | model_names

    def answer(
        self,
        questions: DataFrame,
        cite: Citation = whole_context,
        *,
        question: str = "inputs",
        within: Sequence[str] = (),
        replies: ReplyCache | None = None,
    ) -> DataFrame:
        """Add the output columns of :func:`askfolio.operators.answering.answer_questions`."""
        qa_args = self.index, self.embedder, self.chat, self.settings
        return answer_questions(
            questions,
            *qa_args,
            question=question,
            within=within,
            cite=cite,
            replies=replies,
        )

    def answer_turns(
        self,
        turns: DataFrame,
        cite: Citation = whole_context,
        replies: ReplyCache | None = None,
    ) -> DataFrame:
        """Answer chat messages, restricting retrieval to the collection of each message's app."""
        return self.answer(
            turns, cite, question="user_message", within=APP_KEYS, replies=replies
        )


def save_run(
    documents: DataFrame,
    store: RunStore,
    settings: QaSettings = QaSettings(),
    models: Models = Models(),
) -> str:
    """Index documents, save the assistant under a new run id, and return that id."""
    run_id = new_run_id()
    cache = store.embeddings(models.embedder.name, models.embedder.dimension)
    assistant = Assistant.build(
        documents, store.path(run_id, "index"), settings, models, cache
    )
    assistant.save(store, run_id)
    return run_id


def deploy_best_run(
    runs: DataFrame,
    calls: DataFrame,
    documents: DataFrame,
    store: RunStore,
    models: Models = Models(),
) -> str | None:
    """Index the current documents with the best past run's retrieval settings and deploy the result.

    Returns the id of the selected run. If no run qualifies, the deployment is left unchanged.
    """
    param_names = ["chunk_size", "chunk_overlap", "num_chunks"]
    ranked_runs = (
        get_candidate_runs(runs.filter(HAS_USABLE_SETTINGS), calls)
        .select("run_id", "mean_answer_similarity", *param_names)
        .orderBy(desc("mean_answer_similarity"), "run_id")
    )
    best_run_table = ranked_runs.limit(1).toArrow()
    if not len(best_run_table):
        return None
    best_run = best_run_table.to_pylist()[0]
    saved_run_id = save_run(
        documents, store, QaSettings(**{n: best_run[n] for n in param_names}), models
    )
    store.deployment.overwrite(
        store.spark.createDataFrame(best_run_table), {"saved_as": saved_run_id}
    )
    return best_run["run_id"]


def deploy_best_logged_run(
    store: RunStore, metric: str = "mean_answer_similarity", **model_overrides: Model
) -> str | None:
    """Deploy the finished run with the highest metric value, using its saved index and models.

    Returns the run id, breaking ties by the smallest id. The deployment is left unchanged if no
    run has the metric, or if the best run cannot be loaded with ``model_overrides``.
    """
    if not (store.metrics.exists() and store.attempts.exists()):
        return None
    ranked_runs = (
        store.metrics.read()
        .filter((col("metric") == metric) & isnotnull("value"))
        .join(store.finished_runs(), "run_id")
        .orderBy(desc("value"), "run_id")
    )
    best_run_table = ranked_runs.limit(1).toArrow()
    if not len(best_run_table):
        return None
    run_id = best_run_table["run_id"][0].as_py()
    Assistant.load(store, run_id, **model_overrides)
    store.deployment.overwrite(
        store.spark.createDataFrame(best_run_table), {"saved_as": run_id}
    )
    return run_id


def load_deployment(store: RunStore, **model_overrides: Model) -> Assistant:
    return Assistant.load(
        store, store.deployment.properties()["saved_as"], **model_overrides
    )
