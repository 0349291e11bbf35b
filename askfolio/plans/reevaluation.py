"""Incrementally re-evaluate an assistant as its documents change, reusing cached model calls."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from askfolio.plans.assistants import Assistant, Models
from askfolio.plans.attempts import ITEM_KEY
from askfolio.plans.experiments import Experiment, run_experiments
from askfolio.plans.indexing import build_index, refresh_index
from askfolio.settings import QaSettings
from askfolio.sources.documents import DocumentStore
from askfolio.sources.run_store import RunAttempt, RunStore, new_run_id
from askfolio.sources.vector_index import VectorIndex


def reevaluate(
    test_set: DataFrame,
    documents: DataFrame,
    changes: DataFrame | None,
    store: RunStore,
    settings: QaSettings = QaSettings(),
    models: Models = Models(),
    run_id: str | None = None,
) -> RunAttempt:
    """Refresh the store's persistent index and log a run of the test set against it.

    ``documents`` are indexed only on the first run; later runs embed only ``changes``. A test row
    is sent to the chat model only if no earlier run in the store had the same context, and to the
    judge only if none had the same answer. Metrics include both cached and new replies.

    Pass an existing ``run_id`` to resume a run that was interrupted or had failed calls.
    """
    run_id = run_id or new_run_id()
    embedder = models.embedder
    index_config = repr((settings.chunking, embedder.name, embedder.dimension))
    folder = f"{store.root}/standing/{hashlib.sha256(index_config.encode()).hexdigest()[:32]}"
    corpus = DocumentStore(store.spark, f"{folder}/documents")
    index_path = f"{folder}/index"
    cache = store.embeddings(embedder.name, embedder.dimension)
    if not VectorIndex.exists(store.spark, index_path):
        corpus.load(documents)
        build_index(documents, index_path, embedder, settings.chunking, cache=cache)
    index = VectorIndex(store.spark, index_path)
    if changes is not None:
        refresh_index(index, corpus, changes, embedder, cache)

    store.save_setup(run_id, Assistant(index, settings, embedder, models.chat).setup())
    experiment = Experiment(settings, models, replace(store.replies, sender=run_id))
    return run_experiments(documents, test_set, store, {run_id: experiment})[0]


def get_evaluation_with_costs(store: RunStore, run_id: str) -> DataFrame:
    """Return a re-evaluation's scored rows with their ``chat_calls`` and ``judge_calls`` counts."""
    reply_cache = store.replies.by(ITEM_KEY)
    scored = store.evaluation(run_id).read()
    call_counts = (
        reply_cache.calls.read()
        .filter(col("sender") == run_id)
        .groupBy(col("row").alias("_row"))
        .agg(
            expr("int(count_if(purpose = 'answer')) AS chat_calls"),
            expr("int(count_if(purpose = 'judge_output')) AS judge_calls"),
        )
    )
    joined = scored.withColumn("_row", reply_cache.row(scored)).join(
        call_counts, "_row", "left"
    )
    filled = joined.fillna(0, ["chat_calls", "judge_calls"]).drop("_row", ITEM_KEY)
    return filled.withColumn("sources", coalesce("sources", array()))
