"""Tracked question-answering experiments: single runs, parameter sweeps and chunk size tuning."""

import hashlib
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, length, lit, when

from askfolio.functions.citations import context_text
from askfolio.models.base import CallsFailed
from askfolio.operators.extraction import extract_text
from askfolio.operators.scoring import summarize_scores, with_blank_row
from askfolio.plans.assistants import Assistant, Models
from askfolio.plans.attempts import attempt_run, has_failed_call
from askfolio.plans.indexing import build_index
from askfolio.session import map_concurrently
from askfolio.settings import QaSettings
from askfolio.sources.folders import is_ingestible
from askfolio.sources.pdf import PdfParser, parse_text_export
from askfolio.sources.replies import ReplyCache
from askfolio.sources.run_store import RunAttempt, RunStore, new_run_id
from askfolio.sources.tables import Table
from askfolio.sources.vector_index import VectorIndex

log = logging.getLogger(__name__)

CHUNK_SIZE_GRID = (300, 600, 900, 1200, 1500, 1800)
MAX_CONCURRENT_RUNS = 4


@dataclass(frozen=True)
class Experiment:
    """The settings and models of one run, with an optional reply cache shared with other runs."""

    settings: QaSettings = QaSettings()
    models: Models = field(default_factory=Models)
    replies: ReplyCache | None = None


def run_qa_experiment(
    documents: DataFrame,
    test_set: DataFrame,
    store: RunStore,
    settings: QaSettings = QaSettings(),
    models: Models = Models(),
    run_id: str | None = None,
) -> str:
    """Index the documents, answer and score the test set, log the results and return the run id.

    To resume a run that crashed or had failed calls, pass its ``run_id`` with the same test set
    and settings. The chat model and the judge may differ.
    """
    run_id = run_id or new_run_id()
    run_experiments(documents, test_set, store, {run_id: Experiment(settings, models)})
    return run_id


def sweep_settings(
    documents: DataFrame,
    test_set: DataFrame,
    store: RunStore,
    alternatives: Sequence[QaSettings],
    models: Models = Models(),
) -> list[str]:
    """Run one experiment per configuration, all with the same models, and return the run ids."""
    runs = {new_run_id(): Experiment(settings, models) for settings in alternatives}
    run_experiments(documents, test_set, store, runs)
    return list(runs)


def run_experiments(
    documents: DataFrame,
    test_set: DataFrame,
    store: RunStore,
    runs: Mapping[str, Experiment],
) -> list[RunAttempt]:
    """Attempt the runs concurrently. Runs with the same chunking and embedder share an index.

    Every attempt is logged with its status. A run's models, settings and metrics are logged only
    once no failed calls remain, so an unfinished run is never compared or deployed.
    """
    # A quota is divided among the tasks of one job, so jobs that use one must run sequentially.
    max_workers = (
        1
        if any(run.models.have_quota for run in runs.values())
        else MAX_CONCURRENT_RUNS
    )
    assistants = _prepare_assistants(documents, store, runs, max_workers)

    def execute_run(run_id: str) -> RunAttempt:
        assistant = assistants[run_id]
        evaluator = runs[run_id].models.evaluator
        attempt = attempt_run(
            test_set, store, run_id, assistant, evaluator, runs[run_id].replies
        )
        if attempt.failed_calls:
            log.warning(
                "%d calls of run %s failed; resume it", attempt.failed_calls, run_id
            )
        else:
            if not store.has_setup(run_id, "models"):
                assistant.save(store, run_id, judge=evaluator.judge)
            store.log_settings(run_id, assistant.logged_settings())
            metrics = summarize_scores(
                store.evaluation(run_id).read(), [], evaluator.answer_scores
            )
            store.log_metrics(metrics.withColumn("run_id", lit(run_id)), [run_id])
        store.log_attempt(attempt)
        return attempt

    return map_concurrently(store.spark, execute_run, runs, max_workers)


def compare_experiments(store: RunStore, run_ids: Sequence[str]) -> DataFrame:
    """Return one row per saved run, with its retrieval settings, index size and mean scores."""
    param_names = ["chunk_size", "chunk_overlap", "num_chunks"]
    context_chars = length(context_text(col("context.page_content")))

    def read_run_rows(run_id: str) -> DataFrame:
        setup = store.load_setup(run_id)
        chunks = VectorIndex(store.spark, setup["index"]).passages().select("chunk_no")
        param_columns = {name: lit(setup["settings"][name]) for name in param_names}
        rows = with_blank_row(_union_by_name([store.evaluation(run_id).read(), chunks]))
        return rows.withColumns(param_columns | {"run_id": lit(run_id)})

    return (
        _union_by_name(map(read_run_rows, run_ids))
        .groupBy("run_id", *param_names)
        .agg(
            count("chunk_no").alias("chunks"),
            count("answer").alias("answered"),
            avg(when(isnotnull("inputs"), context_chars)).alias("mean_context_chars"),
            avg(col("exact_match").cast("int")).alias("exact_match"),
            avg("answer_similarity").alias("mean_answer_similarity"),
            avg("ari_grade").alias("mean_ari_grade"),
        )
    )


def tune_chunk_size(
    documents: DataFrame,
    test_set: DataFrame,
    store: RunStore,
    name: str,
    start: QaSettings = QaSettings(),
    models: Models = Models(),
    ladder: Sequence[int] = CHUNK_SIZE_GRID,
) -> DataFrame:
    """Hill-climb over the chunk sizes in ``ladder`` until no neighbour has a higher mean judge score.

    The overlap is a third of the chunk size. Each size is logged as a run whose id is derived from
    ``name`` and the settings, so restarting a search with the same name skips completed runs.
    Returns ``chunk_size``, ``round``, ``mean_answer_similarity`` and ``chosen``.
    """
    ladder = sorted({*ladder, start.chunk_size})
    search_key = (
        name,
        models.embedder.name,
        models.chat.name,
        models.evaluator.judge.name,
    )

    def evaluate(sizes: list[int]) -> dict[int, float | None]:
        candidates = [replace(start, chunk_size=s, chunk_overlap=s // 3) for s in sizes]
        runs = {
            hashlib.sha256(repr((search_key, s)).encode()).hexdigest()[:32]: s
            for s in candidates
        }
        run_scores = _mean_similarities(
            store, [run_id for run_id in runs if store.has_setup(run_id)]
        )
        pending = {
            run: Experiment(s, models)
            for run, s in runs.items()
            if run not in run_scores
        }
        if any(
            a.failed_calls for a in run_experiments(documents, test_set, store, pending)
        ):
            raise CallsFailed(
                f"some calls failed; start the search {name!r} again to resend them"
            )
        run_scores |= _mean_similarities(store, list(pending))
        return {
            settings.chunk_size: run_scores[run_id] for run_id, settings in runs.items()
        }

    best_size = start.chunk_size
    steps = [evaluate([best_size])]
    while True:
        means = {size: mean for step in steps for size, mean in step.items()}
        position = ladder.index(best_size)
        steps.append(
            evaluate(
                [
                    s
                    for s in ladder[max(0, position - 1) : position + 2]
                    if s not in means
                ]
            )
        )
        better_sizes = [
            size
            for size, mean in steps[-1].items()
            if None not in (mean, means[best_size]) and mean > means[best_size]
        ]
        if not better_sizes:
            break
        best_size = max(better_sizes, key=steps[-1].get)

    rows = [
        dict(
            chunk_size=size,
            round=step,
            mean_answer_similarity=mean,
            chosen=size == best_size,
        )
        for step, step_scores in enumerate(steps)
        for size, mean in step_scores.items()
    ]
    schema = "chunk_size int, round int, mean_answer_similarity double, chosen boolean"
    return store.spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def answer_from_files(
    files: DataFrame,
    test_set: DataFrame,
    folder: str,
    settings: QaSettings = QaSettings(),
    models: Models = Models(),
    parser: PdfParser = parse_text_export,
) -> DataFrame:
    """Run the pipeline from raw PDFs to scored answers, reusing stages already saved in the folder.

    The stages are the tables ``documents`` (with a ``parse_error`` for each unreadable file),
    ``index`` and ``answers``. A stage is recomputed if its settings changed, and only chat and
    judge calls without a cached reply are resent. Use a new folder for different files or
    questions.
    """
    spark = files.sparkSession
    embedder = models.embedder
    documents = Table(spark, f"{folder}/documents")
    answers = Table(spark, f"{folder}/answers")
    if not documents.exists():
        ingestible_files = files.filter(is_ingestible(col("path"), col("content")))
        documents.overwrite(extract_text(ingestible_files, parser).drop("content"))

    index_path = f"{folder}/index"
    index = (
        VectorIndex(spark, index_path)
        if VectorIndex.exists(spark, index_path)
        else None
    )
    if index is None or (index.model, index.chunking) != (
        embedder.name,
        settings.chunking,
    ):
        index = build_index(documents.read(), index_path, embedder, settings.chunking)

    assistant = Assistant(index, settings, embedder, models.chat)
    run_config = assistant.logged_settings() | {"judge": models.evaluator.judge.name}
    is_current = answers.exists() and answers.properties() == run_config
    if (
        not is_current
        or answers.read().filter(has_failed_call(answers.read(), "error")).head()
    ):
        reply_cache = ReplyCache(spark, f"{folder}/replies")
        evaluator = models.evaluator.keeping(reply_cache.by(*test_set.columns))
        scored = evaluator.score_answers(
            assistant.answer(test_set, replies=reply_cache)
        )
        answers.overwrite(scored, run_config)
    return answers.read()


def _prepare_assistants(
    documents: DataFrame,
    store: RunStore,
    runs: Mapping[str, Experiment],
    max_workers: int,
) -> dict[str, Assistant]:
    """Return an assistant per run, building indexes for new runs and reopening resumed runs' indexes."""

    def get_index_key(run_id: str) -> tuple:
        embedder = runs[run_id].models.embedder
        return runs[run_id].settings.chunking, embedder.name, embedder.dimension

    def build_run_index(run_id: str) -> None:
        settings = runs[run_id].settings
        embedder = runs[run_id].models.embedder
        folder = store.path(run_id, "index")
        cache = store.embeddings(*get_index_key(run_id)[1:])
        build_index(documents, folder, embedder, settings.chunking, cache=cache)

    def prepare_assistant(run_id: str) -> Assistant:
        settings = runs[run_id].settings
        embedder = runs[run_id].models.embedder
        if store.has_setup(run_id):
            folder = store.load_setup(run_id)["index"]
        else:
            folder = store.path(index_owners[get_index_key(run_id)], "index")
        index = VectorIndex.open(store.spark, folder, embedder.name, embedder.dimension)
        assistant = Assistant(index, settings, embedder, runs[run_id].models.chat)
        store.save_setup(run_id, assistant.setup())
        return assistant

    index_owners = {
        get_index_key(run_id): run_id for run_id in runs if not store.has_setup(run_id)
    }
    map_concurrently(store.spark, build_run_index, index_owners.values(), max_workers)
    return {run_id: prepare_assistant(run_id) for run_id in runs}


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _mean_similarities(
    store: RunStore, run_ids: Sequence[str]
) -> dict[str, float | None]:
    if not run_ids or not store.metrics.exists():
        return {}
    metrics = store.metrics_of(run_ids).filter("metric = 'mean_answer_similarity'")
    return {row.run_id: row.value for row in metrics.collect()}
