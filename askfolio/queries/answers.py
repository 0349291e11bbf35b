"""Queries that answer the standard test set, either standalone or as tracked experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from askfolio.functions.citations import context_text
from askfolio.models.configured import get_configured_chat, get_configured_embedder
from askfolio.models.offline import ExcerptChat, HashingEmbedder
from askfolio.operators.answering import named_sources
from askfolio.plans import assistants, experiments
from askfolio.plans.assistants import Assistant, Models
from askfolio.plans.experiments import Experiment
from askfolio.settings import QaSettings
from askfolio.sources.datasets import read_dataset
from askfolio.sources.run_store import RunStore
from askfolio.workspace import new_scratch_path

SAVED_SETTINGS = QaSettings(chunk_size=500, chunk_overlap=10, num_chunks=3)
SWEEP_SETTINGS = (
    QaSettings(900, 300, 4),
    QaSettings(900, 300, 3),
    QaSettings(500, 10, 4),
)
HIGH_DIM_SHORT_REPLY_MODELS = Models(
    HashingEmbedder(dimension=128), ExcerptChat(reply_tokens=20)
)
CANDIDATE_EXPERIMENTS = {
    "1": Experiment(QaSettings(900, 300, 4)),
    "2": Experiment(QaSettings(500, 10, 3), HIGH_DIM_SHORT_REPLY_MODELS),
    "3": Experiment(QaSettings(500, 10, 4)),
    "4": Experiment(QaSettings(900, 300, 3), HIGH_DIM_SHORT_REPLY_MODELS),
}


def _load_documents_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    documents = read_dataset(spark, data_dir, "policy_documents")
    return documents, read_dataset(spark, data_dir, "eval_questions")


def _create_run_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, new_scratch_path(spark, "runs"))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each test question from its four nearest chunks and list them as sources."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    answers = Assistant.build(documents, new_scratch_path(spark, "index")).answer(
        test_set
    )
    context_col = when(isnotnull("inputs"), context_text(col("context.chunk_text")))
    return answers.withColumns(named_sources(col("context"))).select(
        "question_id", "inputs", "sources", context_col.alias("context"), "answer"
    )


def answer_with_hosted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the test set with hosted models, which must be configured on the Spark session."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    models = Models(get_configured_embedder(spark), get_configured_chat(spark))
    assistant = Assistant.build(
        documents, new_scratch_path(spark, "index"), models=models
    )
    answers = assistant.answer(
        test_set.select("question_id", "inputs"), cite=named_sources
    )
    return answers.withColumn("chat_model", lit(models.chat.name))


def answer_from_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an assistant, reload it from its run id alone, and use it to answer the test set."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    store = _create_run_store(spark)
    assistant = Assistant.load(
        store, assistants.save_run(documents, store, SAVED_SETTINGS)
    )
    settings_cols = [
        lit(getattr(assistant.settings, name)).alias(name)
        for name in ("chunk_size", "chunk_overlap", "num_chunks")
    ]
    answers = assistant.answer(test_set, cite=named_sources)
    return answers.select("question_id", *settings_cols, "sources", "answer")


def answer_from_pdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the test set directly from the raw PDF files and score the answers with the judge."""
    files = read_dataset(spark, data_dir, "pdf_files")
    test_set = read_dataset(spark, data_dir, "eval_questions")
    scored = experiments.answer_from_files(
        files, test_set, new_scratch_path(spark, "stages")
    )
    return scored.withColumns(named_sources(col("context"))).select(
        "question_id", "sources", "answer", "answer_similarity"
    )


def deploy_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a new assistant with the best past run's settings and answer the test set."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    runs = read_dataset(spark, data_dir, "experiment_runs")
    calls = read_dataset(spark, data_dir, "run_calls")
    store = _create_run_store(spark)
    run_id = assistants.deploy_best_run(runs, calls, documents, store)
    if run_id is None:
        schema = (
            "question_id bigint, run_id string, sources array<string>, answer string"
        )
        return spark.createDataFrame([], schema)
    answers = assistants.load_deployment(store).answer(test_set, cite=named_sources)
    return answers.select(
        "question_id", lit(run_id).alias("run_id"), "sources", "answer"
    )


def deploy_sweep_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the best of four logged runs with its own models and answer the test set."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    store = _create_run_store(spark)
    experiments.run_experiments(documents, test_set, store, CANDIDATE_EXPERIMENTS)
    if assistants.deploy_best_logged_run(store) is None:
        schema = """question_id bigint, run_no int, mean_answer_similarity double,
            sources array<string>, answer string"""
        return spark.createDataFrame([], schema)
    best_run = store.deployment.read().first()
    answers = assistants.load_deployment(store).answer(test_set, cite=named_sources)
    return answers.select(
        "question_id",
        lit(int(best_run.run_id)).alias("run_no"),
        lit(best_run.value).alias("mean_answer_similarity"),
        "sources",
        "answer",
    )


def run_qa_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end experiment with the default settings and return its logged metrics."""
    store = _create_run_store(spark)
    run_id = experiments.run_qa_experiment(
        *_load_documents_and_test_set(spark, data_dir), store
    )
    return store.metrics_of([run_id]).drop("run_id")


def sweep_qa_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment with three retrieval configurations and compare the results."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    store = _create_run_store(spark)
    run_ids = experiments.sweep_settings(documents, test_set, store, SWEEP_SETTINGS)
    return experiments.compare_experiments(store, run_ids).drop("run_id")


def tune_chunk_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune chunk size by hill climbing from 900; return the evaluated sizes and the chosen one."""
    documents, test_set = _load_documents_and_test_set(spark, data_dir)
    return experiments.tune_chunk_size(
        documents, test_set, _create_run_store(spark), "chunk-size"
    )
