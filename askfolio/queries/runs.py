"""Queries that compare past experiment runs."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.operators import run_analysis
from askfolio.sources.datasets import read_dataset
from askfolio.sources.run_store import RunStore
from askfolio.workspace import new_scratch_path


def _load_runs_and_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = read_dataset(spark, data_dir, "experiment_runs")
    return runs, read_dataset(spark, data_dir, "run_calls")


def log_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the parameters of every run and return them as key-value rows."""
    store = RunStore(spark, new_scratch_path(spark, "runs"))
    store.log_params(
        run_analysis.unpivot_run_params(
            read_dataset(spark, data_dir, "experiment_runs")
        )
    )
    return store.params.read()


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings, scores and rank of every question-answering run."""
    run_cols = ["run_id", "experiment_id", "status"]
    setting_cols = [
        "chunk_size",
        "chunk_overlap",
        "num_chunks",
        "chat_model",
        "temperature",
    ]
    score_cols = ["calls", "scored", "mean_answer_similarity", "exact_match", "place"]
    comparison = run_analysis.compare_runs(*_load_runs_and_calls(spark, data_dir))
    return comparison.select(*run_cols, *setting_cols, *score_cols)


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-scoring run of each experiment for deployment."""
    return run_analysis.get_best_runs(*_load_runs_and_calls(spark, data_dir))


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean judge score for each value of each setting, across all finished runs."""
    return run_analysis.compute_setting_effects(*_load_runs_and_calls(spark, data_dir))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions that improved or regressed in each run relative to the previous run."""
    return run_analysis.find_run_regressions(*_load_runs_and_calls(spark, data_dir))


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest-scoring test questions of each experiment, across its runs."""
    return run_analysis.find_hardest_questions(
        *_load_runs_and_calls(spark, data_dir)
    ).select(
        "experiment_id", "rank", "inputs", "scored", "runs", "mean_score", "best_score"
    )


def run_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's mean score, to tell gains from noise."""
    return run_analysis.bootstrap_score_intervals(
        read_dataset(spark, data_dir, "run_calls")
    )
