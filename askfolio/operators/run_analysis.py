"""Compare past runs by their settings and the judge scores in their call log."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from askfolio.functions.judge_replies import SCORES
from askfolio.functions.numbers import magnitude_band, plain_decimal
from askfolio.operators.call_log import get_call_outcomes
from askfolio.operators.rows import get_top_n_rows
from askfolio.operators.running import time_buckets, with_running_aggregates
from askfolio.partitioning import salted_join
from askfolio.session import ship_package
from askfolio.settings import LOGGED_SETTINGS
from askfolio.workspace import materialize

IS_FINISHED_QA = "task = 'qa' AND status = 'FINISHED'"
COMPARED_SETTINGS = tuple(
    name for name in LOGGED_SETTINGS["qa"] if name != "system_prompt"
)

_RUN_COUNTS = {
    "calls": "count(*)",
    "failed": "count_if(failed)",
    "scored": "count(score)",
    "score_sum": "sum(score)",
    "score_squares": "sum(score * score)",
    "targets": "count(matched)",
    "matches": "count_if(matched)",
}


def _settings_as_text(names: Sequence[str]) -> Column:
    string_values = [
        plain_decimal(col(name)) if name == "temperature" else col(name).cast("string")
        for name in names
    ]
    return map_from_arrays(lit(list(names)), array(*string_values))


def unpivot_run_params(runs: DataFrame) -> DataFrame:
    """Unpivot each run's non-null task settings into ``run_id``, ``key`` and ``value`` rows."""
    settings_maps = [
        when(col("task") == task, _settings_as_text(names))
        for task, names in LOGGED_SETTINGS.items()
    ]
    entries = explode(coalesce(*settings_maps)).alias("key", "value")
    return runs.select("run_id", entries).filter("value IS NOT NULL")


def aggregate_run_totals(outcomes: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute per-run counts, sums and any extra aggregates over deduplicated call outcomes."""
    aggregates = [expr(sql).alias(name) for name, sql in _RUN_COUNTS.items()]
    last_called_at = F.max("called_at").alias("last_called_at")
    return outcomes.groupBy("run_id").agg(
        *aggregates, last_called_at, *extra_aggregates
    )


def with_run_rates(totals: DataFrame) -> DataFrame:
    """Add ``mean_answer_similarity`` and ``exact_match`` to :func:`aggregate_run_totals` output."""
    return totals.withColumns(
        {
            "mean_answer_similarity": try_divide("score_sum", "scored"),
            "exact_match": try_divide("matches", "targets"),
        }
    )


def compute_run_scores(calls: DataFrame) -> DataFrame:
    return with_run_rates(aggregate_run_totals(get_call_outcomes(calls)))


def compare_runs(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all QA runs with their scores and their rank (``place``) within the experiment."""
    scored_df = (
        runs.filter("task = 'qa'")
        # Materialize the scores, which are used twice, to avoid scanning the call log twice.
        .join(materialize(compute_run_scores(calls), "scores"), "run_id", "left")
        .fillna(0, ["calls", "scored"])
        .withColumn("_deficit", -col("mean_answer_similarity"))
    )
    ranks_df = with_running_aggregates(
        scored_df.groupBy("experiment_id", "_deficit").agg(
            F.count("_deficit").alias("tied")
        ),
        ["experiment_id"],
        ["_deficit"],
        [magnitude_band(col("_deficit"))],
        sums={"ahead": col("tied")},
    ).selectExpr("experiment_id", "_deficit", "int(ahead + 1) AS place")
    return scored_df.join(ranks_df, ["experiment_id", "_deficit"], "left").drop(
        "_deficit"
    )


def get_candidate_runs(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the finished QA runs that have at least one scored call, with their scores."""
    return runs.filter(IS_FINISHED_QA).join(
        compute_run_scores(calls).filter("scored > 0"), "run_id"
    )


def get_best_runs(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each experiment's candidate with the highest mean score; ties go to the lowest ID."""
    sort_key = struct(
        (-col("mean_answer_similarity")).alias("deficit"), "run_id", "scored"
    )
    return (
        get_candidate_runs(runs, calls)
        .groupBy("experiment_id")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("candidates"))
        .selectExpr(
            "experiment_id",
            "best.run_id",
            "-best.deficit AS mean_answer_similarity",
            "best.scored",
            "candidates",
        )
    )


def compute_setting_effects(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the score mean and variance across finished QA runs, per setting and value."""
    return (
        runs.filter(IS_FINISHED_QA)
        .join(compute_run_scores(calls), "run_id", "left")
        .select(
            "*", explode(_settings_as_text(COMPARED_SETTINGS)).alias("setting", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("setting", "value")
        .agg(
            expr("count(*) AS runs"),
            expr("coalesce(sum(scored), 0) AS scored"),
            expr("try_divide(sum(score_sum), sum(scored)) AS mean_score"),
            expr("try_divide(sum(score_squares), sum(scored)) AS mean_square"),
        )
        .withColumn("score_variance", expr("mean_square - mean_score * mean_score"))
        .drop("mean_square")
    )


def _aggregate_question_scores(calls: DataFrame) -> DataFrame:
    return (
        get_call_outcomes(calls)
        .filter("inputs IS NOT NULL AND score IS NOT NULL")
        .groupBy("run_id", "inputs")
        .agg(
            F.count("*").alias("scored"),
            F.sum("score").alias("score_sum"),
            F.max("score").alias("best_score"),
        )
    )


def find_run_regressions(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare each finished run with the previous run on the questions scored in both."""
    run_pairs = (
        with_running_aggregates(
            runs.filter(IS_FINISHED_QA),
            ["experiment_id"],
            ["started_at", "run_id"],
            time_buckets("started_at"),
            maxima={"previous": struct("started_at", "run_id")},
        )
        .filter("previous IS NOT NULL")
        .selectExpr("run_id", "previous.run_id AS previous_run_id")
    )
    run_pairs = materialize(run_pairs, "successions")
    pair_keys = ["run_id", "previous_run_id"]
    means = _aggregate_question_scores(calls).selectExpr(
        "run_id", "inputs", "score_sum / scored AS after"
    )
    totals = (
        pair_question_scores(run_pairs, materialize(means, "means"))
        .groupBy(*pair_keys)
        .agg(
            expr("count(*) AS paired"),
            expr("count_if(after > before) AS better"),
            expr("count_if(after < before) AS worse"),
            expr("avg(before) AS mean_before"),
            expr("avg(after) AS mean_after"),
        )
    )
    return run_pairs.join(totals, pair_keys, "left").fillna(
        0, ["paired", "better", "worse"]
    )


def pair_question_scores(run_pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` scores for questions shared by a run and the previous run.

    The join is salted to avoid skew, since all questions of a large run match the same row of
    ``run_pairs``.
    """
    pairs_with_counts = run_pairs.join(means.groupBy("run_id").count(), "run_id")
    current_df = salted_join(
        means, materialize(pairs_with_counts, "sized"), "run_id", "count", "inner"
    )
    previous_df = means.selectExpr(
        "run_id AS previous_run_id", "inputs", "after AS before"
    )
    return current_df.join(previous_df, ["previous_run_id", "inputs"])


def find_hardest_questions(
    runs: DataFrame, calls: DataFrame, count: int = 5
) -> DataFrame:
    """Return each experiment's ``count`` questions with the lowest mean score across its runs."""
    questions = (
        _aggregate_question_scores(calls)
        .join(runs.select("run_id", "experiment_id"), "run_id")
        .groupBy("experiment_id", "inputs")
        .agg(
            expr("sum(scored) AS scored"),
            expr("count(*) AS runs"),
            expr("sum(score_sum) / sum(scored) AS mean_score"),
            expr("max(best_score) AS best_score"),
        )
    )
    return get_top_n_rows(
        questions, ["experiment_id"], ["mean_score", desc("scored"), "inputs"], count
    )


def bootstrap_score_intervals(
    calls: DataFrame, confidence_level: float = 0.95, num_resamples: int = 3000
) -> DataFrame:
    """Compute a bootstrap confidence interval (``low``, ``high``) for each run's mean score.

    Scores take five values, so each resample is one multinomial draw from the run's score
    histogram, and its cost is independent of the run size. The histogram also seeds the RNG.
    """
    ship_package(calls.sparkSession)
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(counts: tuple[int, ...]) -> np.ndarray:
        sample_size = sum(counts)
        draws = np.random.default_rng(counts).multinomial(
            sample_size, np.divide(counts, sample_size), num_resamples
        )
        return (
            np.quantile(draws @ SCORES, quantiles, method="inverted_cdf") / sample_size
        )

    @arrow_udf("array<double>")
    def bootstrap(column: pa.Array) -> pa.Array:
        histograms = [tuple(counts) for counts in column.to_pylist()]
        intervals = {counts: compute_interval(counts) for counts in set(histograms)}
        return pa.array(
            [intervals[counts] for counts in histograms], pa.list_(pa.float64())
        )

    histogram = array(*(count_if(col("score") == score) for score in SCORES))
    return (
        get_call_outcomes(calls)
        .filter("score IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("scored"),
            avg("score").alias("mean_score"),
            histogram.alias("histogram"),
        )
        .withColumn("bounds", bootstrap("histogram"))
        .selectExpr(
            "run_id", "scored", "mean_score", "bounds[0] AS low", "bounds[1] AS high"
        )
    )
