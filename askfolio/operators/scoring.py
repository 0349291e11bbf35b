"""Score answers and summaries per row, and aggregate the scores into named metrics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, when

from askfolio.functions.numbers import magnitude_band
from askfolio.functions.readability import reading_counts, reading_grades
from askfolio.functions.text import offensive_share, token_count
from askfolio.operators.judging import Judge, OverlapJudge
from askfolio.operators.running import with_running_aggregates
from askfolio.sources.replies import ReplyCache

TOXICITY_THRESHOLD = 0.5
TEXT_SCORES = ("flesch_kincaid_grade", "ari_grade", "token_count", "toxicity")
ANSWER_SCORES = ("exact_match", *TEXT_SCORES, "answer_similarity")

TextScorer = Callable[[Column], Column]
"""Scores a text column. May return any column expression, including a model-backed pandas UDF."""

PairScorer = Callable[[Column, Column], Column]
"""Scores a column of predictions against a column of targets."""


def exact_match(prediction: Column, target: Column) -> Column:
    """Return whether the texts are equal: null for a null target, else false for a null prediction."""
    return when(target.isNotNull(), prediction.eqNullSafe(target))


def with_readability(df: DataFrame, text_column: str) -> DataFrame:
    """Add both readability grades and the four counts they are computed from."""
    counts = reading_counts(col(text_column))
    return df.withColumns(counts).withColumns(reading_grades(*map(col, counts)))


def with_toxicity(
    df: DataFrame, text_column: str, scorer: TextScorer = offensive_share
) -> DataFrame:
    """Add a ``toxicity`` score and a ``toxic`` flag for scores above the threshold."""
    scored_df = df.withColumn("toxicity", scorer(col(text_column)).cast("double"))
    return scored_df.withColumn("toxic", col("toxicity") > TOXICITY_THRESHOLD)


@dataclass(frozen=True)
class Evaluator:
    """The scorers used in an evaluation. The defaults do not require a model."""

    judge: Judge = OverlapJudge()
    count_tokens: TextScorer = token_count
    toxicity: TextScorer = offensive_share
    extra_metrics: Mapping[str, PairScorer] = field(default_factory=dict)

    @property
    def answer_scores(self) -> tuple[str, ...]:
        return (*ANSWER_SCORES, *self.extra_metrics)

    def keeping(self, cache: ReplyCache) -> Self:
        """Return a copy of this evaluator whose judge caches its replies in ``cache``."""
        return replace(self, judge=self.judge.keeping(cache))

    def score_texts(self, df: DataFrame, prediction: str) -> DataFrame:
        """Add the reference-free scores: readability grades, token count and toxicity."""
        text = col(prediction)
        counts = {f"_{name}": count for name, count in reading_counts(text).items()}
        scores = reading_grades(*map(col, counts)) | {
            "token_count": self.count_tokens(text).cast("long"),
            "toxicity": self.toxicity(text).cast("double"),
        }
        return df.withColumns(counts).withColumns(scores).drop(*counts)

    def score_answers(
        self, df: DataFrame, prediction: str = "answer", target: str = "ground_truth"
    ) -> DataFrame:
        """Add the text scores, ``exact_match``, ``answer_similarity`` and the extra metrics."""
        predicted = col(prediction)
        expected = col(target)
        scorers = {"exact_match": exact_match, **self.extra_metrics}
        judged_df = self.judge.rate(df, predicted, expected)
        return (
            self.score_texts(judged_df, prediction)
            .withColumnRenamed("judge_score", "answer_similarity")
            .withColumns(
                {name: scorer(predicted, expected) for name, scorer in scorers.items()}
            )
        )


def with_blank_row(scored_df: DataFrame) -> DataFrame:
    """Append an all-null row so that empty input yields null metrics. It affects no metric."""
    null_row = scored_df.sparkSession.range(0, 1, 1, 1).select()
    return scored_df.unionByName(null_row, allowMissingColumns=True)


def summarize_scores(
    scored_df: DataFrame, keys: Sequence[str], score_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each group's score columns into ``metric`` and ``value`` rows.

    Each score yields ``<score>/v1/mean``, ``variance`` (population) and ``p90`` (exact,
    interpolated); ``exact_match`` yields only its mean. ``toxicity/v1/ratio`` is the fraction of
    toxic rows and ``mean_answer_similarity`` is an alias for the judge's mean. Nulls are ignored.

    Spark's built-in ``percentile`` collects all of a group's values in one task. Here they are
    counted and ranked in buckets instead, so the data can be arbitrarily skewed toward one run.
    """
    values_df = scored_df.select(
        *keys, *(col(name).cast("double").alias(name) for name in score_columns)
    )
    if not keys:
        values_df = with_blank_row(values_df)
    histogram_df = (
        values_df.unpivot(list(keys), list(score_columns), "score", "x")
        .groupBy(*keys, "score", "x")
        .agg(F.count("x").alias("times"))
    )
    ranked_df = with_running_aggregates(
        histogram_df,
        [*keys, "score"],
        ["x"],
        [magnitude_band(col("x"))],
        sums={"below": col("times")},
        totals={"n": col("times"), "total": expr("times * x")},
    ).withColumn("position", expr("0.9D * (n - 1)"))
    stats_df = ranked_df.groupBy(*keys, "score").agg(
        expr("try_divide(max(total), max(n)) AS mean"),
        expr(
            "try_divide(sum(times * pow(x - try_divide(total, n), 2)), max(n)) AS spread"
        ),
        expr("min(x) = max(x) AS constant"),
        expr("max(IF(below <= floor(position), x, NULL)) AS lower"),
        expr("max(IF(below <= ceil(position), x, NULL)) AS upper"),
        expr("max(position - floor(position)) AS weight"),
        expr(
            f"try_divide(sum(IF(x > {TOXICITY_THRESHOLD}, times, 0)), max(n)) AS ratio"
        ),
    )
    metrics_expr = """stack(
        5,
        score || '/v1/mean', mean,
        IF(score = 'exact_match', NULL, score || '/v1/variance'), IF(constant, 0, spread),
        IF(score = 'exact_match', NULL, score || '/v1/p90'), lower + weight * (upper - lower),
        IF(score = 'toxicity', 'toxicity/v1/ratio', NULL), ratio,
        IF(score = 'answer_similarity', 'mean_answer_similarity', NULL), mean
    ) AS (metric, value)"""
    return stats_df.select(*keys, expr(metrics_expr)).where("metric IS NOT NULL")


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count ``n`` and approximate ``p50`` and ``p90`` per group and measure."""
    values_df = df.select(
        *keys, *(col(name).cast("double").alias(name) for name in measures)
    )
    quantiles = percentile_approx("x", [0.5, 0.9], round(1 / relative_error))
    return (
        values_df.unpivot(list(keys), list(measures), "measure", "x")
        .groupBy(*keys, "measure")
        .agg(
            F.count("x").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
        )
    )
