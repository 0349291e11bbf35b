"""Train lightweight Spark ML scoring models on judge scores and user votes."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from askfolio.functions.judge_replies import SCORES
from askfolio.operators.features import (
    FEATURES,
    build_judge_examples,
    build_vote_examples,
)
from askfolio.sources.files import write_json
from askfolio.workspace import materialize

log = logging.getLogger(__name__)

_ESTIMATOR_COLUMNS = {
    "featuresCol": "vector",
    "labelCol": "target",
    "weightCol": "weight",
}
_PRIOR_WEIGHT = 0.001
# Gradients are summed in nondeterministic task order, which affects a prediction's last digits.
_DECIMALS = 6


class TrainingResult(NamedTuple):
    predictions: DataFrame
    held_out: dict[str, float | None]
    """Evaluation metrics on the labelled held-out rows. Also saved alongside the model."""


def train_similarity_judge(calls: DataFrame, model_folder: str) -> TrainingResult:
    """Regress the logged judge scores on text overlap and return a ``predicted`` score per call."""
    min_score, max_score = min(SCORES), max(SCORES)
    examples = _materialize_examples(build_judge_examples(calls))
    train_df = _build_training_set(examples, min_score, max_score)
    LinearRegression(solver="normal", regParam=0.01, **_ESTIMATOR_COLUMNS).fit(
        train_df
    ).save(model_folder)
    scored = LinearRegressionModel.load(model_folder).transform(examples)
    predicted_expr = f"round(least(greatest(prediction, {min_score}), {max_score}), {_DECIMALS}) AS predicted"
    predictions = scored.selectExpr("call_id", "held_out", "label", predicted_expr)
    metrics = predictions.filter("held_out AND label IS NOT NULL").selectExpr(
        "count(*) AS rows",
        "sqrt(avg(pow(predicted - label, 2))) AS rmse",
        "stddev_pop(label) AS rmse_of_best_constant",
    )
    return _save_training_result(predictions, metrics.first().asDict(), model_folder)


def train_vote_model(events: DataFrame, model_folder: str) -> TrainingResult:
    """Train a classifier on user votes and return a ``like_probability`` per answered message."""
    examples = _materialize_examples(build_vote_examples(events))
    train_df = _build_training_set(examples, 0, 1)
    LogisticRegression(regParam=0.01, tol=1e-4, **_ESTIMATOR_COLUMNS).fit(
        train_df
    ).save(model_folder)
    scored = LogisticRegressionModel.load(model_folder).transform(examples)
    probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    scored = scored.withColumn("like_probability", probability)
    held_out_df = scored.filter("held_out AND label IS NOT NULL")
    row_count, like_count = held_out_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="like_probability", labelCol="target"
    )
    metrics = {
        "rows": row_count,
        "roc_area": (
            evaluator.evaluate(held_out_df) if 0 < like_count < row_count else None
        ),
    }
    predictions = scored.select("event_id", "held_out", "label", "like_probability")
    return _save_training_result(predictions, metrics, model_folder)


def _materialize_examples(examples: DataFrame) -> DataFrame:
    return materialize(examples, "examples").withColumns(
        {
            "vector": array_to_vector(col("features")),
            "target": col("label").cast("double"),
        }
    )


def _build_training_set(
    examples: DataFrame, min_label: int, max_label: int
) -> DataFrame:
    """Return the labelled training rows plus a low-weight prior row for the min and max labels.

    The prior ensures a model can be fitted even when labels are missing or all identical.
    """
    labelled = examples.filter("NOT held_out AND label IS NOT NULL")
    prior = examples.sparkSession.range(
        min_label, max_label + 1, max_label - min_label, 1
    ).select(
        array_to_vector(array_repeat(lit(0.0), len(FEATURES))).alias("vector"),
        col("id").cast("double").alias("target"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return labelled.select("vector", "target", lit(1.0).alias("weight")).unionByName(
        prior
    )


def _save_training_result(
    predictions: DataFrame, metrics: dict[str, float | None], folder: str
) -> TrainingResult:
    log.info("held-out quality of %s: %s", folder, metrics)
    write_json(predictions.sparkSession, f"{folder}/held_out.json", metrics)
    return TrainingResult(predictions, metrics)
