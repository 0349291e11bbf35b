"""Load uploaded CSV files and export test sets in the same format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from askfolio.operators.feedback import get_most_liked_answers
from askfolio.operators.scoring import Evaluator, summarize_scores
from askfolio.partitioning import is_small, repartition_evenly, repartition_if_small
from askfolio.sources import csv_uploads
from askfolio.sources.tables import Table
from askfolio.workspace import materialize


def _parse_and_report(uploads: DataFrame | str, kind: str, rejects: Table) -> DataFrame:
    if isinstance(uploads, str):
        parsed = csv_uploads.parse_folder(rejects.spark, uploads, kind)
    else:
        parsed = csv_uploads.parse_uploads(uploads.filter(col("kind") == kind))
    parsed = materialize(parsed, "records")
    rejects.overwrite(csv_uploads.rejections(parsed))
    return parsed


def load_test_sets(uploads: DataFrame | str, rejects: Table) -> DataFrame:
    """Load test set records from a DataFrame or folder, writing rejections to ``rejects``."""
    return csv_uploads.eval_records(_parse_and_report(uploads, "eval", rejects))


def load_surveys(uploads: DataFrame | str, rejects: Table) -> DataFrame:
    """Load survey records from a DataFrame or folder, writing rejections to ``rejects``."""
    return csv_uploads.survey_records(_parse_and_report(uploads, "survey", rejects))


def load_survey_responses(uploads: DataFrame, responses: Table, rejects: Table) -> None:
    """Overwrite ``responses`` with one row per response in the uploaded surveys."""
    records = load_surveys(uploads, rejects)
    responses.overwrite(
        records.select("path", "record_no", "question", inline("responses"))
    )


def calibrate_judge(
    uploads: DataFrame, evaluator: Evaluator = Evaluator()
) -> DataFrame:
    """Compute each test set's metrics by scoring its ground truth against itself.

    No model can do better, so these values are an upper bound for the judge and the other metrics.
    """
    parsed = csv_uploads.parse_uploads(uploads.filter("kind = 'eval'"))
    records = csv_uploads.eval_records(parsed, ["ground_truth"])
    # Scoring is far more expensive than parsing, so repartition first to parallelise large files.
    records = (
        repartition_if_small(records)
        if is_small(records)
        else repartition_evenly(records)
    )
    scored = evaluator.score_answers(records, prediction="ground_truth")
    scores = materialize(scored.select("path", *evaluator.answer_scores), "scores")
    return summarize_scores(scores, ["path"], evaluator.answer_scores)


def export_liked_answers(events: DataFrame, folder: str) -> DataFrame:
    """Write the most-liked chat answers to a new folder as test sets and read them back."""
    answers = get_most_liked_answers(events)
    csv_uploads.write_test_set(answers, folder)
    reloaded = csv_uploads.parse_folder(events.sparkSession, folder, "eval")
    return csv_uploads.eval_records(reloaded, answers.columns).selectExpr(
        "coalesce(collection, '') AS collection",
        "inputs",
        "ground_truth",
        "bigint(net_likes) AS net_likes",
    )
