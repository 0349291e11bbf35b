"""Numeric answer features for training lightweight scoring models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_size, col

from askfolio.functions.readability import sentence_count
from askfolio.functions.text import (
    contains_dont_know,
    offensive_share,
    intersection_size,
    token_pairs,
    tokens,
)
from askfolio.operators.call_log import MAX_ANSWER_SENTENCES
from askfolio.operators.conversations import IS_TURN
from askfolio.operators.feedback import tally_votes
from askfolio.operators.judging import parse_replies
from askfolio.partitioning import repartition_if_small

HELD_OUT_EVERY = 5

FEATURES = {
    "precision": "shared / greatest(given_words, 1)",
    "recall": "shared / greatest(wanted_words, 1)",
    "jaccard": "shared / greatest(given_words + wanted_words - shared, 1)",
    "dice": "2 * shared / greatest(given_words + wanted_words, 1)",
    "pair_precision": "shared_pairs / greatest(given_length - 1, 1)",
    "pair_recall": "shared_pairs / greatest(wanted_length - 1, 1)",
    "length": "log1p(given_length)",
    "length_gap": "abs(log1p(given_length) - log1p(wanted_length))",
    "is_empty": "double(given_length = 0)",
    "is_wordy": f"double(sentences > {MAX_ANSWER_SENTENCES})",
    "is_unsure": "double(unsure)",
    "is_rude": "double(toxicity > 0)",
}


def with_features(
    df: DataFrame, answer_col: str, reference_col: str, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` and an array of :data:`FEATURES` comparing an answer to a reference."""
    answer = col(answer_col)
    reference = col(reference_col)
    answer_tokens = tokens(answer)
    reference_tokens = tokens(reference)
    text_stats = {
        "given_length": array_size(answer_tokens),
        "wanted_length": array_size(reference_tokens),
        "given_words": array_size(array_distinct(answer_tokens)),
        "wanted_words": array_size(array_distinct(reference_tokens)),
        "shared": intersection_size(answer_tokens, reference_tokens),
        "shared_pairs": intersection_size(token_pairs(answer), token_pairs(reference)),
        "sentences": sentence_count(answer),
        "unsure": contains_dont_know(answer),
        "toxicity": offensive_share(answer),
    }
    features_expr = f"array({', '.join(FEATURES.values())}) AS features"
    return df.withColumns(text_stats).selectExpr(*keep_cols, features_expr)


def build_judge_examples(calls_df: DataFrame) -> DataFrame:
    """Build one example per call with an answer and ground truth, labelled by any judge score."""
    pairs_df = repartition_if_small(
        calls_df.filter("answer IS NOT NULL AND ground_truth IS NOT NULL"), "call_id"
    )
    labelled_df = parse_replies(pairs_df, "judge_reply").withColumnRenamed(
        "score", "label"
    )
    examples_df = with_features(
        labelled_df, "answer", "ground_truth", ["call_id", "label"]
    )
    return examples_df.dropDuplicates(["call_id"]).withColumn(
        "held_out", _held_out("call_id")
    )


def build_vote_examples(events: DataFrame) -> DataFrame:
    """Build one example per answered message, labelled by its latest vote, if any."""
    answered_df = events.filter(f"{IS_TURN} AND bot_message IS NOT NULL")
    join_keys = ["session_id", "event_id"]
    labels_df = (
        tally_votes(events)
        .select("session_id", "message_id", "liked")
        .toDF(*join_keys, "label")
    )
    return (
        with_features(
            repartition_if_small(answered_df, "event_id"),
            "bot_message",
            "user_message",
            join_keys,
        )
        .dropDuplicates(["event_id"])
        .join(labels_df, join_keys, "left")
        .withColumn("held_out", _held_out("event_id"))
    )


def _held_out(key_col: str) -> Column:
    return col(key_col) % HELD_OUT_EVERY == 0
