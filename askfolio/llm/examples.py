"""Training example sampling and holdout fold assignment for the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from askfolio.llm.corpus import text_or_empty


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, or null for a null ID."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to ``max_ids`` documents as ``text``, ``label`` and a deterministic hash, ``draw``.

    Null labels and labels with a null or unmatched ``doc_id`` are ignored. An ID with conflicting
    labels is labelled 1, and an ID with multiple rows uses the lexicographically greatest text.
    Null text is treated as empty.
    """
    sampled_labels_df = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_col).cast("int") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", xxhash64("doc_id").alias("draw"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
