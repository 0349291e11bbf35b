"""A toxicity classifier that is robust to obfuscated spelling.

Texts are first normalised by :mod:`askfolio.llm.deobfuscation`, using a character model trained on
the whole corpus. Each word is weighted by how confidently the labelled examples associate one of
its cues (see :mod:`askfolio.llm.cues`) with toxic documents. A logistic regression combines a
text's highest-weighted words, so a single insult is not diluted in a long text, and a long clean
text does not accumulate a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    zeroifnull,
)

from askfolio.llm import deobfuscation
from askfolio.llm.batches import batch_portions, count_items, portions
from askfolio.llm.corpus import repartition_small_input
from askfolio.llm.cues import N_FEATURES, CueWeightTable, HashedWords
from askfolio.llm.deobfuscation import CharacterModel, encode_texts, encode_sections
from askfolio.llm.examples import sample_labelled_documents, sigmoid
from askfolio.workspace import materialize

DEFAULT_MAX_EXAMPLES = 20_000
DEFAULT_THRESHOLD = 0.5

_L2_PENALTY = 0.1
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast character model (2 MB), broadcast cue weights and regression coefficients."""

    characters: Broadcast
    cues: Broadcast
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            chunk_features = (
                self.features(chunk.to_pylist()) for chunk in portions(texts)
            )
            features = [np.zeros((0, N_FEATURES)), *chunk_features]
            return pa.array(
                sigmoid((np.concatenate(features) * self.weights).sum(axis=1))
            )

        # Marked nondeterministic so that the optimizer never duplicates the UDF call into a filter.
        return score.asNondeterministic()(text)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Compute regression features for a batch of short texts or a single text of any length."""
        deobfuscated = self.characters.value.restore(encode_sections(texts))
        if len(texts) == 1:
            return self.cues.value.features_of_one(deobfuscated)
        return self.cues.value.features(np.concatenate(list(deobfuscated)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = DEFAULT_MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a labelled sample.

    If the sample has only one class, the model always predicts that class. If the sample is empty,
    it always predicts clean.

    Args:
        labels: Rows of ``doc_id`` and ``toxic``; see :func:`examples.sample_labelled_documents`.
        max_examples: Maximum number of labelled documents to train on.
    """
    sc = docs.sparkSession.sparkContext
    character_model = train_character_model(docs)
    sample = sample_labelled_documents(docs, labels, "toxic", max_examples)
    sample = sample.select(
        deobfuscate_text("text", character_model).alias("text"), "label"
    )
    sample = materialize(sample, "toxicity-examples")
    prior = sample.agg((zeroifnull(F.sum("label")) + 1) / (count("*") + 2)).first()[0]
    cues, toxic_counts, clean_counts = _count_toxic_cues(sample, prior)

    # Subtract each example's own contribution from the cue counts to avoid target leakage.
    leave_one_out_tables = sc.broadcast(
        [
            CueWeightTable(cues, toxic_counts, clean_counts - 1, prior),
            CueWeightTable(cues, toxic_counts - 1, clean_counts, prior),
        ]
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text"):
            for label, table in enumerate(leave_one_out_tables.value):
                texts = chunk["text"].filter(chunk["label"].to_numpy() == label)
                rows = [
                    [*row, label]
                    for row in table.features(encode_texts(texts.to_pylist()))
                ]
                yield pa.record_batch(
                    {"example": pa.array(rows, pa.list_(pa.float64()))}
                )

    examples = sample.mapInArrow(extract_features, "example array<double>").collect()
    leave_one_out_tables.unpersist()
    training_data = np.reshape(
        sorted(row.example for row in examples), (-1, N_FEATURES + 1)
    )
    cue_table = sc.broadcast(CueWeightTable(cues, toxic_counts, clean_counts, prior))
    return ToxicityModel(
        character_model,
        cue_table,
        _fit_logistic_regression(training_data[:, :-1], training_data[:, -1]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability, from 0 to 1, that each text is toxic.

    The score depends only on the full text, so identical texts and duplicate rows get the same
    score regardless of other columns. A null text is scored as an empty string. Very long texts are
    deobfuscated and scored in chunks of a million characters, which does not affect the result.
    Empty input produces an empty result.
    """
    return repartition_small_input(docs).withColumn(output_col, model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below the threshold, with columns unchanged."""
    return repartition_small_input(docs).filter(model.score("text") < threshold)


def train_character_model(docs: DataFrame) -> Broadcast:
    """Count character n-grams in all texts and broadcast the resulting :class:`CharacterModel`."""

    def extract_ngram_ids(chunk: pa.RecordBatch) -> np.ndarray:
        return deobfuscation.character_ngram_ids(
            encode_sections(chunk["text"].to_pylist())
        )

    counts = count_items(
        repartition_small_input(docs.select("text")),
        "text",
        extract_ngram_ids,
        deobfuscation.N_GRAMS,
    )
    return docs.sparkSession.sparkContext.broadcast(CharacterModel(counts))


def deobfuscate_text(text: Column | str, character_model: Broadcast) -> Column:
    """Lower-case and deobfuscate a text column. Nulls become empty strings."""

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        restored_chunks = (
            character_model.value.restore_texts(chunk.to_pylist())
            for chunk in portions(texts)
        )
        return pa.array(
            [text for chunk in restored_chunks for text in chunk], pa.string()
        )

    return restore(text)


def _count_toxic_cues(
    sample: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cues associated with toxicity, and their toxic and clean counts in the sample.

    Toxic occurrences are deduplicated by context (the two surrounding words), so that duplicates of
    one toxic document do not make all its rare words look toxic.
    """

    def extract_cue_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text"):
            doc_indices, cues, contexts = HashedWords(
                encode_texts(chunk["text"].to_pylist())
            ).first_uses()
            is_clean = chunk["label"].to_numpy()[doc_indices] == 0
            contexts = pa.array(contexts.view(np.int64), mask=is_clean)
            yield pa.record_batch(
                {"cue": cues.view(np.int64), "toxic_context": contexts}
            )

    counts = (
        sample.mapInArrow(extract_cue_occurrences, "cue long, toxic_context long")
        .groupBy("cue")
        .agg(
            count_distinct("toxic_context").alias("toxic"),
            count_if(isnull("toxic_context")).alias("clean"),
        )
        .filter(
            (col("toxic") > 1) & (col("toxic") * (1 - prior) > col("clean") * prior)
        )
        .toArrow()
    )
    cues, toxic_counts, clean_counts = (column.to_numpy() for column in counts.columns)
    return cues.view(np.uint64), toxic_counts, clean_counts


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method, L2-regularising all but the intercept."""
    weights = np.zeros(N_FEATURES)
    if labels.all() or not labels.any():
        weights[0] = np.inf if labels.any() else -np.inf
        return weights
    penalty = np.diag([1e-6] + [_L2_PENALTY] * (N_FEATURES - 1))
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + penalty @ weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights
