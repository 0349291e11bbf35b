"""Model-based quality scoring: train a byte-level network on labels and score the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, octet_length

from askfolio.llm.batches import portions, prepare_workers, utf8_values
from askfolio.llm.byte_network import ByteNetwork, train_network
from askfolio.llm.corpus import repartition_small_input
from askfolio.llm.examples import sample_labelled_documents
from askfolio.workspace import materialize

DEFAULT_MAX_EXAMPLES = 10_000
DEFAULT_MAX_EXAMPLE_BYTES = 32 << 20
DEFAULT_STEPS = 400


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    max_example_bytes: int = DEFAULT_MAX_EXAMPLE_BYTES,
    steps: int = DEFAULT_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on a reproducible random sample of untruncated labelled documents.

    If there are no usable labels, the model scores every text as 0.5.

    Args:
        labels: Rows of ``doc_id`` and ``quality``; see :func:`examples.sample_labelled_documents`.
        max_examples: Maximum number of documents in the sample.
        max_example_bytes: Maximum total text size of the sample, which is held in driver memory.
        steps: Number of gradient steps.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, "quality", max_examples),
        "quality-examples",
    )
    remaining_bytes = max_example_bytes
    sample_keys = []
    for sample_key, text_bytes in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        if text_bytes <= remaining_bytes:
            sample_keys.append(sample_key)
            remaining_bytes -= text_bytes
    selected_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    examples = sample.join(broadcast(selected_keys), "draw").toArrow().sort_by("draw")
    return train_network(
        utf8_values(examples["text"]), examples["label"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, output_col: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability (0 to 1) that each text is high quality.

    The score depends only on the full, untruncated text, so identical texts and duplicate rows get
    the same score and other columns have no effect. Null text is scored as an empty string. Empty
    input returns an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [network.predict(utf8_values(chunk)) for chunk in portions(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    prepare_workers(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer never duplicates the call into a filter.
    return repartition_small_input(docs).withColumn(
        output_col, score.asNondeterministic()("text")
    )
