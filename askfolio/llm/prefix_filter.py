"""Exact prefix filtering that splits a large candidate group by its rarest shared passages.

A *passage* is the set of all shingles that occur in exactly the same texts of a group. Each text's
passages are ordered from rarest to most common. Two similar texts have few shingles before their
first shared passage, so comparing their prefixes is sufficient (Xiao et al., 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, lit, struct, xxhash64

from askfolio.llm.batches import batch_portions
from askfolio.llm.shingles import Shingles
from askfolio.llm.skew import with_group_aggregates
from askfolio.workspace import materialize


def explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per distinct hashed ``shingle``, keeping the other columns."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text"):
            shingle_sets = Shingles(chunk["text"], shingle_words).hashed_sets()
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
            )
            shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
            yield chunk.drop_columns(["text"]).take(row_indices).append_column(
                "shingle", shingles
            )

    schema = texts.drop("text").withColumn("shingle", lit(None).cast("long")).schema
    return texts.mapInArrow(explode_batches, schema)


def group_by_rare_passages(
    members: DataFrame, shingle_words: int, threshold_ratio: tuple[int, int]
) -> DataFrame:
    """Return ``leader``, ``node`` and ``passage`` rows for members with ``component`` and ``text``.

    Two nodes with the same leader are guaranteed to share a passage if they are in different
    components and their Jaccard similarity is at least ``threshold_ratio``.
    """
    numerator, denominator = threshold_ratio
    shingles = explode_shingles(
        members.select("leader", "node", "component", "text"), shingle_words
    )
    shingles = with_group_aggregates(
        materialize(shingles, "shingles").withColumn(
            "key", struct("leader", "shingle")
        ),
        "key",
        "node",
        holders=(F.sum, lit(1)),
        passage=(bit_xor, xxhash64("leader", "node")),
        first_component=(F.min, "component"),
        last_component=(F.max, "component"),
    )
    is_shared = expr("first_component != last_component AS is_shared")
    node_window = Window.partitionBy("leader", "node")
    suffix_window = node_window.orderBy(desc("is_shared"), desc("holders"), "passage")
    passages = shingles.groupBy(
        "leader", "node", "passage", "holders", is_shared
    ).count()
    with_sizes = passages.withColumns(
        {
            "size": F.sum("count").over(node_window),
            "rest": F.sum("count").over(suffix_window),
        }
    )
    scaled_max_overlap = col("rest") * denominator
    prefixes = with_sizes.filter(
        col("is_shared") & (scaled_max_overlap >= col("size") * numerator)
    )

    # Positional filter: the other text's shingles before the passage add to the union only.
    min_offset = (F.min, col("size") - col("rest"))
    with_offsets = with_group_aggregates(
        materialize(prefixes, "prefixes"), "passage", "node", least=min_offset
    )
    candidates = with_offsets.filter(
        scaled_max_overlap >= (col("size") + col("least")) * numerator
    )
    return candidates.select("leader", "node", "passage")
