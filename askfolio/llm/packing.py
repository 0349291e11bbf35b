"""Pack documents into training sequences with minimal padding.

Only a histogram of piece lengths is collected to the driver. :mod:`askfolio.llm.cutting_stock`
turns it into packing patterns, and each piece is assigned a slot by its rank among pieces of the
same width. The token ids are materialized once and shuffled once, to join them to that layout.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from askfolio.llm.batches import batch_portions, utf8_values
from askfolio.llm.corpus import repartition_small_input
from askfolio.llm.cutting_stock import CuttingPlan, plan_bins
from askfolio.llm.skew import shuffle_partitions
from askfolio.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    TOKEN_DTYPE,
    Vocabulary,
    id_bytes,
)
from askfolio.operators.rows import hash_fraction
from askfolio.operators.running import with_running_aggregates
from askfolio.workspace import materialize


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Attributes:
        capacity: Number of tokens in a full sequence.
        max_padding: Target maximum fraction of padding tokens. Documents are split at multiples
            of the capacity; if padding exceeds this fraction, the split length is halved repeatedly.
        max_widths: Maximum number of distinct piece lengths in the linear program.
    """

    capacity: int = 2048
    max_padding: float = 0.01
    max_widths: int = 256

    def __post_init__(self):
        if self.capacity < 1 or self.max_widths < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and max_widths must be positive, max_padding not negative"
            )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and assign each token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, zero-based ``sequence_id``, ``offset`` within the sequence (with no gaps), and
    binary ``ids``. Pieces of equal width are ranked by a hash of ``doc_id`` and ``start``, which
    randomizes document order independently of the input partitioning.

    A null or empty text yields only ``end_id``, and texts are never truncated. Null and duplicate
    ids are passed through, and duplicate rows are each packed. Other columns are ignored, and
    empty input produces an empty result.
    """
    spans = materialize(
        _spans(docs, vocabulary, end_id, settings.capacity), "spans", "zstd"
    )
    histogram = np.zeros(settings.capacity + 1, np.int64)
    for length, count in spans.groupBy("span_length").count().collect():
        histogram[length] = count
    max_length, plan = choose_packing_plan(histogram, settings)

    span_offset = explode(sequence(lit(0), col("span_length") - 1, lit(max_length)))
    pieces = spans.withColumn("skipped", span_offset).select(
        "span_no",
        "skipped",
        "doc_id",
        "doc_tokens",
        (col("span_start") + col("skipped")).alias("start"),
        least(col("span_length") - col("skipped"), lit(max_length)).alias("length"),
    )
    assigned = _assign_sequences(pieces, plan).join(
        spans.select("span_no", "ids"), "span_no"
    )
    first_byte = col("skipped") * TOKEN_DTYPE.itemsize + 1
    n_bytes = col("length") * TOKEN_DTYPE.itemsize
    ids = substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    return assigned.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded binary ``ids`` and piece ``lengths``.

    A sequence is padded to the capacity unless its length is a power of two. Every piece is
    included, regardless of ``doc_id`` and without deduplication. Other columns are ignored, and
    empty input produces an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    length = aggregate("pieces.length", lit(0), lambda acc, n: acc + n.cast("int"))
    padded_length = when(bit_count(length) == 1, length).otherwise(capacity)
    padded_ids = rpad(
        concatenated_ids, padded_length * TOKEN_DTYPE.itemsize, lit(id_bytes(pad_id))
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def choose_packing_plan(
    histogram: np.ndarray, settings: PackingSettings
) -> tuple[int, CuttingPlan]:
    """Return the largest piece length with acceptable or minimal padding, and its packing plan."""
    lengths = np.arange(len(histogram))
    n_tokens = int(lengths @ histogram)
    max_length = settings.capacity
    while True:
        piece_histogram = np.zeros_like(histogram)
        np.add.at(piece_histogram, lengths % max_length, histogram)
        piece_histogram[max_length] = (lengths // max_length) @ histogram
        plan = plan_bins(piece_histogram, settings.max_widths)
        total_capacity = plan.n_bins * settings.capacity
        if total_capacity - n_tokens <= max(
            settings.max_padding * total_capacity, settings.capacity - 1
        ):
            return max_length, plan
        max_length //= 2


def _spans(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split their token ids at multiples of the capacity."""
    end_bytes = id_bytes(end_id)
    token_size = TOKEN_DTYPE.itemsize

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text", ENCODING_BATCH_BYTES):
            encoded = [
                ids + end_bytes
                for ids in vocabulary.codec().encode(utf8_values(chunk["text"]))
            ]
            spans = [
                (
                    row,
                    len(ids) // token_size,
                    offset // token_size,
                    ids[offset : offset + capacity * token_size],
                )
                for row, ids in enumerate(encoded)
                for offset in range(0, len(ids), capacity * token_size)
            ]
            row_indices, doc_tokens, starts, ids = map(pa.array, zip(*spans))
            columns = [chunk["doc_id"].take(row_indices), doc_tokens, starts, ids]
            yield pa.record_batch(
                columns, ["doc_id", "doc_tokens", "span_start", "ids"]
            )

    texts = repartition_small_input(docs.select(col("doc_id").cast("long"), "text"))
    spans = texts.mapInArrow(
        encode_batches, "doc_id long, doc_tokens long, span_start long, ids binary"
    )
    length = (octet_length("ids") / token_size).cast("long")
    return spans.withColumns(
        {"span_length": length, "span_no": monotonically_increasing_id()}
    )


def _assign_sequences(pieces: DataFrame, plan: CuttingPlan) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    width_by_length = np.repeat(plan.widths, np.diff(plan.widths, prepend=0))
    widths = from_json(lit(str(width_by_length.tolist())), "array<long>")
    hashed = pieces.withColumns(
        {
            "width": element_at(widths, col("length").cast("int")),
            "draw": hash_fraction("doc_id", "start"),
        }
    )
    order_cols = ["draw", "doc_id", "start", "length", "doc_tokens", "span_no"]
    range_buckets = [floor(col("draw") * shuffle_partitions(spark))]
    ranked = with_running_aggregates(
        hashed, ["width"], order_cols, range_buckets, sums={"rank": lit(1)}
    )

    # Safe to broadcast: each width has at most a few patterns, regardless of the number of pieces.
    assigned = ranked.join(broadcast(_build_placement_table(spark, plan)), "width")
    assigned = assigned.filter("rank >= first_rank AND rank < end_rank").withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    return assigned.withColumn(
        "offset", F.sum("length").over(sequence_window) - col("length")
    )


def _build_placement_table(spark: SparkSession, plan: CuttingPlan) -> DataFrame:
    """Map each (pattern, width) pair to a range of piece ranks and the sequences they fill."""
    piece_counts = plan.patterns * plan.uses[:, None]
    end_ranks = np.cumsum(piece_counts, axis=0)
    pattern_idx, width_idx = np.nonzero(plan.patterns)
    columns = {
        "width": plan.widths[width_idx],
        "first_rank": (end_ranks - piece_counts)[pattern_idx, width_idx],
        "end_rank": end_ranks[pattern_idx, width_idx],
        "first_sequence": (np.cumsum(plan.uses) - plan.uses)[pattern_idx],
        "per_sequence": plan.patterns[pattern_idx, width_idx],
    }
    return spark.createDataFrame(pa.table(columns))
