"""A compact binary format for a tokenised corpus.

Token ids are replaced by their frequency rank in the corpus, so the most frequent ones take one
byte in :mod:`askfolio.llm.varbyte` encoding. All integers are little-endian. A folder contains:

- ``ranking.bin``: the token id of each rank, as unsigned 32-bit integers.
- ``shards/*.svb``: blocks of documents. Read in file name order, the shards hold all documents by
  ascending ``doc_id``. A block consists of a header (``SVB1``, then the document count, token count
  and CRC-32 of the body as unsigned 32-bit integers), one entry per document (64-bit id, 8-bit null
  flag, 32-bit token count), the control bytes and the data bytes.
- ``index``: a Parquet table with each block's file, byte range and ``start``, its global token
  offset. It is written last, so its presence marks the folder as complete.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from askfolio.llm import varbyte
from askfolio.llm.batches import (
    batch_portions,
    byte_lengths,
    count_items,
    locate_file,
    prepare_workers,
    utf8_values,
)
from askfolio.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    TOKEN_DTYPE,
    Vocabulary,
    id_bytes,
)
from askfolio.operators.running import with_running_aggregates
from askfolio.partitioning import repartition_evenly
from askfolio.session import default_settings
from askfolio.sources import files
from askfolio.workspace import materialize

DEFAULT_BLOCK_TOKENS = 1 << 19

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIII")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = (
    "position long, file string, byte_offset long, n_bytes long, n_tokens long"
)
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CorruptTokenFileError(ValueError):
    """Raised when a block is truncated or fails its magic number or checksum validation."""


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    block_tokens: int = DEFAULT_BLOCK_TOKENS,
) -> None:
    """Tokenise all documents, append ``end_id`` to each, and write them to a new folder.

    A null or empty text is written as just ``end_id``. Null ids sort last, ties on id are broken
    by a hash of the text, and duplicate rows are preserved. A document longer than
    ``block_tokens`` gets its own block. Other columns are ignored, and empty input produces a
    folder with no shards.

    The folder must be on a file system accessible to both Spark and Arrow. Shard writes are atomic
    and idempotent: a shard is renamed into place once complete, and a retried task writes the same
    shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    # The sort's shuffle files are as large as the corpus and unused once tokens are materialized.
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        tokens = materialize(
            _tokenize_sorted_docs(docs, vocabulary, end_id), "tokens", "zstd"
        )

    vocab_size = max(vocabulary.codec().n_ids, end_id + 1)
    token_counts = count_items(
        tokens.select("ids"), "ids", _concat_token_ids, vocab_size
    )
    rank_to_id = np.argsort(-token_counts, kind="stable")
    files.make_folder(spark, f"{folder}/shards")
    files.write_new_file(
        spark, f"{folder}/ranking.bin", rank_to_id.astype(TOKEN_DTYPE).tobytes()
    )
    id_to_rank = spark.sparkContext.broadcast(
        np.argsort(rank_to_id).astype(TOKEN_DTYPE)
    )
    uri = files.as_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batch_portions(batches, "ids", block_tokens * TOKEN_DTYPE.itemsize)
        for run_start, run in itertools.groupby(
            _split_contiguous_runs(blocks), key=lambda pair: pair[0]
        ):
            yield _write_shard(
                uri,
                f"{run_start:016x}.svb",
                (block for _, block in run),
                id_to_rank.value,
            )

    block_metadata = materialize(
        tokens.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA), "token-blocks"
    )
    partition_id = shiftright("position", _ROW_BITS)
    index = with_running_aggregates(
        block_metadata,
        [],
        ["position"],
        [partition_id],
        sums={"start": col("n_tokens")},
    )
    index.drop("position").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and binary ``ids``."""
    prepare_workers(spark)
    uri = files.as_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate_file(uri)
        with filesystem.open_input_stream(f"{root}/ranking.bin") as stream:
            rank_to_id = np.frombuffer(stream.read(), TOKEN_DTYPE)
        for block in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/shards/{block['file']}") as shard:
                block_bytes = shard.read_at(block["n_bytes"], block["byte_offset"])
            yield decode_block(block_bytes, rank_to_id, block["start"])

    index = repartition_evenly(spark.read.parquet(f"{folder}/index"))
    return index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_block(documents: pa.RecordBatch, id_to_rank: np.ndarray) -> bytes:
    """Serialise rows of ``doc_id`` and ``ids`` as a block, replacing token ids with their ranks."""
    entries = np.zeros(len(documents), _ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0).to_numpy()
    entries["is_null"] = documents["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = byte_lengths(documents["ids"]) // TOKEN_DTYPE.itemsize
    ids = _concat_token_ids(documents)
    body = b"".join(
        part.tobytes() for part in (entries, *varbyte.encode(id_to_rank.take(ids)))
    )
    return _HEADER.pack(_MAGIC, len(entries), len(ids), zlib.crc32(body)) + body


def decode_block(
    block_bytes: bytes, rank_to_id: np.ndarray, token_offset: int = 0
) -> pa.RecordBatch:
    """Deserialise a block's documents. ``token_offset`` is the number of tokens before it."""
    if len(block_bytes) < _HEADER.size:
        raise CorruptTokenFileError("a block is cut off")
    magic, n_documents, n_tokens, checksum = _HEADER.unpack_from(block_bytes)
    body = np.frombuffer(block_bytes, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise CorruptTokenFileError("a block does not match its checksum")
    section_sizes = [
        n_documents * _ENTRY_DTYPE.itemsize,
        varbyte.count_control_bytes(n_tokens),
    ]
    entries, control, data = np.split(body, np.cumsum(section_sizes))
    entries = entries.view(_ENTRY_DTYPE)
    ids = rank_to_id.take(varbyte.decode(control, data, n_tokens))

    lengths = entries["n_tokens"].astype(np.int64)
    end_offsets = np.cumsum(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(
                entries["doc_id"].copy(), mask=entries["is_null"].copy()
            ),
            "start": token_offset + end_offsets - lengths,
            "n_tokens": lengths,
            "ids": pa.array(
                [part.tobytes() for part in np.split(ids, end_offsets[:-1])],
                pa.binary(),
            ),
        }
    )


def _tokenize_sorted_docs(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    end_token = id_bytes(end_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text", ENCODING_BATCH_BYTES):
            encoded = [
                ids + end_token
                for ids in vocabulary.codec().encode(utf8_values(chunk["text"]))
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": pa.array(encoded, pa.binary())}
            )

    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), "tie").drop("tie")
    tokens = sorted_texts.mapInArrow(tokenize_partition, "doc_id long, ids binary")
    return tokens.withColumn("position", monotonically_increasing_id())


def _concat_token_ids(documents: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(documents["ids"].to_pylist()), TOKEN_DTYPE)


def _split_contiguous_runs(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split blocks at gaps in ``position``, yielding each slice with its run's first position."""
    run_start = next_position = None
    for block in blocks:
        positions = block["position"].to_numpy()
        gap_indices = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, end in itertools.pairwise([0, *gap_indices.tolist(), len(block)]):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, block[start:end]


def _write_shard(
    uri: str, filename: str, blocks: Iterable[pa.RecordBatch], id_to_rank: np.ndarray
) -> pa.RecordBatch:
    filesystem, root = locate_file(uri)
    temp_path = f"{root}/shards/.{filename}.{uuid.uuid4().hex}"
    index_rows = []
    with filesystem.open_output_stream(temp_path) as stream:
        for block in blocks:
            block_bytes = encode_block(block, id_to_rank)
            index_rows.append(
                {
                    "position": block["position"][0].as_py(),
                    "file": filename,
                    "byte_offset": stream.tell(),
                    "n_bytes": len(block_bytes),
                    "n_tokens": int(byte_lengths(block["ids"]).sum())
                    // TOKEN_DTYPE.itemsize,
                }
            )
            stream.write(block_bytes)
    filesystem.move(temp_path, f"{root}/shards/{filename}")
    return pa.RecordBatch.from_pylist(index_rows)
