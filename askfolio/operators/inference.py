"""Batch inference with embedding and chat models over DataFrame columns."""

import math
import secrets
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from askfolio.models.base import ChatModel, Embedder, Message, Model, ModelSetupError
from askfolio.operators.distances import to_vector_array
from askfolio.partitioning import salted_join, repartition_evenly
from askfolio.settings import DEFAULT_MAX_OUTPUT_TOKENS, DEFAULT_TEMPERATURE
from askfolio.sources import files
from askfolio.sources.replies import (
    REPLY_CACHE_DIR_SETTING,
    ReplyCache,
    get_reply_cache,
)
from askfolio.sources.tables import Log
from askfolio.workers import portions, prepare_workers, iter_record_batches
from askfolio.workspace import materialize, new_scratch_path

ROWS_PER_TASK = 2000
TRACE_COLUMNS = ("call_id", "called_at", "latency_ms")

_CALL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "error": pa.string(),
        "call_id": pa.int64(),
        "called_at": pa.timestamp("us"),
        "latency_ms": pa.int32(),
    }
)


def iter_quota_slices(rows: DataFrame, model: Model) -> Iterator[DataFrame]:
    """Split rows into slices that are sent to the model, and their results stored, sequentially.

    A quota limits the number of concurrent tasks, so slices for a rate-limited model are sized to
    give each task about ``ROWS_PER_TASK`` rows. Any other model gets a single slice.
    """
    return (
        _materialize_slices(rows, model.max_tasks * ROWS_PER_TASK)
        if model.max_tasks
        else iter([rows])
    )


def _materialize_slices(rows: DataFrame, slice_rows: int) -> Iterator[DataFrame]:
    spark = rows.sparkSession
    rows = materialize(rows, "unsent")
    n_slices = math.ceil(rows.count() / slice_rows)
    if n_slices <= 1:
        yield rows
        return
    slices_dir = new_scratch_path(spark, "slices")
    row_id_cols = ("_metadata.file_name", "_metadata.row_index")
    sliced_df = rows.withColumn("_slice", pmod(xxhash64(*row_id_cols), lit(n_slices)))
    sliced_df.hint("rebalance", "_slice").write.parquet(
        slices_dir, partitionBy="_slice"
    )
    for name in sorted(files.list_subfolders(spark, slices_dir)):
        yield spark.read.schema(rows.schema).parquet(f"{slices_dir}/{name}")


def _with_model_calls(
    rows: DataFrame, model: Model, name: str, calls: Column
) -> DataFrame:
    """Add a column that calls a model. If rate-limited, it is materialized one slice at a time."""
    spark = rows.sparkSession
    prepare_workers(spark)
    if not model.max_tasks:
        return (rows if model.is_cheap else repartition_evenly(rows)).withColumn(
            name, calls
        )
    results = Log(spark, new_scratch_path(spark, "replies"))
    for slice_df in iter_quota_slices(rows, model):
        results.append(slice_df.repartition(model.max_tasks).withColumn(name, calls))
    return results.read()


def _with_cached_calls(
    rows: DataFrame,
    chat: ChatModel,
    request: Column,
    generate_udf: Callable[[Column], Column],
    replies: ReplyCache,
    purpose: str,
) -> DataFrame:
    """Add each row's ``_call`` from the reply cache, after sending and caching any cache misses."""
    spark = rows.sparkSession
    prepare_workers(spark)
    cache_key = replies.call_key(col("_row"), chat, col("_request"))
    keyed_df = rows.withColumns({"_row": replies.row(rows), "_request": request})
    keyed_df = materialize(keyed_df.withColumn("_call_key", cache_key), "requests")
    requests_df = keyed_df.where("_request IS NOT NULL").dropDuplicates(["_call_key"])
    requests_df = requests_df.selectExpr(
        "_call_key AS call_key", "_row AS row", "_request"
    )

    n_tasks = chat.max_tasks or spark.sparkContext.defaultParallelism
    slice_rows = replies.slice_rows or n_tasks * ROWS_PER_TASK
    for slice_df in _materialize_slices(replies.unanswered(requests_df), slice_rows):
        responses_df = slice_df.repartition(n_tasks).withColumn(
            "outcome", generate_udf(col("_request"))
        )
        replies.add(responses_df, chat, purpose)

    outcomes_df = replies.with_outcomes(
        keyed_df.groupBy(col("_call_key").alias("call_key")).count()
    )
    outcomes_df = materialize(
        outcomes_df.toDF("_call_key", "_uses", "_call"), "outcomes"
    )
    joined_df = salted_join(
        keyed_df.drop("_row", "_request"), outcomes_df, "_call_key", "_uses", "inner"
    )
    return joined_df.drop("_call_key")


def embed_text(
    rows: DataFrame, text: Column | str, embedder: Embedder, output: str = "embedding"
) -> DataFrame:
    """Add each text's embedding. Nulls are skipped and texts are deduplicated within each batch."""

    def compute_embeddings(texts: pa.Array) -> np.ndarray:
        vectors = np.asarray(embedder.embed(texts.to_pylist()), dtype=np.float32)
        if (
            vectors.shape != (len(texts), embedder.dimension)
            or not np.isfinite(vectors).all()
        ):
            raise ModelSetupError(
                f"{embedder.name} must return {embedder.dimension} finite values per text"
            )
        return vectors

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        if not len(encoded.dictionary):
            return pa.nulls(len(texts), pa.list_(pa.float32()))
        vectors = np.concatenate(
            list(map(compute_embeddings, portions(encoded.dictionary)))
        )
        return to_vector_array(vectors).take(encoded.indices)

    # Mark the UDF nondeterministic so that the optimizer never duplicates the call into a filter.
    return _with_model_calls(rows, embedder, output, embed.asNondeterministic()(text))


def generate_text(
    rows: DataFrame,
    chat: ChatModel,
    *,
    human: Column,
    system: Column | None = None,
    temperature: Column | float = DEFAULT_TEMPERATURE,
    max_tokens: Column | int = DEFAULT_MAX_OUTPUT_TOKENS,
    output: str = "reply",
    error: str = "error",
    traced: bool = False,
    replies: ReplyCache | None = None,
) -> DataFrame:
    """Add the model's reply to each row's messages, or the error message if the call failed.

    Rows with a null message are skipped and get null in both columns. Without a quota or a reply
    cache, every action on the result calls the model again.

    Args:
        traced: Also add each call's random ``call_id``, UTC ``called_at`` and ``latency_ms``.
        replies: The cache that replies are written to after each slice, so that a resumed or rerun
            job sends only uncached requests. Unless the model is cheap, it defaults to the
            directory configured in ``spark.askfolio.replies.dir``.
    """
    content_by_role = (
        {"user": human} if system is None else {"system": system, "user": human}
    )
    roles = list(content_by_role)

    def call_model(
        messages: list[Message], sampling_temperature: float, token_limit: int
    ) -> tuple[str | None, str | None]:
        try:
            reply = chat.reply(messages, sampling_temperature, token_limit)
        except (ModelSetupError, ImportError):
            raise
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"
        return (
            (reply, None)
            if isinstance(reply, str)
            else (None, "the model returned no text")
        )

    def process_request(request: dict) -> tuple:
        if any(request[role] is None for role in roles):
            return (None,) * len(_CALL_RESULT_TYPE)
        messages = [{"role": role, "content": request[role]} for role in roles]
        called_at = time.time_ns() // 1000
        start_time = time.monotonic()
        outcome = call_model(messages, request["temperature"], request["max_tokens"])
        return (
            *outcome,
            secrets.randbits(63),
            called_at,
            round(1000 * (time.monotonic() - start_time)),
        )

    @arrow_udf(from_arrow_type(_CALL_RESULT_TYPE, prefer_timestamp_ntz=True))
    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(chat.threads) as pool:
            map_fn = pool.map if chat.threads > 1 else map
            for requests in batches:
                sub_batches = iter_record_batches(requests, roles)
                results = [
                    pa.array(
                        list(map_fn(process_request, batch.to_pylist())),
                        _CALL_RESULT_TYPE,
                    )
                    for batch in sub_batches
                ]
                yield pa.chunked_array(results, _CALL_RESULT_TYPE).combine_chunks()

    request = struct(
        lit(temperature).cast("double").alias("temperature"),
        lit(max_tokens).alias("max_tokens"),
        *(content.alias(role) for role, content in content_by_role.items()),
    )
    spark = rows.sparkSession
    generate = generate.asNondeterministic()
    if replies := replies or get_reply_cache(
        spark, spark.conf.get(REPLY_CACHE_DIR_SETTING, None), chat
    ):
        has_all_messages = concat(*content_by_role.values()).isNotNull()
        results_df = _with_cached_calls(
            rows, chat, when(has_all_messages, request), generate, replies, output
        )
    else:
        results_df = _with_model_calls(rows, chat, "_call", generate(request))
    output_names = [output, error, *(TRACE_COLUMNS if traced else ())]
    columns = {
        name: col("_call")[field]
        for name, field in zip(output_names, _CALL_RESULT_TYPE.names)
    }
    return results_df.withColumns(columns).drop("_call")
