"""Retrieval-augmented question answering over a vector index."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from askfolio.functions.citations import context_text, source_names
from askfolio.functions.templates import render_template
from askfolio.models.base import ChatModel, Embedder
from askfolio.operators.distances import MatchSpec
from askfolio.operators.gathering import (
    ROWS_COLUMN,
    SCOPE_COLUMN,
    gather_contexts,
    scope_hash,
    estimate_num_partitions,
)
from askfolio.operators.inference import embed_text, generate_text
from askfolio.operators.search import attach_context
from askfolio.partitioning import MAX_BROADCAST_BYTES, measured_bytes, salted_join
from askfolio.settings import QaSettings
from askfolio.sources.replies import (
    REPLY_CACHE_DIR_SETTING,
    ReplyCache,
    get_reply_cache,
)
from askfolio.sources.vector_index import CHUNK_KEYS, VectorIndex
from askfolio.workspace import materialize

QUESTION_KEY = "_question_key"

_DISPLAY_FIELDS = ("title", "chunk_text")
_CONTEXT_FIELDS = (*CHUNK_KEYS, *_DISPLAY_FIELDS, "distance")
# A question with at most this many input rows has them stored inline with its answer.
_MAX_INLINE_ROWS = 100

Citation = Callable[[Column], Mapping[str, Column]]
"""Derives the output columns from ``context``, the array of retrieved chunks in rank order."""


def whole_context(context: Column) -> dict[str, Column]:
    return {"context": context}


def named_sources(context: Column) -> dict[str, Column]:
    return {"sources": source_names(context["path"], context["chunk_no"])}


def question_key(question: str, within: Sequence[str] = ()) -> Column:
    """Hash the question and ``within`` columns into a compact join key; null if the question is."""
    key_json = to_json(struct(*within, question))
    return when(isnotnull(question), unhex(sha2(key_json, 256)))


def embed_questions(
    questions: DataFrame, question: str, embedder: Embedder, within: Sequence[str] = ()
) -> DataFrame:
    """Materialize the distinct non-null questions with a key, ``times_asked`` and ``embedding``."""
    distinct_df = (
        questions.filter(isnotnull(question))
        .groupBy(*within, question)
        .agg(count("*").alias("times_asked"))
    )
    keyed_df = distinct_df.withColumn(QUESTION_KEY, question_key(question, within))
    return materialize(embed_text(keyed_df, question, embedder), "questions")


def retrieve_chunks(
    questions: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    k: int | None = QaSettings.num_chunks,
    question: str = "inputs",
    max_distance: float | None = None,
) -> DataFrame:
    """Join each question row to its nearest chunks, adding ``rank`` and exact ``distance``.

    If ``max_distance`` is given instead of ``k``, return all chunks within it, without a rank.
    """
    index.require(embedder.name, embedder.dimension)
    match = MatchSpec(
        [QUESTION_KEY, "times_asked"], CHUNK_KEYS, k, max_distance, decimals=None
    )
    hits_df = materialize(
        index.nearest(embed_questions(questions, question, embedder), match), "hits"
    )
    keyed_df = questions.withColumn(QUESTION_KEY, question_key(question))
    return salted_join(keyed_df, hits_df, QUESTION_KEY, "times_asked", "inner").drop(
        QUESTION_KEY
    )


def retrieve_contexts(
    questions: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    k: int = QaSettings.num_chunks,
    question: str = "inputs",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct question, with its key and its nearest chunks as ``context``."""
    index.require(embedder.name, embedder.dimension)
    embedded_df = embed_questions(questions, question, embedder, within)
    return _build_contexts(embedded_df, index, k, within)


def _build_contexts(
    embedded_df: DataFrame, index: VectorIndex, k: int, within: Sequence[str]
) -> DataFrame:
    match = MatchSpec([QUESTION_KEY], CHUNK_KEYS, k=k, decimals=None)
    hits_df = index.nearest(embedded_df, match, within=within, carry=_DISPLAY_FIELDS)
    return attach_context(
        embedded_df.drop("embedding"), hits_df, [QUESTION_KEY], _CONTEXT_FIELDS
    )


def with_contexts(
    questions: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    k: int = QaSettings.num_chunks,
) -> DataFrame:
    """Return the rows with non-null ``inputs``, adding their nearest chunks as ``context``."""
    contexts_df = retrieve_contexts(questions, index, embedder, k)
    return join_by_question(questions.drop("context"), contexts_df.drop("inputs"))


def join_by_question(questions: DataFrame, results: DataFrame) -> DataFrame:
    """Join rows on ``inputs`` to results, which must have the question key and ``times_asked``."""
    keyed_df = questions.withColumn(QUESTION_KEY, question_key("inputs"))
    materialized_df = materialize(results, "results")
    return salted_join(
        keyed_df, materialized_df, QUESTION_KEY, "times_asked", "inner"
    ).drop(QUESTION_KEY)


def system_message(template: str, context: Column, question: Column) -> Column:
    values = {"context": context_text(context["chunk_text"]), "question": question}
    return render_template(template, values)


def answer_questions(
    questions: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    chat: ChatModel,
    settings: QaSettings = QaSettings(),
    *,
    question: str = "inputs",
    within: Sequence[str] = (),
    cite: Citation = whole_context,
    replies: ReplyCache | None = None,
) -> DataFrame:
    """Add ``answer``, ``error`` (set if the model call failed) and the columns from ``cite``.

    Each distinct question is searched and answered once. Replies are materialized, so reading the
    result triggers no model calls. A null question gets an empty context and no answer.

    Args:
        within: Columns in both questions and index, such as a collection, that scope the search.
        replies: Cache that persists across jobs. A question is sent only if its context is new.
    """
    index.require(embedder.name, embedder.dimension)
    embedded_df = embed_questions(questions, question, embedder, within)
    k = settings.num_chunks
    citation_columns = cite(col("context"))
    input_df = questions.drop(*citation_columns, "answer", "error")
    keyed_df = input_df.withColumn(QUESTION_KEY, question_key(question, within))
    if use_inline_rows := estimate_num_partitions(embedded_df.count() * k) > 1:
        contexts_df, keyed_df = _build_contexts_with_rows(
            embedded_df, keyed_df, index, k, within
        )
    else:
        contexts_df = _build_contexts(embedded_df, index, k, within)

    spark = questions.sparkSession
    if replies:
        replies = replies.by(QUESTION_KEY)
    elif replies := get_reply_cache(
        spark, spark.conf.get(REPLY_CACHE_DIR_SETTING, None), chat
    ):
        replies = replies.by(*contexts_df.drop(ROWS_COLUMN).columns)
    generated_df = generate_text(
        contexts_df,
        chat,
        system=system_message(settings.system_prompt, col("context"), col(question)),
        human=col(question),
        temperature=settings.temperature,
        max_tokens=settings.max_output_tokens,
        output="answer",
        replies=replies,
    )
    result_columns = [*citation_columns, "answer", "error"]
    selected_columns = [
        QUESTION_KEY,
        "times_asked",
        *result_columns,
        *([ROWS_COLUMN] if use_inline_rows else []),
    ]
    answers_df = materialize(
        generated_df.withColumns(dict(citation_columns)).select(*selected_columns),
        "answers",
        "zstd",
    )
    lookup_df = (
        answers_df.filter(col("times_asked") > _MAX_INLINE_ROWS).drop(ROWS_COLUMN)
        if use_inline_rows
        else answers_df
    )
    result_df = salted_join(
        keyed_df, lookup_df, QUESTION_KEY, "times_asked", "left"
    ).drop(QUESTION_KEY)
    if use_inline_rows:
        result_df = result_df.union(
            answers_df.select(inline(ROWS_COLUMN), *result_columns)
        )
    empty_citations = cite(array().cast(contexts_df.schema["context"].dataType))
    return result_df.withColumns(
        {name: coalesce(name, default) for name, default in empty_citations.items()}
    )


def _build_contexts_with_rows(
    embedded_df: DataFrame,
    keyed_df: DataFrame,
    index: VectorIndex,
    k: int,
    within: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Build contexts with each question's input rows inlined, to avoid shuffling the answers.

    Rows with a null question or a hot key are returned separately, to be joined to their answers.
    """
    hot_keys_df = embedded_df.filter(col("times_asked") > _MAX_INLINE_ROWS)
    hot_keys_df = hot_keys_df.select(QUESTION_KEY, lit(True).alias("_is_common"))
    if measured_bytes(hot_keys_df) <= MAX_BROADCAST_BYTES:
        hot_keys_df = broadcast(hot_keys_df)
    row_struct = struct(keyed_df["*"]).dropFields(QUESTION_KEY).alias("_row")
    packed_df = keyed_df.select(
        scope_hash(within).alias(SCOPE_COLUMN), QUESTION_KEY, row_struct
    )
    flagged_df = packed_df.join(hot_keys_df, QUESTION_KEY, "left")
    is_inlined = isnotnull(QUESTION_KEY) & isnull("_is_common")
    inlined_df = flagged_df.filter(is_inlined).drop("_is_common")

    embedded_df = embedded_df.withColumn(SCOPE_COLUMN, scope_hash(within))
    match = MatchSpec([QUESTION_KEY, SCOPE_COLUMN], CHUNK_KEYS, k=k, decimals=None)
    hits_df = index.nearest(embedded_df, match, within=within, carry=_DISPLAY_FIELDS)
    embedded_df = embedded_df.drop("embedding")
    contexts_df = gather_contexts(
        embedded_df, hits_df, QUESTION_KEY, _CONTEXT_FIELDS, k, inlined_df
    )
    return contexts_df, flagged_df.filter(~is_inlined).select("_row.*", QUESTION_KEY)
