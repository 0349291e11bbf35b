"""Retrieval quality and usage reports, for tuning retrieval and pruning the corpus."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    transform,
    try_divide,
    when,
)

from askfolio.functions.citations import context_text, source_names
from askfolio.functions.text import WORD, coverage_ratio, token_count, tokens
from askfolio.models.base import Embedder
from askfolio.operators.answering import (
    QUESTION_KEY,
    embed_questions,
    join_by_question,
    with_contexts,
)
from askfolio.operators.distances import MatchSpec
from askfolio.operators.rows import get_top_n_rows
from askfolio.settings import QaSettings
from askfolio.sources.vector_index import CHUNK_KEYS, HAS_WORDS, VectorIndex
from askfolio.workspace import materialize


def compute_coverage_by_depth(
    test_set: DataFrame, index: VectorIndex, embedder: Embedder, max_depth: int = 8
) -> DataFrame:
    """Compute how well the top ``k`` chunks cover the ground-truth tokens, for each ``k``.

    A single search at ``max_depth`` is reused for every ``k``.
    """
    valid_df = test_set.filter(
        isnotnull("inputs") & (token_count(col("ground_truth")) > 0)
    )
    expected_tokens = col("expected")
    top_k_texts = F.slice("context.chunk_text", 1, col("k"))
    coverage_df = (
        with_contexts(valid_df, index, embedder, max_depth)
        .select(
            "context", array_distinct(tokens(col("ground_truth"))).alias("expected")
        )
        .withColumn(
            "found",
            transform(
                "context.chunk_text",
                lambda text: array_intersect(tokens(text), expected_tokens),
            ),
        )
        .withColumn("k", explode(sequence(lit(1), lit(max_depth))))
        .select(
            "k",
            coverage_ratio(
                expected_tokens, flatten(F.slice("found", 1, col("k")))
            ).alias("coverage"),
            length(context_text(top_k_texts)).alias("chars"),
        )
    )
    return _group_by_depth(coverage_df, max_depth).agg(
        expr("count(coverage) AS questions"),
        expr("count_if(coverage = 1) AS fully_covered"),
        expr("avg(coverage) AS mean_coverage"),
        expr("avg(chars) AS mean_context_chars"),
    )


def compute_hit_rates(
    test_set: DataFrame,
    labels: DataFrame,
    documents: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    max_depth: int = 8,
) -> DataFrame:
    """Compute the hit rate and mean reciprocal rank (MRR) of the top ``k`` chunks, for each ``k``.

    ``labels`` maps each ``question_id`` to the ``path`` of every document known to be relevant.
    Labels whose path is not in ``documents`` are ignored, as are questions with no valid label.
    """
    valid_labels = (
        labels.select("question_id", "path")
        .distinct()
        .join(documents.select("path"), "path")
    )
    valid_labels = materialize(valid_labels, "labels")
    labeled_df = test_set.join(
        valid_labels.select("question_id").distinct(), "question_id"
    )
    retrieved_df = with_contexts(labeled_df, index, embedder, max_depth).select(
        "question_id", inline_outer("context")
    )
    ranks_df = (
        retrieved_df.join(
            valid_labels.withColumn("is_known", lit(True)),
            ["question_id", "path"],
            "left",
        )
        .groupBy("question_id")
        .agg(expr("min(rank) FILTER (WHERE is_known) AS rank"))
        .withColumn("k", explode(sequence(lit(1), lit(max_depth))))
    )
    question_count = F.count("question_id")
    hit_count = count_if(expr("rank <= k"))
    reciprocal_rank_sum = F.sum(expr("IF(rank <= k, 1 / rank, 0)"))
    return _group_by_depth(ranks_df, max_depth).agg(
        question_count.alias("questions"),
        hit_count.alias("hits"),
        try_divide(hit_count, question_count).alias("hit_rate"),
        try_divide(reciprocal_rank_sum, question_count).alias("mean_reciprocal_rank"),
    )


def count_retrievals(
    messages: DataFrame,
    documents: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    k: int = QaSettings.num_chunks,
) -> DataFrame:
    """Count each document's chunks, its retrieved chunks and the messages that retrieved them."""
    index.require(embedder.name, embedder.dimension)
    questions = embed_questions(messages, "user_message", embedder, ["collection"])
    match = MatchSpec([QUESTION_KEY, "times_asked"], CHUNK_KEYS, k=k, decimals=None)
    hits = index.nearest(questions, match, within=["collection"])
    document_window = Window.partitionBy(*match.question_columns, "path").orderBy(
        "rank"
    )
    usage_df = hits.select(
        *CHUNK_KEYS,
        lit(True).alias("used"),
        when(row_number().over(document_window) == 1, col("times_asked")).alias(
            "messages"
        ),
        expr("IF(rank = 1, times_asked, 0) AS nearest_for"),
    )
    sums = [F.sum(name).alias(name) for name in ("messages", "nearest_for")]
    counts_df = (
        usage_df.unionByName(
            index.passages().select(*CHUNK_KEYS), allowMissingColumns=True
        )
        .groupBy(*CHUNK_KEYS)
        .agg(F.max("used").alias("used"), *sums)
        .groupBy("path")
        .agg(F.count("*").alias("chunks"), F.count("used").alias("chunks_used"), *sums)
    )
    return (
        documents.select("path", "collection").join(counts_df, "path", "left").fillna(0)
    )


def find_content_gaps(
    messages: DataFrame,
    index: VectorIndex,
    embedder: Embedder,
    max_distance: float = 1.0,
    count: int = 10,
) -> DataFrame:
    """Find each chat app's ``count`` most asked questions with no chunk within ``max_distance``.

    ``distance`` is the distance to the nearest chunk, or null if the app has no chunks.
    Questions and chunks that contain no words are excluded: they carry no meaning, but their
    embeddings may be close to every other vector.
    """
    index.require(embedder.name, embedder.dimension)
    messages_with_words = messages.filter(col("user_message").rlike(WORD))
    questions = embed_questions(
        messages_with_words, "user_message", embedder, ["collection"]
    )
    questions = questions.withColumn(HAS_WORDS, lit(True))
    match = MatchSpec([QUESTION_KEY], CHUNK_KEYS, k=1, decimals=None)
    hits = index.nearest(questions, match, within=["collection", HAS_WORDS])
    gaps = questions.join(
        hits.select(QUESTION_KEY, "distance"), QUESTION_KEY, "left"
    ).filter(isnull("distance") | (col("distance") > max_distance))
    top_gaps = get_top_n_rows(
        gaps, ["collection"], [desc("times_asked"), "user_message"], count
    )
    return top_gaps.select(
        "collection", "rank", "user_message", "times_asked", "distance"
    )


def find_changed_contexts(
    test_set: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return test rows whose retrieved texts differ between two ``retrieve_contexts`` results."""

    def select_with_suffix(contexts: DataFrame, suffix: str) -> DataFrame:
        sources = source_names(col("context.path"), col("context.chunk_no"))
        texts = col("context.chunk_text").alias(f"_{suffix}")
        return contexts.select(*join_keys, sources.alias(f"sources_{suffix}"), texts)

    join_keys = [QUESTION_KEY, "times_asked"]
    joined_df = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), join_keys
    )
    return join_by_question(
        test_set, joined_df.filter("_before != _after").drop("_before", "_after")
    )


def _group_by_depth(df: DataFrame, max_depth: int) -> GroupedData:
    """Group rows by ``k``, with a group for every depth even if it has no rows."""
    all_depths = df.sparkSession.range(1, max_depth + 1, 1, 1).selectExpr(
        "int(id) AS k"
    )
    return df.unionByName(all_depths, allowMissingColumns=True).groupBy("k")
