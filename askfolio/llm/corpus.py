"""Corpus table schemas and document helpers shared by all operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from askfolio.llm.key_filter import KeyFilter
from askfolio.llm.skew import with_group_aggregates
from askfolio.partitioning import is_small, repartition_if_small
from askfolio.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_ROW_KEY_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores if it has fewer files than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_if_small(df)
        if is_small(df) and len(df.inputFiles()) < parallelism
        else df
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return transform(array(value), body)[0]


def digest(value: Column, n_bytes: int) -> Column:
    """Return the SHA-256 hash of a value, truncated to ``n_bytes``."""
    return unhex(substring(sha2(value, 256), 1, 2 * n_bytes))


def row_key() -> Column:
    """Hash a document's id and text into a key that is never null, even if both inputs are."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return digest(concat(doc_id, lit(":"), text_or_empty()), _ROW_KEY_BYTES)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    The struct is evaluated once per row, because the optimiser does not inline a generator into
    downstream filters.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def mark_duplicates(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, which is true for one row per group.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by
    ``row_key`` and then by the unique ``row_no``.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "row_no")
    grouped = with_group_aggregates(
        df, group_col, "row_no", winner=(F.min, sort_key), group_size=(F.sum, lit(1))
    )
    return grouped.withColumns(
        {"keep_id": col("winner.doc_id"), "kept": col("row_no") == col("winner.row_no")}
    ).drop("winner")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, matched on ``row_key``.

    ``decisions`` has one row per input row. All columns pass through unchanged, and rows that the
    key filter rules out are not shuffled. Rows with the same id and text are deduplicated in an
    extra pass, which is skipped if there are none.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    affected_keys = materialize(
        decisions.groupBy(col("row_key").alias(key_col))
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter("NOT all_stay"),
        "dropped-documents",
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    key_filter = KeyFilter(affected_keys, key_col)
    candidates = key_filter.maybe_in(keyed_docs)
    false_positives = candidates.join(
        affected_keys.select(key_col), key_col, "left_anti"
    )
    unaffected_docs = (
        key_filter.surely_not_in(keyed_docs)
        .drop(key_col)
        .union(false_positives.drop(key_col))
    )
    duplicate_keys = affected_keys.filter("one_stays").select(key_col)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(docs["*"])))
    )
    deduplicated_docs = (
        candidates.join(duplicate_keys, key_col, "left_semi")
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return unaffected_docs.union(deduplicated_docs.drop(key_col))
