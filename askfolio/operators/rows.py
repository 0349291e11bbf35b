"""Row-level helpers for deduplication, ranking and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from askfolio.partitioning import repartition_evenly, repartition_if_small

_DUPLICATES_PER_BLOCK = 2000


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates."""
    return repartition_if_small(df, key).dropDuplicates([key])


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles
    few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by ``version_columns``, treating nulls as oldest."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, version_columns))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a hash that identifies rows by ``columns`` (default: all), stable across sessions."""
    values = [df["*"]] if columns is None else columns
    return sha2(to_json(struct(*values), {"timeZone": "UTC"}), 256)


def number_duplicates(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Number the rows of each key from 1, assuming that rows with the same key are duplicates.

    Duplicates are counted map-side and regenerated from the count, so no task receives them all.
    Blocks after a key's first are redistributed across partitions.
    """
    counts_df = df.groupBy(key).agg(
        first(struct("*")).alias("_row"), count("*").alias("_n")
    )
    overflow_starts = expr(
        f"explode(sequence({_DUPLICATES_PER_BLOCK + 1}L, _n, {_DUPLICATES_PER_BLOCK}L))"
    )
    overflow_df = counts_df.filter(col("_n") > _DUPLICATES_PER_BLOCK).withColumn(
        "_from", overflow_starts
    )
    blocks_df = counts_df.withColumn("_from", lit(1)).union(
        repartition_evenly(overflow_df, key, "_from")
    )
    row_numbers = expr(
        f"sequence(_from, least(_from + {_DUPLICATES_PER_BLOCK - 1}, _n))"
    )
    return blocks_df.select("_row.*", explode(row_numbers).alias(output_column))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value in [0, 1), for reproducible training samples."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
