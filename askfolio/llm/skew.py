"""Group aggregations and lookup joins that use salting to handle skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from askfolio.partitioning import measured_bytes
from askfolio.workspace import materialize

MAX_LOOKUP_BROADCAST_BYTES = 16 << 20

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, for work that is CPU-heavy for its data size."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    n_salts = lit(shuffle_partitions(rows.sparkSession))
    return rows.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    Each aggregate is a ``(function, input)`` pair whose function can also merge its own partial
    results, such as ``min`` or ``sum``. Groups are salted by ``salt_by`` and aggregated in two
    phases, so only a key's partial aggregates are shuffled to a single task.
    """
    salted = _add_salt(rows, salt_by)
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "_salt"]).drop("_salt")


class SkewSafeLookup:
    """A materialized lookup table with one row per key, for joining to data with skewed keys."""

    def __init__(self, table: DataFrame, key: str, purpose: str):
        self.key = key
        self.rows = materialize(table, purpose)
        self._bytes = measured_bytes(self.rows)

    @property
    def is_empty(self) -> bool:
        return not self._bytes

    def join(self, rows: DataFrame, salt_by: str, how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to ``rows`` with an inner or left join.

        The table is broadcast if its measured size is small enough. Otherwise ``rows`` is salted by
        ``salt_by``, and each lookup row is replicated once per salt that occurs with its key.
        """
        if self._bytes <= MAX_LOOKUP_BROADCAST_BYTES:
            return rows.join(broadcast(self.rows), self.key, how)
        salted = _add_salt(rows, salt_by)
        salted_lookup = (
            salted.select(self.key, "_salt").distinct().join(self.rows, self.key)
        )
        return salted.join(salted_lookup, [self.key, "_salt"], how).drop("_salt")
