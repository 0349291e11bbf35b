"""Size-based repartitioning and skew handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_BROADCAST_BYTES = 64 << 20

_ROW_GROUP_BYTES = 128 << 20
_SMALLEST_SPLIT_BYTES = 4 << 20
_ROW_BYTES = 16
_FIELD_BYTES = 8
_ROWS_PER_SALT = 1000
_MAX_SALTS = 16_384


def is_small(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is too small for a scan to use every core."""
    if rows.isStreaming:
        return False
    cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= max(_ROW_GROUP_BYTES, cores * _SMALLEST_SPLIT_BYTES)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Scanning only a few files or row groups leaves most cores idle. A large input already has
    enough partitions and is returned unchanged, without a shuffle.
    """
    if not is_small(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition any input evenly across all cores, for work that far outweighs the shuffle."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def measured_bytes(rows: DataFrame) -> int:
    """Run a job to measure in-memory size, since planner estimates use compressed file sizes."""
    return rows.agg(F.sum(estimate_row_bytes(rows.schema))).first()[0] or 0


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of each row with this schema."""
    return sum(
        map(_variable_length_bytes, schema),
        lit(_ROW_BYTES + _FIELD_BYTES * len(schema)),
    )


def salted_join(
    rows: DataFrame, results: DataFrame, key: str, uses: str, how: str
) -> DataFrame:
    """Join rows to stored results with salting. The ``uses`` column holds each key's row count.

    The result for a hot key is replicated once per salt, and its rows are hashed across the salts.
    Adaptive query execution would miss this skew, since it measures rows before the join widens
    them.
    """
    rows_per_salt = _ROWS_PER_SALT
    while True:
        num_salts = least(ceil(col(uses) / rows_per_salt), lit(_MAX_SALTS))
        hot_keys = results.filter(col(uses) > rows_per_salt).select(
            key, num_salts.alias("_salts")
        )
        hot_key_bytes = measured_bytes(hot_keys)
        if hot_key_bytes <= MAX_BROADCAST_BYTES:
            break
        rows_per_salt *= 100
    if not hot_key_bytes:
        return rows.join(results.drop(uses), key, how)
    hash_columns = [
        column.name for column in rows.schema if isinstance(column.dataType, AtomicType)
    ]
    salt = pmod(xxhash64(*hash_columns), coalesce("_salts", lit(1)))
    salted = rows.join(broadcast(hot_keys.distinct()), key, "left").withColumn(
        "_salt", salt
    )
    replicated = results.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop(uses)
    return salted.join(replicated, [key, "_salt"], how).drop("_salts", "_salt")


def _variable_length_bytes(column: StructField) -> Column:
    value = col(f"`{column.name.replace('`', '``')}`")
    match column.dataType:
        case NumericType() | BooleanType() | TimestampNTZType():
            return lit(0)
        case ArrayType(elementType=FloatType()):
            size = 4 * array_size(value)
        case StringType() | BinaryType():
            size = octet_length(value)
        case _:
            size = octet_length(value.cast("string"))
    return zeroifnull(size).cast("long")
