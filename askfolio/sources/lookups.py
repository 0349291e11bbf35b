"""Prefilters for lookups in large hash-keyed stores, such as cached replies or embeddings.

Hash keys have no useful sort order, and an outer or anti join cannot broadcast its small side. A
plain join would therefore scan and shuffle the whole store for a few keys. These functions filter
the store first. They may return false positives, so they must be followed by the exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from askfolio.partitioning import MAX_BROADCAST_BYTES, measured_bytes
from askfolio.workspace import materialize

_FILE_NAME_COLUMN = "_metadata.file_name"
_MAX_NAMED_FILES = 1000


def prefilter_stored_keys(
    stored_df: DataFrame, wanted: DataFrame, key: str
) -> DataFrame:
    """Return the ``key`` column of stored rows that may match ``wanted``, without a shuffle."""
    keys = stored_df.select(key)
    hashes = _get_broadcastable_hashes(wanted, key)
    return keys if hashes is None else _semi_join_on_hashes(keys, key, hashes)


def prefilter_stored_rows(
    stored_df: DataFrame, wanted: DataFrame, key: str
) -> DataFrame:
    """Return the rows of a file scan that may match ``wanted``, without a shuffle.

    Only the key column is read from every file. Other columns are read from files with a match.
    """
    if (hashes := _get_broadcastable_hashes(wanted, key)) is None:
        return stored_df
    matches_df = _semi_join_on_hashes(
        stored_df.select(key, _FILE_NAME_COLUMN), key, hashes
    )
    file_names = [
        name for (name,) in matches_df.drop(key).distinct().head(_MAX_NAMED_FILES + 1)
    ]
    if len(file_names) <= _MAX_NAMED_FILES:
        stored_df = stored_df.filter(col(_FILE_NAME_COLUMN).isin(file_names))
    return _semi_join_on_hashes(stored_df, key, hashes)


def prefilter_by_key(stored_df: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose ``key`` may match ``wanted``, which can contain duplicate keys."""
    hashes = materialize(
        wanted.select(xxhash64(*key).alias("_wanted")).distinct(), "wanted"
    )
    if measured_bytes(hashes) > MAX_BROADCAST_BYTES:
        return stored_df
    return stored_df.join(
        broadcast(hashes), xxhash64(*key) == col("_wanted"), "left_semi"
    )


def _get_broadcastable_hashes(wanted: DataFrame, key: str) -> DataFrame | None:
    """Return 64-bit hashes of the lookup keys, or None if they are too large to broadcast."""
    hashes = wanted.select(xxhash64(key).alias("_wanted"))
    return hashes if measured_bytes(hashes) <= MAX_BROADCAST_BYTES else None


def _semi_join_on_hashes(rows: DataFrame, key: str, hashes: DataFrame) -> DataFrame:
    return rows.join(broadcast(hashes), xxhash64(key) == col("_wanted"), "left_semi")
