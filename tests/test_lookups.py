"""Tests that key lookups in a large store avoid reading or shuffling unrelated rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askfolio.sources import lookups
from askfolio.sources.lookups import prefilter_stored_keys, prefilter_stored_rows
from askfolio.sources.tables import Log
from tests.compare import get_physical_plan


@pytest.fixture
def store(spark, folder):
    """Return a DataFrame of 1,000 rows stored in 10 files."""
    log = Log(spark, folder)
    log.append(
        spark.range(0, 1000, 1, 10).selectExpr("unhex(md5(string(id))) AS key", "id")
    )
    return log.read()


def keys(spark, *ids):
    df = spark.createDataFrame([(id,) for id in ids], "id long").coalesce(1)
    return df.selectExpr("unhex(md5(string(id))) AS key")


def test_only_files_with_matching_keys_are_fully_scanned(spark, store, folder):
    keys_df = keys(spark, 5, 5, 950, 7000, None)
    assert prefilter_stored_keys(store, keys_df, "key").count() == 2
    matched_df = prefilter_stored_rows(store, keys_df, "key")
    for file in Path(folder).rglob("*.parquet"):
        if not {5, 950} & set(pq.ParquetFile(file).read()["id"].to_pylist()):
            # Corrupt the file so that any attempt to open it fails the test.
            file.write_bytes(bytes(file.stat().st_size))
    assert sorted(row.id for row in matched_df.collect()) == [5, 950]
    assert "hashpartitioning" not in get_physical_plan(matched_df)


def test_empty_key_set_returns_no_rows(spark, store):
    assert prefilter_stored_rows(store, keys(spark), "key").collect() == []


@pytest.mark.parametrize(
    ("limit", "rows"), [("_MAX_NAMED_FILES", 3), ("MAX_BROADCAST_BYTES", 1000)]
)
def test_matching_rows_are_retained_when_a_limit_is_exceeded(
    spark, store, monkeypatch, limit, rows
):
    monkeypatch.setattr(lookups, limit, 1)
    actual_ids = {
        row.id
        for row in prefilter_stored_rows(
            store, keys(spark, 5, 500, 950), "key"
        ).collect()
    }
    assert {5, 500, 950} <= actual_ids and len(actual_ids) == rows
