import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from askfolio.sources import keyed_tables
from askfolio.sources.keyed_tables import PART_BYTES_SETTING, KeyedTable, added_up
from askfolio.sources.tables import BatchKey, Log, Table
from tests.compare import assert_same_frames, get_physical_plan


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, value long").coalesce(1)


def content(df):
    return sorted(map(tuple, df.select("key", "value").collect()))


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "int(id) key", "IF(id < 3, id, raise_error('stop')) value"
    )


@pytest.mark.parametrize("kind", [Table, Log])
def test_reading_missing_table_raises_file_not_found(spark, folder, kind):
    assert not kind(spark, folder).exists()
    with pytest.raises(FileNotFoundError, match="no table"):
        kind(spark, folder).read()


def test_table_can_be_overwritten_from_its_own_snapshot(spark, folder):
    table = Table(spark, folder)
    table.overwrite(pairs(spark, (1, 1)), {"made": "first"})
    snapshot_df = table.read()
    table.overwrite(
        snapshot_df.withColumn("value", col("value") + 1), {"made": "second"}
    )
    assert content(snapshot_df) == [(1, 1)]
    assert content(Table(spark, folder).read()) == [(1, 2)]
    assert table.properties() == {"made": "second"}


@pytest.mark.parametrize("write", ["merge", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = KeyedTable(spark, folder, ["key"])
    table.merge(pairs(spark, (1, 1)))
    with pytest.raises(SparkRuntimeException, match="stop"):
        getattr(table, write)(make_failing_df(spark))
    table.merge(pairs(spark, (7, 7)))
    assert content(table.read()) == [(1, 1), (7, 7)]


def test_failed_append_commits_no_rows(spark, folder):
    with pytest.raises(SparkRuntimeException, match="stop"):
        Log(spark, folder).append(make_failing_df(spark), BatchKey("a", 0))
    Log(spark, folder).append(pairs(spark, (7, 7)), BatchKey("a", 0))
    assert content(Log(spark, folder).read()) == [(7, 7)]


def test_batch_writes_are_idempotent_per_stream(spark, folder):
    log = Log(spark, folder)
    totals = KeyedTable(spark, f"{folder}-totals", ["key"], added_up)
    for batch in [
        BatchKey("a", 0),
        BatchKey("b", 0),
        BatchKey("a", 0),
        BatchKey("a", 1),
        BatchKey("a", 1),
    ]:
        for write in (log.append, totals.merge):
            write(pairs(spark, (batch.number, ord(batch.stream_id))), batch)
    assert content(log.read()) == [(0, 97), (0, 98), (1, 97)]
    assert content(totals.read()) == [(0, 97 + 98), (1, 97)]


def test_append_log_supports_concurrent_writers(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda n: Log(spark, folder).append(pairs(spark, (n, n))), range(12)
            )
        )
    assert content(Log(spark, folder).read()) == [(n, n) for n in range(12)]


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, folder):
    table = Log(spark, folder)
    table.append(pairs(spark, (1, 10)))
    table.append(pairs(spark, (2, 20)).select("value", "key"))
    assert content(table.read()) == [(1, 10), (2, 20)]
    with pytest.raises(ValueError, match="holds"):
        table.append(pairs(spark, (3, 30)).selectExpr("key", "string(value) AS value"))


def test_only_missing_keys_are_appended(spark, folder):
    table = Log(spark, folder)
    for df in (pairs(spark, (1, 10)), pairs(spark, (1, 11), (2, 20))):
        table.append(table.missing(df, ["key"]))
    assert content(table.read()) == [(1, 10), (2, 20)]


def test_upsert_replaces_all_rows_with_matching_keys(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.overwrite(
        pairs(spark, (1, 1), (1, 2), (2, 3), (2, 4), (None, 8)).repartition(4)
    )
    table.merge(pairs(spark, (1, 5), (3, 6)))
    table.merge(pairs(spark, (3, 7), (None, 9)))
    assert content(table.read().fillna(0)) == [(0, 9), (1, 5), (2, 3), (2, 4), (3, 7)]
    keys_df = pairs(spark, (1, 0), (1, 0), (9, 0)).select("key")
    assert content(table.lookup(keys_df)) == [(1, 5)]
    assert content(table.lookup(keys_df.selectExpr("bigint(key) AS key"))) == [(1, 5)]
    assert content(table.lookup(keys_df.limit(0))) == []


def test_merge_and_lookup_touch_only_matching_partitions(spark, folder, configure):
    configure({PART_BYTES_SETTING: "16000"})
    table = KeyedTable(spark, folder, ["key"], added_up)
    table.overwrite(spark.range(5000).selectExpr("int(id) AS key", "id AS value"))
    files_before = set(table.read().inputFiles())
    configure({PART_BYTES_SETTING: "50000"})
    for batch_id in range(3):
        table.merge(pairs(spark, (0, 1), (0, 1)), BatchKey("stream", batch_id))
    files_after = set(table.read().inputFiles())
    assert (
        len(files_after) == len(files_before) >= 16
        and len(files_after - files_before) == 1
    )
    assert (
        set(table.lookup(pairs(spark, (0, 0)).select("key")).inputFiles())
        == files_after - files_before
    )
    assert content(table.read().filter("key < 2")) == [(0, 6), (1, 1)]
    assert "Exchange" not in get_physical_plan(table.read())

    stale_files = {
        file
        for stale_dir in table.superseded_folders()
        for file in Path(stale_dir).rglob("*.parquet")
    }
    active_files = {Path(file.removeprefix("file://")) for file in files_after}
    assert stale_files == set(Path(folder).rglob("*.parquet")) - active_files


def test_growing_partitions_split_and_preserve_edge_case_keys(spark, folder, configure):
    configure({PART_BYTES_SETTING: "4000"})
    df = spark.range(0, 1500, 1, 1).selectExpr(
        """elt(int(id % 5 + 1), NULL, '', 'a "b"', '規則', '🙂') AS name""",
        "timestampadd(MICROSECOND, nullif(id, 7), TIMESTAMP_NTZ '1969-12-31') AS time",
        "id",
    )
    table = KeyedTable(spark, folder, ["name", "time"])
    table.merge(df.filter("id < 700"))
    initial_file_count = len(table.read().inputFiles())
    table.merge(df.filter("id % 3 > 0"), removed=df.filter("id % 3 = 0"))
    table.merge(df.limit(0))
    assert 1 < initial_file_count < len(table.read().inputFiles())
    assert_same_frames(table.read(), df.filter("id % 3 > 0"))
    matched_df = table.lookup(spark.sql("SELECT '規則' AS name"))
    assert_same_frames(matched_df, df.filter("id % 3 > 0 AND name = '規則'"))


def test_small_appends_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_tables, "_MAX_APPENDS", 2)
    table = KeyedTable(spark, folder, ["key"])
    for value in range(4):
        table.append(pairs(spark, (1, value)))
    assert len(table.read().inputFiles()) == 2
    assert content(table.read()) == [(1, value) for value in range(4)]


def test_log_partition_read_prunes_other_partitions(spark, folder):
    log = Log(spark, folder, partition_by="run")
    runs = ["a", "A", "", "*/é" * 200]
    for value in range(2):
        df = spark.createDataFrame(enumerate(runs), "key int, run string")
        log.append(df.withColumn("value", lit(value)), BatchKey("stream", value))
    for key, run in enumerate(runs):
        partition_df = log.partition(run)
        assert (
            content(partition_df) == [(key, 0), (key, 1)]
            and len(partition_df.inputFiles()) == 2
        )
        assert re.search(
            r"PartitionFilters: \[.*log_partition", get_physical_plan(partition_df)
        )
    assert log.partition("unknown").isEmpty()
    assert log.partition("a").columns == log.read().columns and log.read().count() == 8


def test_keyed_table_append_does_not_rewrite_existing_files(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.append(pairs(spark, (1, 1), (2, 2)), BatchKey("stream", 0))
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.append(pairs(spark, (1, 3)), BatchKey("stream", 1))
    assert files_before < set(table.read().inputFiles())
    assert content(table.lookup(pairs(spark, (1, 0)).select("key"))) == [(1, 1), (1, 3)]
    table.merge(pairs(spark, (1, 4)))
    assert content(table.read()) == [(1, 4), (2, 2)]


def test_append_bounds_file_count_for_high_cardinality_partition_column(spark, folder):
    log = Log(spark, folder, partition_by="run")
    log.append(
        spark.range(0, 600, 1, 1).selectExpr(
            "id AS key", "1 value", "string(id % 300) run"
        )
    )
    assert len(log.read().inputFiles()) <= 256
    # These values hash to the prefixes 03, 00 and 1d, which could be inferred as numeric.
    for run in (51, 286, 91):
        assert content(log.partition(str(run))) == [(run, 1), (run + 300, 1)]
