"""Tests that retention deletes only expired table versions written by the current application."""

from pathlib import Path

import pytest

from askfolio.sources import retention
from askfolio.sources.keyed_tables import PART_BYTES_SETTING, KeyedTable, added_up
from askfolio.sources.retention import KEPT_VERSIONS_SETTING
from askfolio.sources.tables import BatchKey, Table


def counts(spark, n_keys):
    return spark.range(0, n_keys, 1, 1).selectExpr("id AS key", "1L AS value")


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def get_input_files(*dfs):
    return {
        Path(file.removeprefix("file://")) for df in dfs for file in df.inputFiles()
    }


def test_only_files_of_latest_versions_are_retained(spark, folder, configure):
    configure({PART_BYTES_SETTING: "20000", KEPT_VERSIONS_SETTING: "2"})
    KeyedTable(spark, folder, ["key"]).overwrite(counts(spark, 2000))
    versions = []
    for batch_id in range(3):
        table = KeyedTable(spark, folder, ["key"], added_up)
        table.merge(counts(spark, 1), BatchKey("stream", batch_id))
        versions.append(table.read())
    table.merge(counts(spark, 1), BatchKey("stream", 0))

    assert list_parquet_files(folder) == get_input_files(*versions[-2:])
    assert len(list_parquet_files(folder)) == len(get_input_files(table.read())) + 1 > 4
    totals = [
        tuple(df.selectExpr("count(*)", "sum(value)").first()) for df in versions[-2:]
    ]
    assert totals == [(2000, 2002), (2000, 2003)]


def test_files_written_by_another_application_are_not_deleted(
    spark, folder, configure, monkeypatch
):
    configure({KEPT_VERSIONS_SETTING: "2"})
    Table(spark, folder).overwrite(counts(spark, 1))
    other_app_files = list_parquet_files(folder)
    monkeypatch.setattr(retention, "_retentions", {})
    for n_keys in (2, 3, 4):
        Table(spark, folder).overwrite(counts(spark, n_keys))
    assert (
        other_app_files < list_parquet_files(folder)
        and len(list_parquet_files(folder)) == 3
    )


def test_all_versions_are_retained_by_default(spark, folder):
    for n_keys in (1, 2, 3):
        Table(spark, folder).overwrite(counts(spark, n_keys))
    assert len(list_parquet_files(folder)) == 3


def test_single_version_retention_is_rejected_before_any_write(
    spark, folder, configure
):
    configure({KEPT_VERSIONS_SETTING: "1"})
    with pytest.raises(ValueError, match="at least 2"):
        Table(spark, folder).overwrite(counts(spark, 1))
    assert not Path(folder).exists()
