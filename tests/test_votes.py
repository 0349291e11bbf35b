"""Tests for appending vote DataFrames to a feedback table. All votes are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from askfolio.plans.chat import append_votes
from askfolio.workspace import new_scratch_table_name
from tests.plain import sha256

MINIMAL_VOTE_SCHEMA = (
    "vote_id int, user_message string, bot_message string, liked boolean"
)


@pytest.fixture
def table(spark):
    return new_scratch_table_name(spark, "feedback")


def test_minimal_votes_get_current_user_current_time_and_unique_ids(spark, table):
    votes = [
        (1, "Why?", "So.", True),
        (2, "Why?", "So.", True),
        (3, None, "So.", False),
    ]
    start_date = datetime.now(UTC).date()
    for _ in range(2):
        append_votes(spark.createDataFrame(votes, MINIMAL_VOTE_SCHEMA), table)
    rows = spark.table(table).collect()
    assert len({row.id for row in rows}) == len(rows) == 4
    assert {row.user for row in rows} == {spark.sql("SELECT current_user()").first()[0]}
    assert all(start_date <= row.date <= datetime.now(UTC).date() for row in rows)


def test_accepts_explicit_user_and_time_and_prevents_sql_injection(spark, table):
    votes_df = spark.createDataFrame(
        [(7, '"); DROP TABLE feedback; --', "No", False)], MINIMAL_VOTE_SCHEMA
    )
    append_votes(votes_df, table, "ana", datetime(2025, 3, 9, 2, 30))
    metadata = sha256("ana2025-03-09 02:30:00#7"), date(2025, 3, 9), "ana"
    assert spark.table(table).collect() == [
        (*metadata, "'); DROP TABLE feedback; --", "No", False)
    ]


def test_vote_requires_timestamp_or_id(spark, table):
    votes_df = spark.createDataFrame(
        [(None, "Why?", "So.", True)], MINIMAL_VOTE_SCHEMA
    ).drop("vote_id")
    with pytest.raises(SparkRuntimeException, match="vote_id"):
        append_votes(votes_df, table)


def test_append_to_existing_table_matches_columns_by_name(spark, table):
    string_columns_ddl = ", ".join(
        f"{name} string" for name in ("bot_message", "user_message", "user", "id")
    )
    spark.sql(f"CREATE TABLE {table} (liked boolean, date date, {string_columns_ddl})")
    append_votes(
        spark.createDataFrame([(1, "Why?", "So.", True)], MINIMAL_VOTE_SCHEMA),
        table,
        "ana",
    )
    assert spark.table(table).drop("date", "id").collect() == [
        (True, "So.", "Why?", "ana")
    ]
