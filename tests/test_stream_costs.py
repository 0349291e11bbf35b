"""Tests that a batch reads and writes at most twice as many rows when the history grows tenfold.

All events, calls, responses and documents are synthetic. Their IDs are hashed, so only timestamps
indicate which rows are recent.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from askfolio.models.offline import ExcerptChat, HashingEmbedder
from askfolio.plans.assistants import Assistant
from askfolio.plans.indexing import build_index, refresh_index
from askfolio.sources.datasets import SCHEMAS, stream_dataset
from askfolio.sources.documents import DocumentStore
from askfolio.sources.keyed_tables import PART_BYTES_SETTING
from askfolio.sources.tables import Table
from askfolio.streaming import calls, chat
from askfolio.streaming.batches import Schedule
from askfolio.streaming.surveys import LiveSummaries

HISTORY_SIZE = 600

# Rows are one minute apart, and every six consecutive rows share a session, run or survey.
TIMESTAMP_EXPR = "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-03-03')"
GROUP = "xxhash64(floor(id / 6))"
TEXT = "md5(string(id))"
ROW_EXPRS = {
    "chat_events": f"""xxhash64(id), {GROUP}, 'user', md5(string(id % 30)), {TIMESTAMP_EXPR}, {TIMESTAMP_EXPR},
        IF(id % 2 = 0, 'message', 'vote'), {TEXT}, 'Yes.', 'true', xxhash64(id - 1)""",
    "run_calls": f"""xxhash64(id), md5(string({GROUP})), {TIMESTAMP_EXPR}, 'Why?', 'So.', NULL, 'So.', NULL,
        1, '{{"score": 5}}'""",
    "survey_responses": f"xxhash64(id), {GROUP}, 'Why?', id % 4, {TEXT}, {TIMESTAMP_EXPR}, {TIMESTAMP_EXPR}",
}


def made_up(spark, name, start, end):
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    df = spark.sql(f"SELECT {ROW_EXPRS[name]} FROM range({start}, {end}, 1, 1)")
    return df.toDF(*schema.names).selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@pytest.fixture
def cost_of(monkeypatch):
    """Return a function that runs a job and counts the table rows read and written under a folder."""

    def measure(job, folder):
        original_scan = Table._scan
        read_counts = []
        initial_count = count_stored_rows(folder)

        def count_rows(table, columns, parts):
            if table.path.startswith(str(folder)):
                read_counts.extend(
                    count_stored_rows(f"{table.path}/{f}")
                    for p in parts
                    for f in p.folders
                )
            return original_scan(table, columns, parts)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_scan", count_rows)
            job()
        return sum(read_counts), count_stored_rows(folder) - initial_count

    return measure


def assert_bounded_cost_growth(costs, record_property):
    (baseline_read, baseline_written), (scaled_read, scaled_written) = costs
    record_property("rows read and written", costs)
    assert (
        scaled_read <= 2 * baseline_read and 0 < scaled_written <= 2 * baseline_written
    )


@pytest.mark.parametrize(
    ("job", "name", "part_bytes"),
    [
        (chat.SessionHistories, "chat_events", 24_000),
        (chat.ChatAnswers, "chat_events", 24_000),
        (chat.Verdicts, "chat_events", 48_000),
        (chat.HourlyActivity, "chat_events", 24_000),
        (calls.RunScoreboard, "run_calls", 10_000),
        (LiveSummaries, "survey_responses", 40_000),
    ],
)
def test_micro_batch_io_is_bounded_as_history_grows(
    spark, tmp_path, configure, cost_of, record_property, job, name, part_bytes
):
    configure(
        {PART_BYTES_SETTING: str(part_bytes), "spark.sql.shuffle.partitions": "2"}
    )
    models = [ExcerptChat()] if job is LiveSummaries else []
    if job is chat.ChatAnswers:
        document = spark.sql("SELECT md5('0') || '/a.pdf' AS path, 'Yes.' AS pdf_text")
        models = [Assistant.build(document, f"{tmp_path}/index")]

    def measure_batch_cost(history_size):
        folder = f"{tmp_path}/{history_size}"

        def ingest_batch(start, end):
            made_up(spark, name, start, end).write.parquet(f"{folder}/inbox", "append")
            stream_df = stream_dataset(spark, f"{folder}/inbox", name)
            checkpoint_dir = f"{folder}/state"
            query = job(spark, f"{folder}/tables").follow(
                stream_df, Schedule(checkpoint_dir), *models
            )
            query.awaitTermination()

        ingest_batch(-history_size, 3)
        # The batch contains duplicate rows and extends existing sessions, runs and surveys.
        return cost_of(lambda: ingest_batch(-150, 50), f"{folder}/tables")

    assert_bounded_cost_growth(
        [measure_batch_cost(HISTORY_SIZE), measure_batch_cost(10 * HISTORY_SIZE)],
        record_property,
    )


def test_document_update_io_is_bounded_as_store_and_collection_grow(
    spark, tmp_path, configure, cost_of, record_property
):
    configure({PART_BYTES_SETTING: "64000"})

    def make_documents(count):
        return spark.range(0, count, 1, 1).selectExpr(
            f"'handbook/' || {TEXT} AS path",
            f"{TIMESTAMP_EXPR} AS modification_time",
            "id AS length",
            "'handbook' AS collection",
            "'Rules' AS title",
            f"sha2({TEXT}, 256) AS pdf_text",
        )

    def measure_refresh_cost(count):
        folder = f"{tmp_path}/{count}"
        embedder = HashingEmbedder()
        store = DocumentStore(spark, f"{folder}/documents")
        store.load(make_documents(count))
        index = build_index(make_documents(count), f"{folder}/index", embedder)
        changes = make_documents(3).selectExpr(
            "*", "length AS change_id", "'put' AS kind"
        )
        cost = cost_of(lambda: refresh_index(index, store, changes, embedder), folder)
        assert index.passages().selectExpr("count(*)", "count(change_id)").first() == (
            count,
            3,
        )
        return cost

    assert_bounded_cost_growth(
        [measure_refresh_cost(HISTORY_SIZE), measure_refresh_cost(10 * HISTORY_SIZE)],
        record_property,
    )
