"""Tests for query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, zeroifnull

from askfolio import partitioning
from askfolio.operators import conversations, run_analysis
from askfolio.operators.blocks import SearchLimits
from askfolio.operators.distances import MatchSpec
from askfolio.operators.rows import number_duplicates
from askfolio.operators.running import with_running_aggregates
from askfolio.operators.search import nearest
from askfolio.plans.assistants import Assistant
from askfolio.queries import calls, chat, runs, surveys
from askfolio.sources.keyed_tables import PART_BYTES_SETTING, KeyedTable
from askfolio.workspace import materialize
from tests.compare import assert_same_frames, get_physical_plan

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def nothing_counts_as_small(configure, monkeypatch):
    configure(CLUSTER_CONF)
    for limit in ("MAX_BROADCAST_BYTES", "_ROW_GROUP_BYTES", "_SMALLEST_SPLIT_BYTES"):
        monkeypatch.setattr(partitioning, limit, 0)


def largest_share(rows):
    sizes = rows.groupBy(spark_partition_id()).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.mark.parametrize("widths", [[100], [1000, 10]], ids=str)
def test_running_aggregates_match_window_and_split_hot_key(spark, widths):
    df = spark.range(-3000, 3000).selectExpr(
        "id",
        "CASE id % 20 WHEN 0 THEN 1 WHEN 1 THEN 2 END AS key",
        "nullif(id % 7, 1) AS value",
    )
    value = col("value")
    buckets = [floor(col("id") / width) for width in widths]
    measures = {kind: {kind: value} for kind in ("sums", "maxima", "totals", "peaks")}
    actual = with_running_aggregates(df, ["key"], ["id"], buckets, **measures)
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = {
        "sums": zeroifnull(F.sum(value).over(preceding_window)),
        "maxima": F.max(value).over(preceding_window),
        "totals": F.sum(value).over(key_window),
        "peaks": F.max(value).over(key_window),
    }
    assert_same_frames(actual, df.withColumns(expected))
    assert largest_share(actual) < 0.3


def test_number_duplicates_matches_row_number_without_skew(spark):
    key_expr = "CASE WHEN id < 5 THEN id WHEN id < 2005 THEN 5 WHEN id < 4006 THEN 6 END AS key"
    df = (
        spark.range(0, 100_000, 1, 8)
        .selectExpr(key_expr)
        .selectExpr("key", "string(key) AS `a.b`")
    )
    actual = number_duplicates(df, "key", "copy_no")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    assert actual.exceptAll(df.withColumn("copy_no", row_number)).isEmpty()
    assert actual.count() == 100_000 and actual.columns == ["key", "a.b", "copy_no"]
    assert largest_share(actual) < 0.3


@pytest.mark.parametrize(("key_chars", "is_broadcast"), [(10, True), (2000, False)])
def test_hits_are_broadcast_only_within_size_limit(spark, key_chars, is_broadcast):
    vector_expr = "array(float(id)) AS embedding"
    questions = spark.range(0, 3, 1, 1).selectExpr("id AS qid", vector_expr)
    passages = spark.range(0, 20, 1, 2).selectExpr(
        f"lpad(id, {key_chars}) AS path", "id", vector_expr
    )
    match = MatchSpec(["qid"], ["path"], k=1)
    limits = SearchLimits(broadcast_bytes=1000)
    hits = nearest(questions, passages, match, carry=["id"], limits=limits)
    assert ("BroadcastHashJoin" in get_physical_plan(hits)) == is_broadcast
    assert sorted(hits.select("qid", "id").collect()) == [(0, 0), (1, 1), (2, 2)]


@pytest.fixture
def answer_one_question_many_times(spark, odd, folder):
    questions = spark.range(0, 40_000, 1, 8).selectExpr("id", "'leave' AS inputs")
    assistant = Assistant.build(odd("policy_documents"), folder)
    return lambda: assistant.answer(materialize(questions, "questions")).select(
        "id", "answer"
    )


def test_hot_question_key_is_salted(
    answer_one_question_many_times, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1000)
    answers = answer_one_question_many_times()
    assert largest_share(answers) < 0.3
    assert answers.count() == answers.dropna().distinct().count() == 40_000


def test_falls_back_to_aqe_skew_join_when_salts_cannot_be_broadcast(
    answer_one_question_many_times,
):
    answers = answer_one_question_many_times()
    answers.toArrow()
    assert "skew=true" in get_physical_plan(answers)


def test_large_group_is_written_and_read_in_multiple_partitions(
    spark, folder, configure
):
    configure(
        {PART_BYTES_SETTING: "16000", "spark.sql.files.maxPartitionBytes": "32000"}
    )
    table = KeyedTable(spark, folder, ["question", "id"])
    table.overwrite(spark.range(0, 5000, 1, 1).withColumn("question", lit("Why?")))
    assert len(table.read().inputFiles()) >= 4
    assert largest_share(table.parts_of(table.read().select("question"))) < 0.3


def test_pair_question_scores_avoids_skew_for_large_run(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1000)
    salted_join = run_analysis.salted_join
    joined_dfs = []

    def record_join(*args):
        joined_dfs.append(salted_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(run_analysis, "salted_join", record_join)
    mean_scores = spark.range(100_000).selectExpr(
        "IF(id < 90000, 'huge', 'small') AS run_id",
        "string(id % 90000) AS inputs",
        "1D AS after",
    )
    run_pairs = spark.sql("SELECT 'huge' AS run_id, 'small' AS previous_run_id")
    score_pairs = run_analysis.pair_question_scores(
        run_pairs, materialize(mean_scores, "means")
    )
    assert score_pairs.count() == 10_000
    assert max(map(largest_share, [*joined_dfs, score_pairs])) < 0.3


def test_history_lengths_avoid_skew_for_session_burst(spark):
    events = spark.range(20_000).selectExpr(
        "id AS event_id",
        "IF(id % 10 = 0, id, 0) AS session_id",
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2025-03-03') AS event_time",
        "IF(id % 50 = 1, 'clear', 'message') AS kind",
        "'Why?' AS user_message",
    )
    lengths = conversations.compute_history_lengths(events).filter("history_length > 0")
    assert largest_share(lengths) < 0.3


@pytest.mark.parametrize(
    "query",
    [
        runs.compare_runs,
        runs.run_regressions,
        chat.latest_question,
        chat.frequent_questions_approx,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, odd_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        calls.render_chat_prompt,
        surveys.pack_survey_batches,
    ],
)
def test_text_processing_uses_no_python_udfs(spark, odd_dir, query):
    assert not re.search("Python|Arrow", get_physical_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (runs.best_run, "context|ground_truth"),
        (chat.reset_history, "bot_message"),
        (chat.feedback_daily, "_message"),
    ],
)
def test_unused_text_columns_are_pruned(spark, odd_dir, query, unread):
    assert not re.search(
        f"ReadSchema: .*({unread})", get_physical_plan(query(spark, odd_dir))
    )


def test_judge_reply_is_parsed_once(spark, odd_dir):
    assert (
        get_physical_plan(runs.hardest_questions(spark, odd_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize("query", [runs.hardest_questions])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, odd_dir))
    )
