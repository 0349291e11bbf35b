"""Tests for answering more questions than fit in one task. All test data is synthetic."""

from askfolio.operators import gathering
from askfolio.plans.assistants import Assistant
from askfolio.plans.chat import quoted_sources
from tests.compare import assert_same_rows, collect_rows


def test_passthrough_answers_match_joined_answers(spark, folder, monkeypatch):
    documents = spark.range(0, 12, 1, 1).selectExpr(
        "'app' || id % 2 || '/' || id AS path",
        "'rule ' || id || ' on leave' AS pdf_text",
    )
    turns = spark.range(0, 400, 1, 2).selectExpr(
        "id div 2 AS `turn.no`",
        "CASE WHEN id < 200 THEN 'app0' WHEN id < 390 THEN 'app' || id % 3 END AS collection",
        "CASE WHEN id < 150 THEN 'leave' WHEN id % 7 > 0 THEN 'rule ' || id % 20 END user_message",
    )
    assistant = Assistant.build(documents, folder)
    joined_df = assistant.answer_turns(turns, quoted_sources)
    monkeypatch.setattr(gathering, "HITS_PER_TASK", 64)
    passthrough_df = assistant.answer_turns(turns, quoted_sources)
    assert passthrough_df.dtypes == joined_df.dtypes
    assert_same_rows(collect_rows(passthrough_df), collect_rows(joined_df))


def test_only_large_scopes_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(gathering, "HITS_PER_TASK", 100)
    questions = spark.range(0, 400, 1, 1).selectExpr(
        "id", "least(id div 20, 3) AS _scope"
    )
    hits = questions.selectExpr("*", "1 AS rank", "_scope AS app")
    contexts = gathering.gather_contexts(questions, hits, "id", ["app"], k=1)
    app_partitions = set(
        contexts.selectExpr("context[0].app", "spark_partition_id()").collect()
    )
    partition_counts = [
        sum(app == scope for app, _ in app_partitions) for scope in range(4)
    ]
    assert partition_counts[:3] == [1, 1, 1] and partition_counts[3] > 2
