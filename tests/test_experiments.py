import json
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, length, levenshtein, pandas_udf

from askfolio.models.base import ModelNotRestorable, ModelSetupError
from askfolio.models.offline import ExcerptChat, HashingEmbedder
from askfolio.operators import inference
from askfolio.operators.judging import ChatJudge
from askfolio.operators.run_analysis import unpivot_run_params, compute_run_scores
from askfolio.operators.scoring import Evaluator, summarize_scores
from askfolio.plans import calls, experiments, learning
from askfolio.plans.assistants import (
    Assistant,
    Models,
    deploy_best_logged_run,
    deploy_best_run,
    load_deployment,
)
from askfolio.plans.attempts import read_call_log
from askfolio.session import map_concurrently
from askfolio.settings import QaSettings
from askfolio.sources.run_store import RunStore, UnknownRunError
from askfolio.sources.tables import Log, Table
from askfolio.sources.vector_index import IndexMismatchError
from tests.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.doubles import (
    RandomChat,
    QuotaLimitedChat,
    RecordingChat,
    RecordingEmbedder,
    RecordingParser,
)


@pytest.fixture
def store(spark, folder):
    return RunStore(spark, folder)


def test_duplicate_question_is_sent_once_with_context_and_default_settings(
    spark, folder, journal
):
    documents = spark.createDataFrame(
        [("a", "far"), ("b", "near")], "path string, pdf_text string"
    )
    questions = spark.createDataFrame(
        [("Near?",), ("Near?",), (None,)], "inputs string"
    )
    assistant = Assistant.build(
        documents, folder, models=Models(chat=RecordingChat(journal))
    )
    answers = assistant.answer(questions)
    assert len(answers.collect()) == len(answers.collect()) == 3
    [call] = journal.entries()
    system_message, user_message = call["messages"]
    assert system_message["role"] == "system" and system_message["content"].endswith(
        "\n\nnear\n\nfar"
    )
    assert user_message == {"role": "user", "content": "Near?"}
    assert call["settings"] == [0.8, 256]


def test_load_by_run_id_restores_settings_and_models(odd, store, folder):
    settings = QaSettings(100, 10, 2, 0.1, 5, "Be brief.\n\n{question} {context}")
    models = Models(HashingEmbedder(32), ExcerptChat(3, "terse"))
    assistant = Assistant.build(
        odd("policy_documents"), f"{folder}/index", settings, models
    )
    assistant.save(store, "mine")
    reloaded = Assistant.load(RunStore(store.spark, folder), "mine")
    assert replace(reloaded, index=assistant.index) == assistant
    questions = odd("eval_questions")
    assert_same_frames(reloaded.answer(questions), assistant.answer(questions))
    with pytest.raises(IndexMismatchError):
        Assistant.load(store, "mine", embedder=HashingEmbedder())
    with pytest.raises(ValueError, match="other settings"):
        Assistant(assistant.index).save(store, "mine")


def test_unrestorable_model_is_never_substituted(odd, store):
    inputs = odd("policy_documents"), odd("eval_questions"), store
    run_id = experiments.run_qa_experiment(*inputs, models=Models(chat=RandomChat()))
    for overrides in ({}, {"chat": ExcerptChat()}):
        with pytest.raises(ModelNotRestorable, match="random"):
            deploy_best_logged_run(store, **overrides)
    assert not store.deployment.exists()
    assert deploy_best_logged_run(store, chat=RandomChat()) == run_id
    assert isinstance(load_deployment(store, chat=RandomChat()).chat, RandomChat)


def test_concurrent_runs_are_all_logged(odd, store):
    def run_experiment(num_chunks):
        inputs = (
            odd("policy_documents"),
            odd("eval_questions"),
            RunStore(store.spark, store.root),
        )
        return experiments.run_qa_experiment(*inputs, QaSettings(num_chunks=num_chunks))

    run_ids = map_concurrently(store.spark, run_experiment, [1, 2, 3, 4], at_once=4)
    assert {row.run_id for row in store.finished_runs().collect()} == set(run_ids)
    assert (store.metrics.read().count(), store.params.read().count()) == (
        4 * 18,
        4 * 8,
    )


@pytest.mark.parametrize("failing", ["chat", "judge"])
def test_run_finishes_only_after_failed_calls_are_retried(odd, store, journal, failing):
    def run_attempt(fails_on):
        model = RecordingChat(journal, fails_on)
        evaluator = Evaluator(ChatJudge(model))
        models = (
            Models(chat=model) if failing == "chat" else Models(evaluator=evaluator)
        )
        inputs = (odd("policy_documents"), odd("eval_questions"), store)
        calls_before = len(journal)
        experiments.run_qa_experiment(*inputs, models=models, run_id="mine")
        return len(journal) - calls_before

    call_count = run_attempt(fails_on="leave")
    [first_attempt] = store.attempts.read().collect()
    assert (
        first_attempt.status == "FAILED" and 0 < first_attempt.failed_calls < call_count
    )
    assert not store.metrics.exists() and deploy_best_logged_run(store) is None
    assert (run_attempt(None), run_attempt(None)) == (first_attempt.failed_calls, 0)
    statuses = store.attempts.read().orderBy("attempt").select("status").collect()
    assert statuses == [("FAILED",), ("FINISHED",), ("FINISHED",)]
    assert store.metrics.read().count() == 18
    assert store.evaluation("mine").read().count() == odd("eval_questions").count()


def test_crash_recovery_repeats_at_most_one_batch_of_calls(
    spark, odd, store, journal, monkeypatch
):
    monkeypatch.setattr(inference, "ROWS_PER_TASK", 20)
    test_set = spark.range(80).selectExpr(
        "'Question ' || id AS inputs", "'Yes' AS ground_truth"
    )
    inputs = odd("policy_documents"), test_set, store
    run_experiment = partial(experiments.run_qa_experiment, *inputs, run_id="mine")
    original_append, batch_sizes = Log.append, []

    def crash_on_third_batch(log, rows, batch=None):
        if log.path.endswith("traces"):
            batch_sizes.append(rows.count())
            if len(batch_sizes) == 3:
                raise OSError("made-up crash")
        original_append(log, rows, batch)

    monkeypatch.setattr(Log, "append", crash_on_third_batch)
    with pytest.raises(OSError, match="made-up crash"):
        run_experiment(models=Models(chat=QuotaLimitedChat(journal)))
    run_experiment(models=Models(chat=QuotaLimitedChat(journal)))
    assert len(journal) == 80 + batch_sizes[2] and max(batch_sizes) < 40
    assert store.traces("mine").read().count() == 80


def test_traces_can_be_read_as_call_log(spark, odd, store, journal):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    inputs = odd("policy_documents"), odd("eval_questions"), store
    run_id = experiments.run_qa_experiment(
        *inputs, models=Models(chat=RecordingChat(journal))
    )
    call_log = read_call_log(store, run_id)
    assert set(odd("run_calls").dtypes) <= set(call_log.dtypes)
    rows = collect_rows(call_log)
    assert len({row["call_id"] for row in rows}) == len(rows)
    assert all(
        row["called_at"] >= started_at and row["latency_ms"] >= 0 for row in rows
    )
    sent_messages = [
        [message["content"] for message in call["messages"]]
        for call in journal.entries()
    ]
    assert_same_rows(
        collect_rows(call_log.select("system_message", "inputs")), sent_messages
    )
    logged_metric = (
        store.metrics.read().where("metric = 'mean_answer_similarity'").first()
    )
    assert compute_run_scores(call_log).first().mean_answer_similarity == pytest.approx(
        logged_metric.value
    )


@pytest.mark.parametrize("run_id", ["missing", "../runs", ""])
def test_loading_unknown_run_raises(store, run_id):
    with pytest.raises(UnknownRunError):
        Assistant.load(store, run_id)


def test_settings_with_same_chunking_share_index(odd, store):
    candidates = [QaSettings(num_chunks=1), QaSettings(num_chunks=2)]
    documents = odd("policy_documents")
    test_set = odd("eval_questions")
    run_ids = experiments.sweep_settings(documents, test_set, store, candidates)
    assert len({store.load_setup(run_id)["index"] for run_id in run_ids}) == 1
    assert store.metrics_of(run_ids).count() == 2 * 18


def test_chunk_size_tuning_stops_at_optimum_and_reruns_reuse_results(
    spark, store, journal
):
    text = " ".join(f"w{i:02d}" for i in range(12))
    documents = spark.createDataFrame([("a", text)], "path string, pdf_text string")
    test_set = spark.createDataFrame(
        [("w00", text)], "inputs string, ground_truth string"
    )
    initial_settings = QaSettings(24, 8, 1)
    models = Models(RecordingEmbedder(journal))

    def run_tuning():
        chunk_sizes = [12, 24, 36, 48, 60, 72]
        results = experiments.tune_chunk_size(
            documents, test_set, store, "a", initial_settings, models, chunk_sizes
        )
        return sorted(results.collect()), len(journal)

    steps, embedding_count = run_tuning()
    assert steps == [
        (12, 1, 2.0, False),
        (24, 0, 3.0, False),
        (36, 1, 4.0, False),
        (48, 2, 5.0, True),
        (60, 3, 5.0, False),
    ]
    assert run_tuning() == (steps, embedding_count)


def test_resumed_job_reuses_completed_stages(odd, folder, journal):
    job = partial(
        experiments.answer_from_files, odd("pdf_files"), odd("eval_questions")
    )
    embedder = RecordingEmbedder(journal)
    parser = RecordingParser(journal)
    failing_models = Models(embedder, RecordingChat(journal, "leave", ModelSetupError))
    with pytest.raises(PythonException):
        job(f"{folder}/a", models=failing_models, parser=parser)

    def get_parse_and_embed_entries():
        return [e for e in journal.entries() if isinstance(e, int) or "leave rule" in e]

    processed_count = len(get_parse_and_embed_entries())
    flaky_models = Models(embedder, RecordingChat(journal, "leave"))
    assert (
        not job(f"{folder}/a", models=flaky_models).where("error IS NOT NULL").isEmpty()
    )
    resumed_df = job(f"{folder}/a", models=Models(embedder), parser=parser)
    assert len(get_parse_and_embed_entries()) == processed_count
    assert_same_frames(resumed_df, job(f"{folder}/b"))


def test_deployment_is_unchanged_when_no_run_qualifies(odd, store):
    runs = odd("experiment_runs")
    deploy_args = (odd("run_calls"), odd("policy_documents"), store)
    run_id = deploy_best_run(runs, *deploy_args)
    assert (
        deploy_best_run(runs.where("chunk_overlap > chunk_size"), *deploy_args) is None
    )
    best_run = runs.where(col("run_id") == run_id).first()
    settings = QaSettings(
        best_run.chunk_size, best_run.chunk_overlap, best_run.num_chunks
    )
    assert load_deployment(store).settings == settings


def test_reading_stored_replies_makes_no_model_calls(spark, odd, folder, journal):
    replies = Table(spark, folder)
    calls.replay_calls(
        odd("run_calls"), odd("experiment_runs"), RecordingChat(journal), replies
    )
    assert len(replies.read().where("status = 'ok'").collect()) == len(journal)


def test_only_unanswered_calls_are_retried(odd, folder, journal):
    call_table = calls.store_calls(odd("run_calls"), folder)
    runs = odd("experiment_runs")
    calls.retry_failed_calls(call_table, runs, RecordingChat(journal, fails_on="𠮟"))
    retried = call_table.read().where("retried").collect()
    failed_again = [row for row in retried if row.answer is None and row.call_error]
    assert len(journal) == len(retried) > len(failed_again) > 0
    for _ in range(2):
        calls.retry_failed_calls(call_table, runs, RecordingChat(journal))
        assert len(journal) == len(retried) + len(failed_again)
    expected_table = calls.store_calls(odd("run_calls"), f"{folder}-direct")
    calls.retry_failed_calls(expected_table, runs, ExcerptChat())
    assert_same_frames(call_table.read(), expected_table.read())


def test_run_logging_is_idempotent(odd, store):
    row_counts = []
    for _ in range(2):
        calls.log_call_metrics(odd("run_calls"), store)
        store.log_params(unpivot_run_params(odd("experiment_runs")))
        row_counts.append((store.metrics.read().count(), store.params.read().count()))
    assert row_counts[0] == row_counts[1]


def test_evaluator_supports_custom_scorers(spark):
    @pandas_udf("double")
    def uppercase_score(texts: pd.Series) -> pd.Series:
        return texts.str.isupper().astype(float)

    extra_metrics = {"edits": levenshtein}
    evaluator = Evaluator(
        count_tokens=length, toxicity=uppercase_score, extra_metrics=extra_metrics
    )
    df = spark.createDataFrame(
        [("NO", "NOT"), ("sure", "s")], "said string, wanted string"
    )
    scored_df = evaluator.score_answers(df, prediction="said", target="wanted")
    metrics = dict(summarize_scores(scored_df, [], evaluator.answer_scores).collect())
    assert metrics["token_count/v1/mean"] == 3
    assert metrics["toxicity/v1/ratio"] == 0.5
    assert metrics["edits/v1/p90"] == pytest.approx(2.8)


def test_held_out_scores_do_not_leak_into_judge_training(odd, folder):
    call_log = odd("run_calls")
    altered_reply = expr("""IF(call_id % 5 = 0, '{"score": 1}', judge_reply)""")
    altered_log = call_log.withColumn("judge_reply", altered_reply)
    baseline = learning.train_similarity_judge(call_log, f"{folder}/a")
    retrained = learning.train_similarity_judge(altered_log, f"{folder}/b")
    assert_same_frames(baseline.predictions, retrained.predictions.drop("label"))
    assert json.loads(Path(folder, "a/held_out.json").read_text()) == baseline.held_out
    assert baseline.held_out != retrained.held_out


def test_held_out_votes_do_not_leak_into_vote_model_training(odd, folder):
    events = odd("chat_events")
    altered_events = events.withColumn(
        "liked", expr("IF(voted_event_id % 5 = 0, 'False', liked)")
    )
    baseline = learning.train_vote_model(events, f"{folder}/a")
    retrained = learning.train_vote_model(altered_events, f"{folder}/b")
    assert_same_frames(baseline.predictions, retrained.predictions.drop("label"))
    assert retrained.held_out["roc_area"] is None
