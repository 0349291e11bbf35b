import re
import shutil

import pytest

from askfolio.cli import available_queries, build_parser
from askfolio.streaming.chat import ChatAnswers, HourlyActivity
from askfolio.workspace import new_scratch_table_name
from tests.odd_tables import make_pdf


@pytest.fixture
def run(spark, capsys):
    def run_job(*positional_args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        args = build_parser().parse_args([*positional_args, *flags])
        args.job(spark, args)
        return capsys.readouterr().out

    return run_job


def test_end_to_end_from_pdf_ingestion_to_chat(spark, run, odd_dir, tmp_path):
    # Create a synthetic policy document and test set.
    (tmp_path / "landing/a").mkdir(parents=True)
    (tmp_path / "landing/a/leave.pdf").write_bytes(make_pdf([["Leave is 25 days."]]))
    (tmp_path / "test.csv").write_text(
        "inputs,ground_truth\nHow much leave?,leave is 25 days\n"
    )
    raw_table = new_scratch_table_name(spark, "raw")
    document_table = new_scratch_table_name(spark, "documents")
    path_options = {
        "folder": tmp_path / "landing",
        "checkpoint": tmp_path / "checkpoint",
    }
    run("ingest", raw_table=raw_table, document_table=document_table, **path_options)

    store = tmp_path / "runs"
    report = run(
        "experiment",
        documents=document_table,
        test_set=tmp_path / "test.csv",
        store=store,
    )
    assert re.search(r"exact_match/v1/mean\| *1.0", report)
    run_options = {"store": store, "run_id": re.search(r"Run (\w+)", report)[1]}

    output = tmp_path / "answers"
    run(
        "answer",
        questions=f"{odd_dir}/eval_questions.parquet",
        output=output,
        **run_options,
    )
    answer = spark.read.parquet(str(output)).filter("inputs = 'leave'").first().answer
    assert answer == "leave is 25 days"

    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/chat_events.parquet", tmp_path / "inbox")
    run("chat", inbox=tmp_path / "inbox", output=tmp_path / "chat", **run_options)
    answers = (
        ChatAnswers(spark, f"{tmp_path}/chat/answers").read().filter("answer != ''")
    )
    assert answers.select("collection", "answer").distinct().collect() == [
        ("a", answer)
    ]
    assert HourlyActivity(spark, f"{tmp_path}/chat/activity").read().count() > 0


def test_summarize_command_reports_metrics(spark, run, odd_dir, folder):
    table = new_scratch_table_name(spark, "summary")
    options = {
        "survey": f"{odd_dir}/survey.parquet",
        "summary_table": table,
        "store": folder,
    }
    report = run("summarize", max_output_tokens=1, **options)
    assert re.search(r"token_count/v1/mean\| *1.0", report)


def test_builtin_queries_are_documented_and_runnable(run, odd_dir):
    assert all(query.__doc__ for query in available_queries().values())
    assert "bad_encoding" in run("query", "validate_csv_uploads", data=odd_dir)
