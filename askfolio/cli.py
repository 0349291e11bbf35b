"""Run the document, question-answering and survey jobs from the command line.

A TABLE is a Parquet path if it holds a slash, and a catalog table otherwise. The offline models
are used unless the spark.askfolio.* settings name a service. A saved run brings its own models.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from askfolio import queries
from askfolio.models import configured
from askfolio.operators.judging import ChatJudge
from askfolio.operators.scoring import Evaluator
from askfolio.plans import reevaluation
from askfolio.plans.assistants import (
    Assistant,
    Models,
    deploy_best_logged_run,
    load_deployment,
)
from askfolio.plans.experiments import run_qa_experiment
from askfolio.plans.ingestion import ingest_documents
from askfolio.plans.summaries import run_survey_experiment
from askfolio.plans.uploads import load_test_sets
from askfolio.session import build_session
from askfolio.settings import QaSettings, SummarySettings
from askfolio.sources.datasets import stream_dataset
from askfolio.sources.pdf import parse_text_export, parse_with_pypdf
from askfolio.sources.replies import get_reply_cache
from askfolio.sources.run_store import RunStore
from askfolio.sources.tables import Table, create_scratch_table
from askfolio.streaming.batches import Schedule
from askfolio.streaming.chat import (
    ChatAnswers,
    HourlyActivity,
    SessionHistories,
    Verdicts,
)

Query = Callable[[SparkSession, str], DataFrame]

PDF_PARSERS = {"text-export": parse_text_export, "pypdf": parse_with_pypdf}


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new PDFs of a folder and replace the table of document texts."""
    tables = (args.raw_table, args.document_table)
    parser = PDF_PARSERS[args.parser]
    unreadable = ingest_documents(
        spark, args.folder, args.checkpoint, *tables, parser=parser
    )
    _preview("Unreadable files", unreadable)


def experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index documents, answer and score a CSV test set, and log the run."""
    documents = _read_table(spark, args.documents)
    store = RunStore(spark, args.store)
    setup = store, _build_qa_settings(args), _build_models(spark), args.run_id
    _preview_run(
        store, run_qa_experiment(documents, _load_test_set(spark, args), *setup)
    )


def reevaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply document changes to the store's index, and log a run that sends only new calls."""
    documents = _read_table(spark, args.documents)
    store = RunStore(spark, args.store)
    changes = _read_table(spark, args.changes) if args.changes else None
    setup = store, _build_qa_settings(args), _build_models(spark), args.run_id
    attempt = reevaluation.reevaluate(
        _load_test_set(spark, args), documents, changes, *setup
    )
    _preview_run(store, attempt.run_id)


def deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the store's finished run with the highest metric its deployment."""
    run_id = deploy_best_logged_run(RunStore(spark, args.store), args.metric)
    if run_id is None:
        raise SystemExit(f"no finished run in {args.store} has {args.metric}")
    print(f"Deployed run {run_id}")


def answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a table of questions with a saved run, into a new Parquet folder."""
    assistant = _load_assistant(spark, args)
    questions = _read_table(spark, args.questions)
    replies = get_reply_cache(
        spark, RunStore(spark, args.store).replies.folder, assistant.chat
    )
    assistant.answer(questions, question=args.column, replies=replies).write.parquet(
        args.output
    )


def chat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow arriving chat events: answer messages, and keep histories, verdicts and activity."""
    assistant = _load_assistant(spark, args)
    events = stream_dataset(spark, args.inbox, "chat_events")

    def start(job: type, name: str, *extra):
        schedule = Schedule(f"{args.output}/checkpoints/{name}", args.every)
        return job(spark, f"{args.output}/{name}").follow(events, schedule, *extra)

    ChatAnswers(spark, f"{args.output}/answers").resend_failed(assistant)
    running = [
        start(ChatAnswers, "answers", assistant),
        start(SessionHistories, "histories"),
        start(Verdicts, "feedback"),
        start(HourlyActivity, "activity"),
    ]
    # Waiting on each in turn notices the failure of any of them.
    while running:
        running = [stream for stream in running if not stream.awaitTermination(1)]


def summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise each question of a survey sheet, score the summaries and log the run."""
    template = (
        args.template.read_text() if args.template else SummarySettings.prompt_template
    )
    settings = SummarySettings(template, args.temperature, args.max_output_tokens)
    sheet = _read_table(spark, args.survey)
    store = RunStore(spark, args.store)
    inputs = sheet, args.summary_table, store, _build_models(spark).chat, settings
    _preview_run(store, run_survey_experiment(*inputs, run_id=args.run_id))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _preview(args.name, result)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a table or index that only its earlier versions use."""
    for folder in Table(spark, args.table).superseded_folders():
        print(folder)


def available_queries() -> dict[str, Query]:
    """The public functions of :mod:`askfolio.queries` that return a DataFrame."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(found.name) for found in modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if function.__annotations__.get("return") is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    layout = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(prog="askfolio", description=__doc__, **layout)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Callable, **required: str) -> argparse.ArgumentParser:
        about = job.__doc__
        command = commands.add_parser(
            job.__name__, help=about, description=about, **layout
        )
        command.set_defaults(job=job)
        for name, kind in required.items():
            command.add_argument(
                f"--{name.replace('_', '-')}", required=True, metavar=kind
            )
        return command

    def add_settings(
        command: argparse.ArgumentParser, defaults: type, *names: str
    ) -> None:
        command.add_argument(
            "--template", type=Path, metavar="FILE", help="the prompt template"
        )
        for name in (*names, "temperature", "max_output_tokens"):
            value = getattr(defaults, name)
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )

    command = add(
        ingest,
        folder="PATH",
        checkpoint="PATH",
        raw_table="NAME",
        document_table="NAME",
    )
    command.add_argument("--parser", choices=PDF_PARSERS, default="text-export")
    for job in (experiment, reevaluate):
        command = add(job, documents="TABLE", test_set="PATH", store="PATH")
        add_settings(command, QaSettings, "chunk_size", "chunk_overlap", "num_chunks")
        command.add_argument("--run-id", metavar="ID", help="a run to resume")
    command.add_argument(
        "--changes", metavar="TABLE", help="puts and deletes of documents"
    )
    command = add(deploy, store="PATH")
    command.add_argument("--metric", default="mean_answer_similarity")
    command = add(answer, store="PATH", questions="TABLE", output="PATH")
    command.add_argument("--run-id", metavar="ID", help="default: the deployed run")
    command.add_argument("--column", default="inputs", help="the column of questions")
    command = add(chat, store="PATH", inbox="PATH", output="PATH")
    command.add_argument("--run-id", metavar="ID", help="default: the deployed run")
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    command = add(summarize, survey="TABLE", summary_table="NAME", store="PATH")
    add_settings(command, SummarySettings)
    command.add_argument("--run-id", metavar="ID", help="a run to resume")
    add(superseded, table="PATH")

    known = available_queries()
    command = add(query, data="PATH")
    command.add_argument("name", choices=known, metavar="NAME")
    command.add_argument(
        "--output", metavar="PATH", help="write Parquet instead of a preview"
    )
    command.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in sorted(known.items())
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("askfolio").setLevel(logging.INFO)
    args.job(
        build_session(settings=dict(pair.split("=", 1) for pair in args.conf)), args
    )


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table) if "/" in table else spark.table(table)


def _load_test_set(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rejects = create_scratch_table(spark, "rejects")
    test_set = load_test_sets(args.test_set, rejects)
    _preview("Rejected files and records", rejects.read())
    return test_set


def _build_qa_settings(args: argparse.Namespace) -> QaSettings:
    return QaSettings(
        args.chunk_size,
        args.chunk_overlap,
        args.num_chunks,
        args.temperature,
        args.max_output_tokens,
        args.template.read_text() if args.template else QaSettings.system_prompt,
    )


def _load_assistant(spark: SparkSession, args: argparse.Namespace) -> Assistant:
    store = RunStore(spark, args.store)
    return Assistant.load(store, args.run_id) if args.run_id else load_deployment(store)


def _build_models(spark: SparkSession) -> Models:
    hosted = {}
    if configured.has_endpoint(spark, "embedding"):
        hosted["embedder"] = configured.get_configured_embedder(spark)
    if configured.has_endpoint(spark, "chat"):
        hosted["chat"] = configured.get_configured_chat(spark)
    if configured.has_endpoint(spark, "judge"):
        hosted["evaluator"] = Evaluator(
            ChatJudge(configured.get_configured_judge_model(spark))
        )
    return Models(**hosted)


def _preview(heading: str, rows: DataFrame) -> None:
    print(f"{heading}:")
    rows.show(truncate=60)


def _preview_run(store: RunStore, run_id: str) -> None:
    attempts = store.attempts.read()
    _preview(
        f"Run {run_id}", attempts.filter(attempts.run_id == run_id).orderBy("attempt")
    )
    if store.metrics.exists():
        _preview("Metrics", store.metrics_of([run_id]).drop("run_id").orderBy("metric"))
