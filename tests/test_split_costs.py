"""Tests that chunking uses little more worker memory than its input. All texts are synthetic."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace

from askfolio.operators import chunking
from askfolio.plans import assistants, experiments
from askfolio.settings import Chunking, QaSettings
from askfolio.sources.run_store import RunStore

MAX_COPIES = 1.5


@pytest.fixture
def documents(spark):
    """Return a single 2 MB document with an emoji that quadruples its size as a Python string."""
    text_expr = "concat(repeat('Leave is granted. ', 120000), '🙂') AS pdf_text"
    return spark.range(0, 1, 1, 1).selectExpr(
        "'app/a.pdf' AS path", "'app' AS collection", text_expr
    )


@pytest.fixture
def store(spark, folder):
    return RunStore(spark, folder)


@pytest.fixture
def copies_held(monkeypatch):
    """Return a function that measures a job's first Arrow UDF's memory as a multiple of its input."""
    arrow_udf = F.arrow_udf

    def profiling_arrow_udf(return_type):
        def decorator(func):
            def profiled(texts: pa.Array) -> pa.Array:
                # Warm up: the first call imports modules regardless of its input.
                func(pa.array(["a"]))
                tracemalloc.start()
                used_bytes = func(texts).nbytes + tracemalloc.get_traced_memory()[1]
                tracemalloc.stop()
                raise RuntimeError(f"held {used_bytes / texts.nbytes:.2f} copies")

            return arrow_udf(return_type)(profiled)

        return decorator

    def measure(job, *args):
        monkeypatch.setattr(F, "arrow_udf", profiling_arrow_udf)
        with pytest.raises(PythonException) as exc_info:
            job(*args)
        return float(re.search(r"held ([\d.]+) copies", str(exc_info.value))[1])

    return measure


def test_tune_chunk_size_memory_is_bounded(documents, odd, store, copies_held):
    args = documents, odd("eval_questions"), store, "size"
    assert copies_held(experiments.tune_chunk_size, *args) < MAX_COPIES


def test_profile_chunkings_memory_is_bounded(documents, copies_held):
    def job():
        chunking.profile_chunkings(
            documents, [Chunking(900, 300), Chunking(500, 10)]
        ).collect()

    assert copies_held(job) < MAX_COPIES


@pytest.mark.parametrize("separator", ["\n\n", "\n", ""])
def test_chunk_documents_memory_is_bounded_for_any_separator(
    documents, copies_held, separator
):
    texts = documents.withColumn(
        "pdf_text", replace("pdf_text", lit(" "), lit(separator))
    )
    assert copies_held(lambda: chunking.chunk_documents(texts).count()) < MAX_COPIES


def test_sweep_settings_memory_is_bounded(documents, odd, store, copies_held):
    args = documents, odd("eval_questions"), store, [QaSettings(), QaSettings(500, 10)]
    assert copies_held(experiments.sweep_settings, *args) < MAX_COPIES


def test_save_run_memory_is_bounded(documents, store, copies_held):
    assert (
        copies_held(assistants.save_run, documents, store, QaSettings(500, 10))
        < MAX_COPIES
    )


def test_deploy_best_run_memory_is_bounded_with_large_overlap(
    documents, odd, store, copies_held
):
    large_overlap_cols = {"chunk_size": lit(900), "chunk_overlap": lit(700)}
    history = odd("experiment_runs").withColumns(large_overlap_cols), odd("run_calls")
    assert (
        copies_held(assistants.deploy_best_run, *history, documents, store) < MAX_COPIES
    )
