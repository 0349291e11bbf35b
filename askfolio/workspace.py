"""Shared scratch space for intermediate results.

All data is stored under the folder configured in ``spark.checkpoint.dir``, so a result
stays readable if the executor that computed it is lost.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from askfolio.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def get_application_folder(spark: SparkSession) -> str:
    """This application's own part of the shared folder, which is removed when it ends."""
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = files.make_temporary_folder(spark, parent)
        return _roots[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the active :func:`scratch_scope`, or else the application."""
    return f"{_scope.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that this thread created inside the ``with`` block."""
    with files.temporary_folder(spark, get_application_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_table_name(spark: SparkSession, prefix: str) -> str:
    """Return a unique catalog table name located in the application's scratch space."""
    root = get_application_folder(spark)
    database = root.rpartition("/")[2].replace("-", "_")
    location = f"{root}/tables".replace("'", r"\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return f"{database}.{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This prevents later actions from repeating model calls. It also gives the planner accurate size
    statistics, so that it broadcasts the result only when it is small.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)
