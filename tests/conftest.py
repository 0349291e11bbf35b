"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest
from pyspark import cloudpickle

from askfolio.models import configured
from askfolio.session import build_session
from askfolio.sources.datasets import read_dataset
from tests import doubles
from tests.odd_tables import write_empty_tables, write_edge_case_tables

cloudpickle.register_pickle_by_value(doubles)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared folder"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the C2 JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a half-hour offset to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return write_empty_tables(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd(spark, odd_dir):
    """Return a function that reads an edge-case table by name."""
    return lambda name: read_dataset(spark, odd_dir, name)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def journal(tmp_path):
    return doubles.CallRecorder(tmp_path / "journal")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hosted_models(configure, monkeypatch):
    """Configure the session to use hosted models at a fake endpoint backed by the offline models."""
    monkeypatch.setattr(configured, "Endpoint", doubles.offline_endpoint)
    model_settings = {
        f"spark.askfolio.{role}.model": "made-up"
        for role in ("chat", "judge", "embedding")
    }
    configure(model_settings | {"spark.askfolio.embedding.dimension": "64"})
    configure({"spark.askfolio.endpoint.url": "https://models.invalid"})
