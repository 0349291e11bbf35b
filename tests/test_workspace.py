from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from askfolio import partitioning
from askfolio.session import default_settings
from askfolio.workspace import materialize, get_shared_folder
from tests.compare import get_physical_plan


def make_fake_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in unquote(path) for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_local_session_does_not_require_checkpoint_dir():
    assert get_shared_folder(make_fake_session("local[*]")).startswith("file:")


def test_default_settings_preserve_user_config_and_revert_on_exit(spark, configure):
    configure({"test.chosen": "mine"})
    with default_settings(spark, {"test.chosen": "default", "test.open": "default"}):
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
        "mine",
        None,
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        partitioning.repartition_if_small(spark.range(10))
    )
    assert "Exchange" not in get_physical_plan(
        partitioning.repartition_if_small(spark.range(10**10))
    )


def test_broadcast_threshold_uses_in_memory_size(spark):
    compressible_df = materialize(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text"), "text"
    )
    row_bytes, total_bytes = map(
        partitioning.measured_bytes, (compressible_df.limit(1), compressible_df)
    )
    assert row_bytes <= partitioning.MAX_BROADCAST_BYTES < total_bytes
