"""The hosted models that a session names in its ``spark.askfolio.*`` settings.

The roles are ``chat``, ``judge`` and ``embedding``. Each may have its own address, key and quota,
as in ``spark.askfolio.judge.url``, and takes what it lacks from ``spark.askfolio.endpoint.*``.
"""

from pyspark.sql import SparkSession

from askfolio.models.base import ModelSetupError
from askfolio.models.hosted import Endpoint, HostedChat, HostedEmbedder

CONFIG_PREFIX = "spark.askfolio."

# Maps each optional config key to its Endpoint field and type.
_ENDPOINT_OPTIONS = {
    "keyVariable": ("key_variable", str),
    "keyHeader": ("key_header", str),
    "queryString": ("query_string", str),
    "requestsPerMinute": ("requests_per_minute", float),
    "tasks": ("tasks", int),
}


def has_endpoint(spark: SparkSession, role: str) -> bool:
    return _get_setting(spark, role, "url") is not None


def get_configured_endpoint(spark: SparkSession, role: str) -> Endpoint:
    options = {
        field: convert(value)
        for name, (field, convert) in _ENDPOINT_OPTIONS.items()
        if (value := _get_setting(spark, role, name)) is not None
    }
    return Endpoint(_get_required_setting(spark, role, "url"), **options)


def get_configured_chat(spark: SparkSession) -> HostedChat:
    return HostedChat(
        get_configured_endpoint(spark, "chat"),
        _get_required_setting(spark, "chat", "model"),
    )


def get_configured_judge_model(spark: SparkSession) -> HostedChat:
    endpoint = get_configured_endpoint(spark, "judge")
    return HostedChat(
        endpoint, _get_required_setting(spark, "judge", "model"), json_replies=True
    )


def get_configured_embedder(spark: SparkSession) -> HostedEmbedder:
    endpoint = get_configured_endpoint(spark, "embedding")
    name = _get_required_setting(spark, "embedding", "model")
    return HostedEmbedder(
        endpoint, name, int(_get_required_setting(spark, "embedding", "dimension"))
    )


def _get_setting(spark: SparkSession, role: str, name: str) -> str | None:
    fallback = spark.conf.get(f"{CONFIG_PREFIX}endpoint.{name}", None)
    return spark.conf.get(f"{CONFIG_PREFIX}{role}.{name}", fallback)


def _get_required_setting(spark: SparkSession, role: str, name: str) -> str:
    value = _get_setting(spark, role, name)
    if value is None:
        raise ModelSetupError(
            f"{CONFIG_PREFIX}{role}.{name} must be set to use a hosted {role} model"
        )
    return value
