"""Tests for model calls. The service, its URL and its API key are all fake."""

import io
import json
import math
import pickle
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from askfolio.models import configured, hosted
from askfolio.models.base import ModelSetupError, describe_model, restore_model
from askfolio.models.hosted import (
    Endpoint,
    HostedChat,
    HostedEmbedder,
    RequestFailed,
    Response,
)
from askfolio.operators import inference
from askfolio.operators.inference import embed_text, generate_text
from askfolio.operators.judging import ChatJudge
from tests.doubles import RandomChat, RecordingChat, RecordingEmbedder

CHAT_MESSAGES = [{"role": "user", "content": "Hello"}]
SUCCESS_RESPONSE = Response(200, b'{"choices": [{"message": {"content": "Hi"}}]}')


class FakeService:
    """Return queued responses in order and record requests. The clock advances only on sleep."""

    def __init__(self):
        self.responses = []
        self.requests = []
        self.times = []
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds

    def __call__(self, url, headers, body, timeout):
        self.requests.append((url, headers, json.loads(body)))
        self.times.append(self.now)
        response = self.responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def endpoint(self, *responses, **options):
        self.responses += responses
        options = {"requests_per_minute": math.inf, "transport": self} | options
        return Endpoint("https://models.invalid/v1/", **options)


@pytest.fixture
def service(monkeypatch):
    service = FakeService()
    monkeypatch.setattr(hosted, "time", service)
    monkeypatch.setattr(hosted, "_next_request_at", {})
    return service


@pytest.fixture
def texts(spark):
    rows = [("fine",), ("fine",), ("bad",), (None,)]
    return spark.createDataFrame(rows, "text string").coalesce(1)


def test_chat_request_includes_settings_and_api_key(service, monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not-a-secret")
    chat = HostedChat(
        service.endpoint(
            SUCCESS_RESPONSE, key_variable="MADE_UP_KEY", query_string="v=2"
        ),
        "m",
    )
    assert b"not-a-secret" not in pickle.dumps(chat)
    assert chat.reply(CHAT_MESSAGES, 0.8, 256) == "Hi"
    [(url, headers, body)] = service.requests
    assert url == "https://models.invalid/v1/chat/completions?v=2"
    assert headers["Authorization"] == "Bearer not-a-secret"
    assert body == {
        "model": "m",
        "messages": CHAT_MESSAGES,
        "temperature": 0.8,
        "max_tokens": 256,
    }


def test_transient_errors_are_retried_with_exponential_backoff(service):
    errors = TimeoutError(), Response(503, b""), Response(429, b"", retry_after=30)
    assert (
        HostedChat(service.endpoint(*errors, SUCCESS_RESPONSE), "m").reply(
            CHAT_MESSAGES, 0, 9
        )
        == "Hi"
    )
    first_delay, second_delay, third_delay = (
        b - a for a, b in zip(service.times, service.times[1:])
    )
    assert (
        0.5 <= first_delay <= 1 <= second_delay <= 2
        and third_delay == pytest.approx(30)
    )


@pytest.mark.parametrize(
    ("status", "fault", "attempts"),
    [(400, RequestFailed, 1), (500, RequestFailed, 3), (401, ModelSetupError, 1)],
)
def test_persistent_errors_are_raised(service, status, fault, attempts):
    with pytest.raises(fault, match=str(status)):
        service.endpoint(*[Response(status, b"no")] * 5, attempts=3).post(
            "embeddings", {}
        )
    assert len(service.requests) == attempts


def test_unreachable_service_raises_setup_error_after_retries(service):
    with pytest.raises(ModelSetupError, match="unknown host"):
        service.endpoint(*[URLError("unknown host")] * 2, attempts=2).post(
            "embeddings", {}
        )
    assert len(service.requests) == 2


def test_http_error_preserves_status_body_and_retry_after(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.method, request.data, request.get_header("Key")) == (
            "POST",
            b"{}",
            "k",
        )
        raise HTTPError(
            request.full_url, 429, "", {"Retry-After": "7"}, io.BytesIO(b"busy")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    response = hosted.post_over_http("https://models.invalid", {"Key": "k"}, b"{}", 1)
    assert response == Response(429, b"busy", 7)


def test_missing_api_key_raises_before_any_request(service):
    with pytest.raises(ModelSetupError, match="UNSET_MADE_UP_KEY"):
        service.endpoint(key_variable="UNSET_MADE_UP_KEY").post("embeddings", {})


def test_task_is_throttled_to_its_share_of_the_rate_limit(service):
    endpoint = service.endpoint(
        *[SUCCESS_RESPONSE] * 3, requests_per_minute=120, tasks=4
    )
    for _ in range(3):
        endpoint.post("chat/completions", {})
    assert service.times == [0, 2, 4]


def test_batched_embedding_preserves_input_order(service):
    def make_response(*items):
        data = [{"index": index, "embedding": [value]} for index, value in items]
        return Response(200, json.dumps({"data": data}).encode())

    endpoint = service.endpoint(
        make_response((1, 20), (0, 10)), make_response((0, 30)), threads=1
    )
    embedder = HostedEmbedder(endpoint, "m", dimension=1, texts_per_request=2)
    assert embedder.embed(["a", "", "c"]).tolist() == [[10], [20], [30]]
    assert [body["input"] for _, _, body in service.requests] == [["a", " "], ["c"]]


def test_session_config_resolves_an_endpoint_per_model(spark, configure):
    with pytest.raises(ModelSetupError, match="chat.url"):
        configured.get_configured_chat(spark)
    configure({"spark.askfolio.endpoint.url": "https://models.invalid"})
    with pytest.raises(ModelSetupError, match="chat.model"):
        configured.get_configured_chat(spark)
    configure(
        {"spark.askfolio.chat.model": "large", "spark.askfolio.endpoint.tasks": "3"}
    )
    configure({"spark.askfolio.judge.model": "fair", "spark.askfolio.judge.tasks": "1"})
    configure({"spark.askfolio.judge.url": "https://judge.invalid"})
    chat = configured.get_configured_chat(spark)
    judge = configured.get_configured_judge_model(spark)
    assert (chat.name, chat.max_tasks, chat.endpoint.url) == (
        "large",
        3,
        "https://models.invalid",
    )
    assert (judge.name, judge.max_tasks, judge.endpoint.url) == (
        "fair",
        1,
        "https://judge.invalid",
    )
    assert chat.endpoint.transport is hosted.post_over_http


def test_hosted_models_round_trip_without_serializing_the_api_key(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not-a-secret")
    endpoint = Endpoint(
        "https://models.invalid", "MADE_UP_KEY", query_string="api-version=2"
    )
    for model in (
        HostedEmbedder(endpoint, "m", 8),
        ChatJudge(HostedChat(endpoint, "m", True)),
    ):
        serialized = json.dumps(describe_model(model))
        assert "not-a-secret" not in serialized
        assert restore_model(json.loads(serialized)) == model


@pytest.mark.parametrize(
    "url", ["https://me:made-up@a.invalid", "https://a.invalid?key=made-up"]
)
def test_url_credentials_are_not_serialized(url):
    assert "made-up" not in json.dumps(describe_model(HostedChat(Endpoint(url), "m")))


def test_quota_limits_parallelism_and_rows_per_task(spark, monkeypatch):
    def reply_with_task_id(url, headers, body, timeout):
        context = TaskContext.get()
        message = {"content": f"{context.stageId()} {context.partitionId()}"}
        return Response(200, json.dumps({"choices": [{"message": message}]}).encode())

    monkeypatch.setattr(inference, "ROWS_PER_TASK", 50)
    endpoint = Endpoint(
        "", requests_per_minute=math.inf, tasks=2, transport=reply_with_task_id
    )
    replies = generate_text(
        spark.range(0, 400, 1, 10), HostedChat(endpoint, "m"), human=lit("")
    )
    rows = replies.collect()
    rows_per_task = Counter(row.reply for row in rows)
    assert sorted(rows) == sorted(replies.collect())
    assert sorted(row.id for row in rows) == list(range(400))
    assert {task.split()[1] for task in rows_per_task} == {"0", "1"}
    assert len(rows_per_task) == 8 and max(rows_per_task.values()) < 75


def test_expensive_model_calls_are_distributed_across_partitions(spark):
    replies = generate_text(spark.range(0, 80, 1, 1), RandomChat(), human=lit("Hello"))
    rows = replies.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) == 8


def test_null_and_duplicate_texts_are_not_sent_to_the_embedder(texts, journal):
    embedded_df = embed_text(texts, "text", RecordingEmbedder(journal))
    assert embedded_df.filter("embedding IS NOT NULL").toArrow().num_rows == 3
    assert sorted(journal.entries()) == ["bad", "fine"]


def test_embedding_dimension_mismatch_fails_the_job(texts, journal):
    with pytest.raises(PythonException, match="32 finite values"):
        embed_text(texts, "text", RecordingEmbedder(journal, dimension=32)).collect()


def test_generate_text_makes_one_call_per_row_and_captures_row_errors(texts, journal):
    chat = RecordingChat(journal, fails_on="bad")
    replies = generate_text(texts, chat, human=col("text")).filter("NOT reply <=> ''")
    assert replies.collect() == [
        ("fine", "fine", None),
        ("fine", "fine", None),
        ("bad", None, "TimeoutError: made-up fault"),
        (None, None, None),
    ]
    assert len(journal) == 3


def test_setup_error_fails_the_job(texts, journal):
    chat = RecordingChat(journal, fails_on="bad", fault=ModelSetupError)
    with pytest.raises(PythonException, match="ModelSetupError"):
        generate_text(texts, chat, human=col("text")).collect()


def test_non_json_judge_reply_yields_null_score(texts, journal):
    rated_df = ChatJudge(RecordingChat(journal)).rate(texts, col("text"), lit("fine"))
    verdicts = rated_df.select("judge_status", "judge_score").collect()
    assert verdicts == [("not_json", None)] * 3 + [("missing", None)]
    assert [call["settings"][0] for call in journal.entries()] == [0.0] * 3
