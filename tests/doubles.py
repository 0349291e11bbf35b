"""Test doubles for models, services and parsers, most of which record their calls."""

import json
import math
import uuid
from dataclasses import dataclass
from pathlib import Path

from askfolio.models.base import ChatModel, Embedder
from askfolio.models.hosted import Endpoint, Response
from askfolio.models.offline import ExcerptChat, HashingEmbedder, tokenize
from askfolio.sources.pdf import parse_text_export


@dataclass(frozen=True)
class CallRecorder:
    """File-backed call log that any process can append to and the test can read."""

    folder: Path

    def add(self, *entries):
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(entries))

    def entries(self):
        return [
            entry
            for file in self.folder.glob("*")
            for entry in json.loads(file.read_text())
        ]

    def __len__(self):
        return len(self.entries())


@dataclass(frozen=True)
class RecordingEmbedder(Embedder):
    journal: CallRecorder
    name: str = HashingEmbedder.name
    dimension: int = HashingEmbedder.dimension
    is_cheap = HashingEmbedder.is_cheap

    def embed(self, texts):
        self.journal.add(*texts)
        return HashingEmbedder().embed(texts)


@dataclass(frozen=True)
class RecordingChat(ChatModel):
    """Offline chat model that records calls and raises ``fault`` if a message has ``fails_on``."""

    journal: CallRecorder
    fails_on: str | None = None
    fault: type[Exception] = TimeoutError
    name: str = ExcerptChat.name
    is_cheap = ExcerptChat.is_cheap

    def reply(self, messages, temperature, max_tokens):
        self.journal.add({"messages": messages, "settings": [temperature, max_tokens]})
        if self.fails_on and any(
            self.fails_on in message["content"] for message in messages
        ):
            raise self.fault("made-up fault")
        return ExcerptChat().reply(messages, temperature, max_tokens)


class QuotaLimitedChat(RecordingChat):
    """Recording chat model that simulates a quota by allowing only one task at a time."""

    is_cheap = False
    max_tasks = 1


class QuotaLimitedEmbedder(RecordingEmbedder):
    is_cheap = False
    max_tasks = 1


def offline_service(url, headers, body, timeout):
    """Fake transport that emulates a hosted model API using the offline models."""
    request = json.loads(body)
    if "input" in request:
        vectors = HashingEmbedder().embed(request["input"]).tolist()
        payload = {
            "data": [
                {"index": i, "embedding": vector} for i, vector in enumerate(vectors)
            ]
        }
    else:
        messages = request["messages"]
        if "response_format" in request:
            content = _judge_by_overlap(**json.loads(messages[-1]["content"]))
        else:
            content = ExcerptChat().reply(
                messages, request["temperature"], request["max_tokens"]
            )
        payload = {"choices": [{"message": {"role": "assistant", "content": content}}]}
    return Response(200, json.dumps(payload).encode())


def offline_endpoint(url="https://models.invalid", **options):
    return Endpoint(
        url, requests_per_minute=math.inf, transport=offline_service, **options
    )


def _judge_by_overlap(answer, expected):
    answer_tokens = set(tokenize(answer))
    expected_tokens = set(tokenize(expected))
    n_shared = len(answer_tokens & expected_tokens)
    n_union = len(answer_tokens | expected_tokens)
    score = 1 + 4 * n_shared // n_union if n_union else 5
    return json.dumps(
        {"score": score, "justification": f"{n_shared} of {n_union} tokens."}
    )


class RandomChat(ChatModel):
    """Chat model that returns a unique reply per call, so tests can detect repeated calls."""

    name = "random"

    def reply(self, messages, temperature, max_tokens):
        return " ".join(uuid.uuid4().hex.split("a"))


@dataclass(frozen=True)
class RecordingParser:
    journal: CallRecorder

    def __call__(self, content):
        self.journal.add(len(content))
        return parse_text_export(content)


def uninstalled_parser(content):
    raise ModuleNotFoundError("No module named 'made_up_pdf_library'")
