"""Clients for services that offer ``/chat/completions`` and ``/embeddings`` as JSON over HTTP."""

import http.client
import json
import os
import random
import re
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np

from askfolio.models.base import ChatModel, Embedder, Message, ModelSetupError

# HTTP statuses that indicate a bad URL or API key, and those that are retryable.
CONFIG_ERROR_STATUSES = (401, 403, 404)
RETRY_STATUSES = (408, 429, 500, 502, 503, 504)
UNREACHABLE_STATUS = 0
MAX_BACKOFF_SECONDS = 60.0

# Matches userinfo before the host, or a query parameter that looks like a credential.
_CREDENTIAL_PATTERN = re.compile(
    r"://[^/]*@|[?&][^=&]*(?:key|token|secret|sig|code|pass)[^=&]*=", re.I
)

_next_request_at: dict[str, float] = {}
_rate_limit_lock = threading.Lock()


class Response(NamedTuple):
    status: int
    body: bytes
    retry_after: float = 0.0


class RequestFailed(RuntimeError):
    """The service rejected a request, or the request ran out of retries."""


Transport = Callable[[str, Mapping[str, str], bytes, float], Response]
"""Sends a POST request given a URL, headers, a body and a timeout in seconds."""


def post_over_http(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float
) -> Response:
    request = urllib.request.Request(url, body, method="POST")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return Response(
            error.code,
            error.read(),
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class Endpoint:
    """Connection, rate limit and retry settings for a model service.

    At most ``tasks`` tasks per stage call it concurrently, each throttled to an equal share of
    ``requests_per_minute``. The API key is read on the executors from the environment variable
    named by ``key_variable``, so it never appears in a query plan, log or table.
    """

    url: str
    key_variable: str | None = None
    key_header: str = "Authorization"
    query_string: str = ""
    requests_per_minute: float = 600
    tasks: int = 8
    threads: int = 4
    attempts: int = 6
    backoff_seconds: float = 1.0
    timeout_seconds: float = 60.0
    transport: Transport = post_over_http

    def __post_init__(self):
        if min(self.requests_per_minute, self.tasks, self.threads, self.attempts) <= 0:
            raise ValueError(
                "requests_per_minute, tasks, threads and attempts must be positive"
            )

    def saved_settings(self) -> dict[str, Any] | None:
        """Return the fields as JSON values, or None for a custom transport or URL credentials."""
        full_url = f"{self.url}?{self.query_string}"
        if self.transport is not post_over_http or _CREDENTIAL_PATTERN.search(full_url):
            return None
        return {
            name: value for name, value in vars(self).items() if name != "transport"
        }

    def post(self, route: str, payload: Mapping[str, Any]) -> Any:
        """Send a request, retrying transient failures with exponential backoff and jitter."""
        url = f"{self.url.rstrip('/')}/{route}?{self.query_string}".rstrip("?")
        headers = self._headers()
        body = json.dumps(payload).encode()
        for attempt in range(1, self.attempts + 1):
            response = self._send(url, headers, body)
            if response.status == 200:
                return json.loads(response.body)
            if response.status in CONFIG_ERROR_STATUSES:
                raise ModelSetupError(
                    f"{self.url} answered with status {response.status}"
                )
            if (
                response.status not in (*RETRY_STATUSES, UNREACHABLE_STATUS)
                or attempt == self.attempts
            ):
                break
            backoff = min(
                self.backoff_seconds * 2 ** (attempt - 1), MAX_BACKOFF_SECONDS
            )
            time.sleep(max(response.retry_after, random.uniform(backoff / 2, backoff)))
        detail = response.body.decode(errors="replace")
        if response.status == UNREACHABLE_STATUS:
            raise ModelSetupError(f"{self.url} cannot be reached: {detail}")
        raise RequestFailed(f"status {response.status}: {detail}")

    def _send(self, url: str, headers: Mapping[str, str], body: bytes) -> Response:
        with _rate_limit_lock:
            now = time.monotonic()
            scheduled_at = max(now, _next_request_at.get(self.url, now))
            _next_request_at[self.url] = (
                scheduled_at + 60 * self.tasks / self.requests_per_minute
            )
        if scheduled_at > now:
            time.sleep(scheduled_at - now)
        try:
            return self.transport(url, headers, body, self.timeout_seconds)
        except urllib.error.URLError as error:
            return Response(UNREACHABLE_STATUS, repr(error.reason).encode())
        except (OSError, http.client.HTTPException) as error:
            return Response(503, repr(error).encode())

    def _headers(self) -> dict[str, str]:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            api_key = os.environ.get(self.key_variable, "").strip()
            if not api_key:
                raise ModelSetupError(
                    f"{self.key_variable} is not set on the executors"
                )
            scheme = "Bearer " if self.key_header == "Authorization" else ""
            headers[self.key_header] = scheme + api_key
        return headers


@dataclass(frozen=True)
class _HostedModel:
    endpoint: Endpoint
    name: str

    @property
    def max_tasks(self) -> int:
        return self.endpoint.tasks

    @property
    def threads(self) -> int:
        return self.endpoint.threads

    def saved_settings(self) -> dict[str, Any] | None:
        endpoint_settings = self.endpoint.saved_settings()
        return endpoint_settings and vars(self) | {"endpoint": endpoint_settings}

    def identity(self) -> dict[str, Any]:
        """Return the model identity without API key or rate limits, which don't affect replies."""
        return vars(self) | {
            "endpoint": [self.endpoint.url, self.endpoint.query_string]
        }

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        return cls(**{**settings, "endpoint": Endpoint(**settings["endpoint"])})


@dataclass(frozen=True)
class HostedChat(_HostedModel, ChatModel):
    json_replies: bool = False

    def reply(
        self, messages: Sequence[Message], temperature: float, max_tokens: int
    ) -> str:
        request = {
            "model": self.name,
            "messages": list(messages),
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        if self.json_replies:
            request["response_format"] = {"type": "json_object"}
        return self.endpoint.post("chat/completions", request)["choices"][0]["message"][
            "content"
        ]


@dataclass(frozen=True)
class HostedEmbedder(_HostedModel, Embedder):
    dimension: int
    texts_per_request: int = 256

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        batch_size = self.texts_per_request
        batches = [
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        ]
        with ThreadPoolExecutor(self.threads) as pool:
            return np.concatenate(list(pool.map(self._request, batches)))

    def _request(self, texts: Sequence[str]) -> np.ndarray:
        # Services reject the entire request if any input text is empty.
        request = {"model": self.name, "input": [text or " " for text in texts]}
        items = sorted(
            self.endpoint.post("embeddings", request)["data"],
            key=lambda item: item["index"],
        )
        return np.array([item["embedding"] for item in items], dtype=np.float32)
