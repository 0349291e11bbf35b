"""Deterministic offline models for dry runs, tests and capacity planning."""

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askfolio.models.base import ChatModel, Embedder, Message

TOKEN_PATTERN = re.compile(r"[^\W_]+")

# Multiples of this step are exact in float32 and their squared distances are exact in float64,
# so rankings do not depend on the order of summation.
_QUANTIZATION_STEP = 1 / 4096


def tokenize(text: str) -> list[str]:
    """Lowercase the text and split it into runs of Unicode letters and numbers."""
    return TOKEN_PATTERN.findall(text.lower())


@dataclass(frozen=True)
class HashingEmbedder(Embedder):
    """Embeds text as L2-normalized token counts using feature hashing."""

    dimension: int = 64
    name: str = "offline-hashing"
    is_cheap = True

    def saved_settings(self) -> dict[str, Any]:
        return {"dimension": self.dimension, "name": self.name}

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        # Dictionary-encode the words so only distinct ones are tokenized and hashed in Python.
        words_by_text = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = words_by_text.flatten().dictionary_encode()
        buckets_by_word = [self._buckets(word) for word in words.dictionary.to_pylist()]
        buckets = pa.array(buckets_by_word, pa.list_(pa.int32())).take(words.indices)
        row_indices = (
            pc.list_parent_indices(words_by_text)
            .take(pc.list_parent_indices(buckets))
            .to_numpy()
        )
        flat_indices = row_indices * self.dimension + buckets.flatten().to_numpy()
        counts = np.bincount(flat_indices, minlength=len(texts) * self.dimension)
        counts = counts.reshape(len(texts), self.dimension)
        norms = np.sqrt((counts * counts).sum(axis=1, keepdims=True))
        return (
            np.floor(counts / np.maximum(norms, 1) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )

    def _buckets(self, word: str) -> list[int]:
        digests = (
            hashlib.md5(token.encode(), usedforsecurity=False)
            for token in tokenize(word)
        )
        return [
            int.from_bytes(digest.digest()[:4]) % self.dimension for digest in digests
        ]


@dataclass(frozen=True)
class ExcerptChat(ChatModel):
    """Replies with the leading tokens of the text after the first message's instruction."""

    reply_tokens: int = 30
    name: str = "offline-excerpt"
    is_cheap = True

    def saved_settings(self) -> dict[str, Any]:
        return {"reply_tokens": self.reply_tokens, "name": self.name}

    def reply(
        self, messages: Sequence[Message], temperature: float, max_tokens: int
    ) -> str:
        prompt_body = messages[0]["content"].split("\n\n", 1)[-1]
        token_limit = max(0, min(self.reply_tokens, max_tokens))
        return " ".join(
            [
                token[0]
                for token in islice(
                    TOKEN_PATTERN.finditer(prompt_body.lower()), token_limit
                )
            ]
        )


@dataclass(frozen=True)
class OverlapRater(ChatModel):
    """Replies to a ``ChatJudge`` with the token overlap score the offline judge computes itself."""

    name: str = "offline-overlap"
    is_cheap = True

    def saved_settings(self) -> dict[str, Any]:
        return {"name": self.name}

    def reply(
        self, messages: Sequence[Message], temperature: float, max_tokens: int
    ) -> str:
        payload = json.loads(messages[-1]["content"])
        answer_tokens = set(tokenize(payload["answer"]))
        expected_tokens = set(tokenize(payload["expected"]))
        overlap_size = len(answer_tokens & expected_tokens)
        union_size = len(answer_tokens | expected_tokens)
        score = 1 + 4 * overlap_size // union_size if union_size else 5
        return json.dumps(
            {
                "score": score,
                "justification": f"{overlap_size} of {union_size} tokens agree.",
            }
        )
