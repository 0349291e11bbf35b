"""Run a Hugging Face ``tokenizers`` tokenizer on the executors.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers. Unlike an array
column, this has no per-token JVM overhead, and a data loader can map it without parsing.
"""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from askfolio.llm.batches import prepare_workers
from askfolio.llm.word_encoder import (
    TOKEN_DTYPE,
    WordEncoder,
    encode_full_texts,
    is_wordwise,
)

# Each encode call scans the whole word cache once, so batch texts to this size to amortise it.
ENCODING_BATCH_BYTES = 5 << 20

# Break-even point: tokenising one byte with the library costs about as much as scanning this many
# cached words.
_CACHED_WORDS_PER_BYTE = 16


class Vocabulary:
    """A tokenizer definition, broadcast once so that executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def codec(self) -> "Codec":
        """Return the per-process codec. The codec and its word cache are reused across tasks."""
        return _load_codec(self._definition.value)


class Codec:
    """Encodes and decodes like ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            WordEncoder(self._tokenizer)
            if is_wordwise(json.loads(definition))
            else None
        )

    @property
    def n_ids(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if self._words is None or sum(map(len, texts)) * _CACHED_WORDS_PER_BYTE < len(
            self._words
        ):
            return encode_full_texts(self._tokenizer, texts)
        return self._words.encode(texts)

    def decode(self, encoded: Sequence[bytes]) -> list[str]:
        ids = [np.frombuffer(value, TOKEN_DTYPE).tolist() for value in encoded]
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)


def id_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_DTYPE).tobytes()


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)
