"""Shared document and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from askfolio.llm import skew
from askfolio.llm.queries import VOCABULARY_FILE, load_standard_vocabulary
from tests.llm.documents import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes text to token IDs with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_standard_vocabulary(spark)


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    """Return (doc_id, text) pairs: either all edge-case rows or an empty list."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to exercise the shuffle path used for large tables."""
    monkeypatch.setattr(skew, "MAX_LOOKUP_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
