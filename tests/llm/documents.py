"""Small edge-case test corpora. All texts, names and numbers are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that could collide with the operators' own columns.
CLASHING_COLUMNS = (
    "row_no row_key kept score ids node component group _salt start length count rank n_words"
    " pii_spans chunk label a.b"
).split()


def make_prose(seed, n_words):
    """Generate sentences and lines of synthetic words, with occasional English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu ne shi por da".split()
    words = [
        rng.choice(["the", "of", *["".join(rng.choices(syllables, k=3))] * 6])
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "word"),
    (4, "word"),
    (4, "WORD\n"),
    (None, "word"),
    (None, None),
    (None, make_prose(0, 70)),
    (None, make_prose(0, 70)),
    (-(2**63), make_prose(1, 80)),
    (2**63 - 1, make_prose(1, 80).replace(" ", " \t ")),
    (7, replace_random_words(make_prose(1, 80), 0, 1).upper()),
    (8, make_prose(2, 60)),
    (8, make_prose(3, 60)),
    (
        9,
        "Café cafe\u0301 ΟΔΟΣ İstanbul J\u030c ǅ 規則 🙂\xa0no break\x85\x1c\0 <|endoftext|>",
    ),
    (10, "it's O'Neil's!!'s a<b|c>d x<|startoftext|>y. 1,234.50 € é, (a) a\u0338="),
    (11, make_prose(4, 40_000)),
    (11, make_prose(4, 40_000)),
    (12, "x" * 70_000),
    (13, "Same line.\n" * 3000),
    (14, "Write to jo.doe@example.com or call +1 (212) 555-0100. " + make_prose(5, 60)),
]


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, adding every column in ``CLASHING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    values = itertools.cycle([lit(None).cast("string"), lit("mine")])
    return spark.createDataFrame(table).withColumns(dict(zip(CLASHING_COLUMNS, values)))


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def id_order(doc_id):
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0
