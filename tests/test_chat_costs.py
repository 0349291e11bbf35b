"""Tests that worker memory stays bounded while sending prompts. All prompts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from askfolio.models.offline import ExcerptChat
from askfolio.operators.inference import generate_text


@pytest.mark.parametrize("n_threads", [1, 4])
def test_prompts_are_batched_and_replies_preserve_order(spark, monkeypatch, n_threads):
    class Chat(ExcerptChat):
        threads = n_threads

    arrow_udf, udf_funcs = F.arrow_udf, []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: udf_funcs.append(func)
        or arrow_udf(return_type)(func),
    )
    generate_text(spark.range(1), Chat(), system=lit(""), human=lit(""))
    params = {"temperature": 0.0, "max_tokens": 1}
    context = "Leave is granted. " * 80 + "🙂"
    requests = pa.array(
        [params | {"system": f"{n} {context}", "user": "?"} for n in range(5000)]
    )
    tracemalloc.start()
    try:
        (responses,) = udf_funcs[0](iter([requests]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert responses.field("text").to_pylist() == [str(n) for n in range(5000)]
    assert peak_bytes < 8 << 20
