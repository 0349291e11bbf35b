import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from askfolio.llm import queries, varbyte
from askfolio.llm.token_files import decode_block, read_token_files, write_token_files
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import id_order, make_numbered_documents, make_prose, unpacked
from tests.plain import table


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_varbyte_round_trips_with_minimal_bytes(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers
    min_bytes = sum(max(1, -(-number.bit_length() // 8)) for number in numbers)
    assert len(data) == min_bytes + -len(numbers) % 4


def test_varbyte_control_and_data_byte_layout():
    control, data = varbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


def test_query_output_matches_reference_tokenizer(spark, sample_dir, ids_of):
    docs = sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    token_arrays = [np.array([*ids_of(row["text"]), 2], "<u4") for row in docs]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, token_arrays)
    ]
    assert_same_rows(
        collect_rows(queries.token_file_contents(spark, sample_dir)), expected
    )


def test_handles_edge_case_rows(spark, docs, rows, vocabulary, ids_of, folder):
    write_token_files(
        docs, vocabulary, f"{folder}/with space", end_id=70_000, block_tokens=100
    )
    actual = collect_rows(
        read_token_files(spark, f"{folder}/with space").orderBy("start")
    )
    assert [row["doc_id"] for row in actual] == sorted(
        (row[0] for row in rows), key=id_order
    )
    starts = list(accumulate((row["n_tokens"] for row in actual), initial=0))
    assert [row["start"] for row in actual] == starts[:-1]
    assert_same_rows(
        [(row["doc_id"], unpacked(row["ids"])) for row in actual],
        [(doc_id, [*ids_of(text), 70_000]) for doc_id, text in rows],
    )


def test_shards_store_frequency_ranks_and_are_ordered_by_filename(
    spark, vocabulary, folder, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_numbered_documents(
        spark, [make_prose(seed, 80) for seed in range(200)]
    ).repartition(3)
    write_token_files(docs, vocabulary, folder, end_id=2, block_tokens=1000)
    ranking, decoded_rows = np.fromfile(f"{folder}/ranking.bin", "<u4"), []
    for block in (
        spark.read.parquet(f"{folder}/index").orderBy("file", "byte_offset").collect()
    ):
        content = Path(folder, "shards", block.file).read_bytes()
        decoded_rows += decode_block(
            content[block.byte_offset :][: block.n_bytes], ranking
        ).to_pylist()
    assert [row["doc_id"] for row in decoded_rows] == list(range(200))

    ids = np.concatenate([unpacked(row["ids"]) for row in decoded_rows])
    assert (np.diff(np.bincount(ids, minlength=len(ranking))[ranking]) <= 0).all()
    shard_sizes = [os.path.getsize(path) for path in Path(folder, "shards").iterdir()]
    assert len(shard_sizes) == 8 and sum(shard_sizes) < 1.45 * len(ids)


def test_detects_corruption_and_refuses_to_overwrite(spark, vocabulary, folder):
    docs = make_numbered_documents(spark, ["one two three"])
    write_token_files(docs, vocabulary, folder, end_id=2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, vocabulary, folder, end_id=2)
    [shard] = Path(folder, "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, folder).collect()
