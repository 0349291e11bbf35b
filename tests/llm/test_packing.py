import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest

from askfolio.llm import queries
from askfolio.llm.cutting_stock import plan_bins, price_patterns, solve_relaxation
from askfolio.llm.packing import PackingSettings, assemble_sequences, pack_documents
from tests.compare import assert_same_frames, collect_rows
from tests.llm.documents import make_numbered_documents, make_prose, unpacked
from tests.plain import group_rows, table


def histogram(capacity, counts):
    return np.bincount(list(counts), list(counts.values()), capacity + 1).astype(
        np.int64
    )


def sequence_lengths(pieces, capacity):
    """Return sequence lengths, asserting zero-based IDs, contiguous pieces and no overflow."""
    sequences = group_rows(pieces, "sequence_id")
    lengths = []
    for sequence_id in range(len(sequences)):
        sequence_pieces = sorted(
            sequences[sequence_id], key=lambda piece: piece["offset"]
        )
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and 0 < end <= capacity
        lengths.append(end)
    return lengths


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_optimal_pattern_for_each_width(seed):
    widths = np.array([3, 7, 11, 20])
    prices = np.random.default_rng(seed).uniform(-0.1, 1, 4)
    feasible = np.array([p for p in product(range(14), repeat=4) if widths @ p <= 41])
    patterns = price_patterns(prices, widths, 41)
    assert (patterns @ widths <= 41).all() and (patterns.diagonal() >= 1).all()
    optimal_values = [
        (feasible[feasible[:, item] > 0] @ prices).max() for item in range(4)
    ]
    assert patterns @ prices == pytest.approx(optimal_values)


def test_lp_relaxation_reaches_known_optimum():
    # Worked example from Chvátal, "Linear Programming", chapter 13, with demand scaled by 1,000.
    widths = np.array([14, 31, 36, 45])
    demand = 1000 * np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(widths, demand, 100)
    assert amounts.sum() == pytest.approx(452_250, rel=1e-4)
    assert amounts @ patterns == pytest.approx(demand)


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 1,100 bins for this input.
    plan = plan_bins(
        histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200}), max_widths=256
    )
    assert plan.n_bins == 900


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_has_exactly_one_slot_per_piece(scale):
    counts = np.append(0, np.random.default_rng(0).integers(0, 5, 300)) * scale
    plan = plan_bins(counts, max_widths=40)
    assert len(plan.widths) == 40 and (plan.patterns @ plan.widths <= 300).all()
    assert (
        np.cumsum(plan.uses @ plan.patterns) == np.cumsum(counts)[plan.widths]
    ).all()


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir, ids_of):
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.99 * 2048
    pieces_by_doc = group_rows(pieces, "doc_id")
    for row in table(sample_dir, "documents"):
        ids = np.array([*ids_of(row["text"]), 1], "<u4")
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        doc_pieces = pieces_by_doc.pop(row["doc_id"])
        actual = sorted(
            (p["start"], p["length"], p["ids_crc32"], p["doc_tokens"])
            for p in doc_pieces
        )
        assert actual == [
            (start, len(chunk), zlib.crc32(chunk), len(ids)) for start, chunk in chunks
        ]
    assert not pieces_by_doc


def test_handles_edge_case_rows(docs, rows, vocabulary, ids_of):
    pieces = collect_rows(pack_documents(docs, vocabulary, end_id=1))
    sequence_lengths(pieces, 2048)
    actual = [
        (piece["doc_id"], *pair)
        for piece in pieces
        for pair in enumerate(unpacked(piece["ids"]), piece["start"])
    ]
    expected = [
        (doc_id, *pair)
        for doc_id, text in rows
        for pair in enumerate([*ids_of(text), 1])
    ]
    assert Counter(actual) == Counter(expected)


def test_splits_documents_too_long_to_share_a_sequence(spark, vocabulary, ids_of):
    docs = make_numbered_documents(spark, ["1234567" * 5] * 300)
    settings = PackingSettings(capacity=64)
    pieces = collect_rows(pack_documents(docs, vocabulary, 1, settings))
    assert np.mean(sequence_lengths(pieces, 64)) >= 0.99 * 64
    for doc_pieces in group_rows(
        sorted(pieces, key=lambda piece: piece["start"]), "doc_id"
    ).values():
        assert unpacked(b"".join(piece["ids"] for piece in doc_pieces)) == [
            *ids_of("1234567" * 5),
            1,
        ]


def test_sequences_are_padded_and_independent_of_partitioning(
    spark, vocabulary, configure
):
    docs = make_numbered_documents(
        spark, [make_prose(seed, seed % 30) for seed in range(150)]
    )
    pieces_df = pack_documents(docs, vocabulary, 1, PackingSettings(capacity=64))
    pieces_by_sequence = group_rows(
        collect_rows(pieces_df.orderBy("offset")), "sequence_id"
    )
    for sequence in collect_rows(assemble_sequences(pieces_df, 64, pad_id=258)):
        ids = unpacked(
            b"".join(
                piece["ids"]
                for piece in pieces_by_sequence.pop(sequence["sequence_id"])
            )
        )
        padding = 0 if len(ids).bit_count() == 1 else 64 - sum(sequence["lengths"])
        assert unpacked(sequence["ids"]) == ids + [258] * padding
    assert not pieces_by_sequence
    configure({"spark.sql.shuffle.partitions": "3"})
    repacked_df = pack_documents(
        docs.repartition(5, "text"), vocabulary, 1, PackingSettings(capacity=64)
    )
    assert_same_frames(repacked_df, pieces_df)


def test_assembles_edge_case_pieces_and_skips_padding_for_power_of_two_lengths(spark):
    two_tokens = bytes([7, 0, 0, 0] * 2)
    rows = [(None, 0, 0, 2, two_tokens)] * 2 + [
        (5, 1, offset, 2, two_tokens) for offset in (4, 0, 2)
    ]
    schema = "pieces long, sequence_id long, offset long, length long, ids binary"
    pieces_df = spark.createDataFrame(rows, schema)
    sequences = sorted(assemble_sequences(pieces_df, 8, 0).collect())
    assert [unpacked(row.ids) for row in sequences] == [[7] * 4, [7] * 6 + [0] * 2]
    assert assemble_sequences(pieces_df.limit(0), 8, 0).isEmpty()
