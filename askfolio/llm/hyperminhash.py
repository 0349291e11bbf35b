"""HyperMinHash sketches (Yu and Weber, 2020) and banding for locality-sensitive hashing (LSH).

The high bits of an element's hash select a bucket. Each bucket has a 16-bit register that encodes
its minimum hash as the number of leading zeros and the bits after the leading one. A register value
of 0 marks an empty bucket.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from askfolio.llm.shingles import splitmix64_mix

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

_VALUE_BITS = 53
_SIZE_STEPS_PER_DOUBLING = 2
_SIZE_STEPS = 32 * _SIZE_STEPS_PER_DOUBLING


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    set_idx = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_idx = set_idx * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    values = ((hashes & np.uint64((1 << _VALUE_BITS) - 1)) | np.uint64(1)) / (
        1 << _VALUE_BITS
    )
    minima = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(minima, register_idx, values)

    # An empty bucket still holds 1.0, which has exponent 1 and no mantissa bits, so it encodes as 0.
    fractions, exponents = np.frexp(minima)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((1 - exponents) << MANTISSA_BITS | mantissas)
        .astype(REGISTER_DTYPE)
        .reshape(-1, BUCKETS)
    )


@cache
def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band size whose false-negative rate at ``threshold`` is within ``miss_rate``."""
    valid_sizes = (
        n
        for n in range(1, BUCKETS + 1)
        if (1 - threshold**n) ** (BUCKETS // n) <= miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Return a 64-bit key for each band of ``band_size`` registers. The sets must be non-empty."""
    n_bands = BUCKETS // band_size
    registers = _densify(sketches)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = splitmix64_mix(keys + registers[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's estimated Jaccard similarity to each candidate, and the buckets used for each.

    Registers of different elements can collide by chance, so the expected number of collisions for
    sets of these sizes is subtracted from the match count.
    """
    is_filled = query != 0
    n_matches = np.count_nonzero((candidates == query) & is_filled, axis=1)
    n_used = np.count_nonzero((candidates != 0) | is_filled, axis=1)
    collisions = _expected_collisions()[
        _size_step(query_size), _size_step(candidate_sizes)
    ]
    return (n_matches - collisions) / (n_used - collisions), n_used


def _size_step(sizes: np.ndarray | int) -> np.ndarray:
    return np.rint(np.log2(sizes) * _SIZE_STEPS_PER_DOUBLING).astype(np.int64)


@cache
def _expected_collisions() -> np.ndarray:
    """Return the expected register collisions between two disjoint sets, indexed by their size steps.

    A bucket's minimum is approximately exponentially distributed. For each number of leading zeros,
    the probability that two minima share a mantissa cell is summed as a geometric series.
    """
    rates = 2 ** (np.arange(_SIZE_STEPS) / _SIZE_STEPS_PER_DOUBLING) / BUCKETS
    rate_a = rates[:, None, None]
    rate_b = rates[None, :, None]
    lows = 2.0 ** -np.arange(1, _VALUE_BITS + 1)
    cell_width = lows / (1 << MANTISSA_BITS)
    total_rate = rate_a + rate_b
    series = (
        np.exp(-total_rate * lows)
        * np.expm1(-total_rate * lows)
        / np.expm1(-total_rate * cell_width)
    )
    return BUCKETS * (
        np.expm1(-rate_a * cell_width) * np.expm1(-rate_b * cell_width) * series
    ).sum(axis=2)


@cache
def _donor_table() -> np.ndarray:
    """Return a matrix with one column per bucket, each a fixed random permutation of all buckets."""
    sort_keys = splitmix64_mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64))
    return sort_keys.reshape(BUCKETS, BUCKETS).argsort(axis=0)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from its first non-empty donor bucket (Shrivastava, 2017).

    Without densification, all short texts would collide in their empty bands.
    """
    dense = sketches.copy()
    sketch_idx, bucket_idx = np.nonzero(sketches == 0)
    for donors in _donor_table():
        if not len(sketch_idx):
            break
        dense[sketch_idx, bucket_idx] = donor_values = sketches[
            sketch_idx, donors[bucket_idx]
        ]
        sketch_idx = sketch_idx[donor_values == 0]
        bucket_idx = bucket_idx[donor_values == 0]
    return dense
