"""Hashed word, prefix and suffix features (*cues*) for classifying deobfuscated text."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from askfolio.llm.deobfuscation import (
    PADDING_LENGTH,
    split_into_sections,
    is_alphanumeric,
    text_start_offsets,
)
from askfolio.llm.shingles import splitmix64_mix

N_FEATURES = 5

_PREFIX_LENGTHS = (5, 7)
_SUFFIX_LENGTH = 5
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_ROW_BITS = 10
_FILTER_BITS = 20
_WILSON_Z_SCORE = 2.0


class HashedWords:
    """The words in a code point buffer, each with its text index and a column of cue hashes."""

    def __init__(self, buffer: np.ndarray):
        in_word = np.concatenate(
            [is_alphanumeric(section) for section in split_into_sections(buffer)]
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_offsets = text_start_offsets(buffer)
        self.counts = np.diff(np.searchsorted(starts, text_offsets), append=len(starts))
        self.owners = np.repeat(np.arange(len(text_offsets)), self.counts)

        # Prefix sums of a polynomial hash give the hash of any span with one subtraction.
        suffix_starts = np.maximum(starts, ends - _SUFFIX_LENGTH)
        prefix_ends = [np.minimum(ends, starts + length) for length in _PREFIX_LENGTHS]
        start_sums, suffix_sums, end_sums, *prefix_sums = _prefix_hashes(
            buffer, [starts, suffix_starts, ends, *prefix_ends]
        )
        inverse_powers = _powers_at(_INVERSE_HASH_BASE, starts)
        hashes = [
            (end_sums - start_sums) * inverse_powers,
            (end_sums - suffix_sums) * _powers_at(_INVERSE_HASH_BASE, suffix_starts),
            *((sums - start_sums) * inverse_powers for sums in prefix_sums),
        ]
        self.cues = splitmix64_mix(
            np.stack(hashes) + np.arange(len(hashes), dtype=np.uint64)[:, None]
        )

    def first_uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, cue and adjacent-word hash of each cue's first occurrence per text."""
        word_hashes = self.cues[0]
        same_text = np.diff(self.owners) == 0
        context_hashes = np.zeros(len(word_hashes), np.uint64)
        context_hashes[1:] += splitmix64_mix(word_hashes[:-1]) * same_text
        context_hashes[:-1] += word_hashes[1:] * same_text
        _, first_indices = np.unique(
            self.cues + self.owners.astype(np.uint64), return_index=True
        )
        cue_types, word_indices = np.unravel_index(first_indices, self.cues.shape)
        return (
            self.owners[word_indices],
            self.cues[cue_types, word_indices],
            context_hashes[word_indices],
        )


class CueWeightTable:
    """Lookup table of learned cue weights. A prefilter skips the search for most unknown cues."""

    def __init__(
        self,
        cues: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        prior: float,
    ):
        weights = compute_cue_weights(
            np.maximum(positives, 0), np.maximum(negatives, 0), prior
        )
        order = np.argsort(cues)
        self._cues = cues[order]
        self._strengths = weights[order].astype(np.float32)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_filter_index(cues[weights > 0])] = True

    def strengths(self, cues: np.ndarray) -> np.ndarray:
        """Return the weight of each cue, or 0 for unknown cues."""
        weights = np.zeros(cues.shape, np.float32)
        is_candidate = self._filter[_filter_index(cues)]
        candidates = cues[is_candidate]
        indices = np.searchsorted(self._cues[:-1], candidates)
        weights[is_candidate] = self._strengths[indices] * (
            self._cues[indices] == candidates
        )
        return weights

    def features(self, buffer: np.ndarray) -> np.ndarray:
        """Return each text's features: intercept, top two distinct word weights and log word count.

        The top weight is also included squared, so one high-confidence word can outweigh the rest.
        """
        words = HashedWords(buffer)
        return _build_features(
            words.owners, self.strengths(words.cues).max(axis=0), words.counts
        )

    def features_of_one(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Compute ``features`` for a single text, streaming its buffer one chunk at a time."""
        top_weights = np.zeros(0, np.float32)
        word_count = 0
        for words in map(HashedWords, _split_at_word_boundaries(chunks)):
            top_weights = np.union1d(
                top_weights, self.strengths(words.cues).max(axis=0)
            )[-2:]
            word_count += words.cues.shape[1]
        return _build_features(
            np.zeros(len(top_weights), int), top_weights, np.array([word_count])
        )


def compute_cue_weights(
    positives: np.ndarray, negatives: np.ndarray, prior: float
) -> np.ndarray:
    """Return how far the Wilson lower bound of each positive rate exceeds the prior, in log-odds."""
    totals = np.maximum(positives + negatives, 1)
    margin = _WILSON_Z_SCORE * np.sqrt(
        positives * negatives / totals + _WILSON_Z_SCORE**2 / 4
    )
    rate = np.maximum(
        (positives + _WILSON_Z_SCORE**2 / 2 - margin) / (totals + _WILSON_Z_SCORE**2),
        prior,
    )
    return np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))


def _build_features(
    text_indices: np.ndarray, weights: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    text_indices = text_indices[weights > 0]
    weights = weights[weights > 0]
    top1, top2 = np.zeros((2, len(word_counts)), np.float32)
    np.maximum.at(top1, text_indices, weights)
    np.maximum.at(top2, text_indices, weights * (weights < top1[text_indices]))
    return np.stack(
        [np.ones(len(top1)), top1, top1**2, top2, np.log1p(word_counts)], axis=1
    )


def _split_at_word_boundaries(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup the chunks of one text into standalone padded buffers, splitting only between words."""
    padding = np.zeros(PADDING_LENGTH, np.uint32)
    pending = []
    for chunk in chunks:
        if len(separators := np.flatnonzero(~is_alphanumeric(chunk))):
            yield np.concatenate(
                [
                    padding,
                    *pending,
                    np.maximum(chunk[: separators[-1]], ord(" ")),
                    padding,
                ]
            )
            pending, chunk = [], chunk[separators[-1] + 1 :]
        pending.append(chunk)


def _filter_index(cues: np.ndarray) -> np.ndarray:
    return (cues >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _prefix_hashes(
    buffer: np.ndarray, position_arrays: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the polynomial hash of the prefix before each position. Each array must be sorted."""
    results = [[] for _ in position_arrays]
    carry = np.zeros(1, np.uint64)
    start = 0
    for section in split_into_sections(buffer):
        low_powers, high_powers = _power_tables(_HASH_BASE, len(section))
        powers = np.outer(
            high_powers * np.uint64(pow(_HASH_BASE, start, 1 << 64)), low_powers
        ).ravel()
        sums = np.cumsum(section * powers[: len(section)])
        for parts, positions in zip(results, position_arrays):
            lo, hi = np.searchsorted(
                positions, [start, start + len(section)], side="right"
            )
            parts.append(sums[positions[lo:hi] - start - 1] + carry)
        carry = carry + sums[-1:]
        start = start + len(section)
    return [np.concatenate(parts) for parts in results]


def _powers_at(base: int, positions: np.ndarray) -> np.ndarray:
    low_powers, high_powers = _power_tables(base, positions.max(initial=0))
    return (
        high_powers[positions >> _ROW_BITS]
        * low_powers[positions & (1 << _ROW_BITS) - 1]
    )


def _power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two small tables whose outer product gives the first powers of ``base`` mod 2**64."""
    low_powers = np.cumprod(np.full(1 << _ROW_BITS, base, np.uint64))
    return low_powers, low_powers[-1] ** np.arange(
        (count >> _ROW_BITS) + 1, dtype=np.uint64
    )
