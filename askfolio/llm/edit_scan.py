"""Find word pairs at edit distance 1 by scanning sorted lists.

Adjacent words in a sorted list share a prefix, and therefore the corresponding rows of their
edit-distance matrices against any query. Each row is computed once for the whole range of words
with that prefix, and the range is pruned as soon as every cell in the row exceeds 1. The longest
common prefixes (LCPs) of adjacent words determine the range boundaries.

A query only matches words of the same length or one longer, so the band has two cells: the distance
from a word prefix to the query prefix of the same length (``diag_dist``), and to the query prefix
one character shorter (``insert_dist``). Queries are scanned in batches, one character at a time.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from askfolio.llm.batches import ragged_range

_QUERIES_PER_SCAN = 512
_DISTANCE_CAP = 2


class _PrefixRanges(NamedTuple):
    """Ranges of words sharing a prefix of a given length, and the children of each parent range."""

    firsts: np.ndarray
    first_part: np.ndarray
    n_parts: np.ndarray


class SortedWordLists:
    """Concatenated lists of distinct words, each sorted by code point."""

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = np.cumsum(self.lengths + 1) - self.lengths
        # Offset code points by 1 so the 0 sentinel around each word never matches a character.
        self._letters = (
            np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), "<u4") + 1
        )
        self._letters[np.append(self._starts - 1, -1)] = 0
        self._list_of = np.cumsum(is_list_start) - 1
        self._lcps = np.append(np.where(is_list_start, -1, self._adjacent_lcps()), -1)
        self._long_enough = np.arange(len(words))
        self._ranges = [
            _PrefixRanges(np.flatnonzero(is_list_start), *np.empty((2, 0), np.int64))
        ]
        self.rows_computed = 0

    def near_pairs(
        self, queries: np.ndarray, allow_append: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of queries and of words in the same list one substitution or insertion away.

        A word formed by appending one character to the query matches only if ``allow_append``,
        which has one flag per word, is true for the query.
        """
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            yield from self._scan(
                queries[start : start + _QUERIES_PER_SCAN], allow_append
            )

    def _scan(
        self, queries: np.ndarray, allow_append: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        range_ids, depth = self._list_of[queries], 0
        diag_dist, insert_dist = (
            np.full(len(queries), distance, np.int8) for distance in (0, _DISTANCE_CAP)
        )
        while len(queries):
            depth += 1
            ranges = self._ranges_at(depth)
            n_children = ranges.n_parts[range_ids]
            range_ids = ragged_range(ranges.first_part[range_ids], n_children)
            queries, diag_dist, insert_dist = (
                np.repeat(array, n_children)
                for array in (queries, diag_dist, insert_dist)
            )
            self.rows_computed += len(queries)

            range_starts = ranges.firsts[range_ids]
            chars = self._letters[self._starts[range_starts] + depth - 1]
            query_pos = self._starts[queries] + depth - 1
            insert_dist = np.minimum(
                diag_dist + 1, insert_dist + (chars != self._letters[query_pos - 1])
            )
            diag_dist = np.minimum(
                diag_dist + (chars != self._letters[query_pos]), _DISTANCE_CAP
            )
            candidates = np.flatnonzero(
                (diag_dist < _DISTANCE_CAP) | (insert_dist < _DISTANCE_CAP)
            )
            queries, range_ids, range_starts = (
                queries[candidates],
                range_ids[candidates],
                range_starts[candidates],
            )
            diag_dist, insert_dist = diag_dist[candidates], insert_dist[candidates]

            length_diff = depth - self.lengths[queries]
            is_full_word = (self.lengths[range_starts] == depth) & (length_diff >= 0)
            is_match = is_full_word & (
                np.where(length_diff == 0, diag_dist, insert_dist) == 1
            )
            yield queries[is_match], range_starts[is_match]

            has_only_query = (range_starts == queries) & (
                self._lcps[queries + 1] < depth
            )
            can_extend = (length_diff == 0) & ((diag_dist > 0) | allow_append[queries])
            active = np.flatnonzero(((length_diff < 0) | can_extend) & ~has_only_query)
            queries, range_ids = queries[active], range_ids[active]
            diag_dist, insert_dist = diag_dist[active], insert_dist[active]

    def _ranges_at(self, depth: int) -> _PrefixRanges:
        if depth == len(self._ranges):
            word_ids = self._long_enough = self._long_enough[
                self.lengths[self._long_enough] >= depth
            ]
            range_starts = word_ids[self._lcps[word_ids] < depth]
            parent_starts = self._ranges[-1].firsts
            parent_ids = np.searchsorted(parent_starts, range_starts, side="right") - 1
            n_children = np.bincount(parent_ids, minlength=len(parent_starts))
            self._ranges.append(
                _PrefixRanges(
                    range_starts, np.cumsum(n_children) - n_children, n_children
                )
            )
        return self._ranges[depth]

    def _adjacent_lcps(self) -> np.ndarray:
        """Return the length of the longest common prefix of each word and its predecessor."""
        span_lengths = np.minimum(self.lengths[:-1], self.lengths[1:]) + 1
        prev_pos, curr_pos = (
            ragged_range(starts, span_lengths)
            for starts in (self._starts[:-1], self._starts[1:])
        )
        prefix_ends = (self._letters[prev_pos] != self._letters[curr_pos]) | (
            self._letters[curr_pos] == 0
        )
        prefix_ends = np.flatnonzero(prefix_ends)
        offsets = np.cumsum(span_lengths) - span_lengths
        return np.append(
            0, prefix_ends[np.searchsorted(prefix_ends, offsets)] - offsets
        )
