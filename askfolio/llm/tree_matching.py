"""Simple tree matching (Yang, 1991): the maximum top-down, order-preserving match of two trees.

A node label is a tag followed by optional names. Two nodes can match if their parents match, their
tags are equal, and they either share a name or both have none.
"""

from collections.abc import Collection, Iterator, Sequence

import numpy as np

# Minimum number of siblings at which a vectorised DP row is faster than a cell-by-cell loop.
_WIDE_ROW = 32


class Tree:
    """A tree of labelled nodes stored in document order, with the root at index 0."""

    def __init__(self, labels: Sequence[str], parents: Sequence[int]):
        self.labels = labels
        self.parents = parents
        label_parts = [label.split() for label in labels]
        self.tags = [tag for tag, *_ in label_parts]
        self.names = [frozenset(names) for _, *names in label_parts]
        self.children: list[list[int]] = [[] for _ in labels]
        for node in range(1, len(parents)):
            self.children[parents[node]].append(node)

    def shapes(self) -> list[int]:
        """Return a shape id for each node. Nodes with identical subtrees get the same id."""
        shape_ids = [0] * len(self.labels)
        shape_to_id = {}
        for node in reversed(range(len(shape_ids))):
            shape = self.labels[node], *(
                shape_ids[child] for child in self.children[node]
            )
            shape_ids[node] = shape_to_id.setdefault(shape, len(shape_to_id))
        return shape_ids

    def totals(self, values: Sequence[float]) -> list[float]:
        """Return the sum of ``values`` over each node's subtree."""
        sums = list(values)
        for node in range(len(sums) - 1, 0, -1):
            sums[self.parents[node]] += sums[node]
        return sums

    def share_of(self, nodes: Collection[int]) -> float:
        """Return the weighted fraction of non-root nodes that ``nodes`` covers, from 0 to 1.

        Each node splits its weight equally between itself and its children, so that a long article
        weighs no more than a sibling menu.
        """
        weights = [1 / max(len(self.children[0]), 1)]
        for node in range(1, len(self.labels)):
            weights.append(weights[self.parents[node]] / (1 + len(self.children[node])))
        return sum(weights[node] for node in nodes if node)

    def inherited(self, flags: Sequence[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        propagated = list(flags)
        for node in range(1, len(propagated)):
            propagated[node] = propagated[node] or propagated[self.parents[node]]
        return propagated


def match_trees(left_tree: Tree, right_tree: Tree) -> dict[int, int]:
    """Map each matched node of ``left_tree`` to its node in ``right_tree``. Roots always match."""
    matcher = _Matcher(left_tree, right_tree)
    matches = {}
    stack = [(0, 0)]
    while stack:
        left, right = stack.pop()
        matches[left] = right
        stack += matcher.align(left_tree.children[left], right_tree.children[right])
    return matches


class _Matcher:
    def __init__(self, left_tree: Tree, right_tree: Tree):
        self._one, self._other = left_tree, right_tree
        self._shapes = left_tree.shapes(), right_tree.shapes()
        self._sizes: dict[tuple[int, int], int] = {}

    def align(
        self, left_nodes: list[int], right_nodes: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the optimal alignment of two sibling lists, in linear space (Hirschberg, 1975)."""
        if not left_nodes or not right_nodes:
            return
        if len(left_nodes) == 1:
            best_match = max(
                right_nodes, key=lambda right: self._size(left_nodes[0], right)
            )
            if self._size(left_nodes[0], best_match):
                yield left_nodes[0], best_match
            return
        first_half = left_nodes[: len(left_nodes) // 2]
        second_half = left_nodes[len(left_nodes) // 2 :]
        forward = self._last_row(first_half, right_nodes)
        backward = self._last_row(second_half[::-1], right_nodes[::-1])
        split = max(
            range(len(right_nodes) + 1),
            key=lambda i: (forward[i] + backward[-1 - i], forward[i]),
        )
        yield from self.align(first_half, right_nodes[:split])
        yield from self.align(second_half, right_nodes[split:])

    def _size(self, left: int, right: int) -> int:
        """Return the number of node pairs in the maximum match of two subtrees."""
        left_tree, right_tree = self._one, self._other
        names = left_tree.names[left], right_tree.names[right]
        if left_tree.tags[left] != right_tree.tags[right] or (
            any(names) and names[0].isdisjoint(names[1])
        ):
            return 0
        cache_key = self._shapes[0][left], self._shapes[1][right]
        if cache_key not in self._sizes:
            self._sizes[cache_key] = (
                1
                + self._last_row(left_tree.children[left], right_tree.children[right])[
                    -1
                ]
            )
        return self._sizes[cache_key]

    def _last_row(self, left_nodes: list[int], right_nodes: list[int]) -> list[int]:
        """Return the maximum match size of ``left_nodes`` with each prefix of ``right_nodes``."""
        if len(right_nodes) >= _WIDE_ROW:
            return self._last_wide_row(left_nodes, right_nodes)
        row = [0] * (len(right_nodes) + 1)
        for left in left_nodes:
            prev_row, row = row, [0]
            for i, right in enumerate(right_nodes):
                row.append(
                    max(row[-1], prev_row[i + 1], prev_row[i] + self._size(left, right))
                )
        return row

    def _last_wide_row(
        self, left_nodes: list[int], right_nodes: list[int]
    ) -> list[int]:
        """Vectorised :meth:`_last_row` for long sibling lists.

        Such lists have few distinct shapes, so each pair of shapes is matched only once.
        """
        shapes = [self._shapes[1][right] for right in right_nodes]
        _, unique_indices, inverse_indices = np.unique(
            shapes, return_index=True, return_inverse=True
        )
        row = np.zeros(len(right_nodes) + 1, np.int32)
        sizes_by_shape = {}
        for left in left_nodes:
            if (shape := self._shapes[0][left]) not in sizes_by_shape:
                sizes_by_shape[shape] = np.array(
                    [self._size(left, right_nodes[i]) for i in unique_indices], np.int32
                )
            scores = np.maximum(
                row[1:], row[:-1] + sizes_by_shape[shape].take(inverse_indices)
            )
            np.maximum.accumulate(scores, out=row[1:])
        return row.tolist()
