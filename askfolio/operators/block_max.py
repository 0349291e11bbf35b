"""Block-max pruning: use per-dimension bounds to skip passages for sparse question vectors.

A bounding sphere around hashed term vectors covers nearly the whole space. But for a question with
few terms, the dot product with any passage in a block is bounded by the block's maxima in those few
dimensions (Ding and Suel, 2011). The minima give the same bound for negative values.
"""

import math

import numpy as np

_BLOCK_ROWS = 16


def distance_lower_bounds(
    questions: np.ndarray,
    box_mins: np.ndarray,
    box_maxes: np.ndarray,
    min_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the squared distance for each bounding box and question.

    ``min_sq_norms`` holds the smallest squared norm of the vectors in each box.
    """
    max_dot_products = box_maxes @ np.maximum(questions, 0).T
    if (questions < 0).any():
        max_dot_products += box_mins @ np.minimum(questions, 0).T
    return (
        min_sq_norms[:, None]
        - 2 * max_dot_products
        + np.einsum("ij,ij->i", questions, questions)
    )


def partition_by_similarity(vectors: np.ndarray) -> np.ndarray:
    """Partition similar vectors into blocks. Return a row of indices per block, padded with -1.

    Each iteration bisects all blocks at once, each on its own principal axis, until they are small.
    """
    depth = max(0, math.ceil(math.log2(len(vectors) / _BLOCK_ROWS)))
    indices = np.arange(math.ceil(len(vectors) / 2**depth) << depth)[None]
    for _ in range(depth):
        block_vectors = vectors.take(indices, axis=0, mode="wrap")
        block_vectors -= block_vectors.mean(axis=1, keepdims=True)
        farthest = np.einsum("ijk,ijk->ij", block_vectors, block_vectors).argmax(axis=1)
        projections = (
            block_vectors
            @ block_vectors[np.arange(len(block_vectors)), farthest, :, None]
        )
        for _ in range(2):
            projections = block_vectors @ (
                np.sign(projections).transpose(0, 2, 1) @ block_vectors
            ).transpose(0, 2, 1)
        split_order = np.argpartition(projections[..., 0], indices.shape[1] // 2)
        indices = np.take_along_axis(indices, split_order, axis=1).reshape(
            2 * len(indices), -1
        )
    return np.where(indices < len(vectors), indices, -1)


class BoundingBoxBlocks:
    """A subset of the blocks from :func:`partition_by_similarity`, each with its bounding box."""

    def __init__(self, vectors: np.ndarray, blocks: np.ndarray):
        self.places = blocks[(blocks >= 0).any(axis=1)]
        is_padding = self.places < 0
        self._members = vectors[
            np.where(is_padding, self.places.max(axis=1)[:, None], self.places)
        ]
        sq_norms = np.einsum("ijk,ijk->ij", self._members, self._members)
        self._norms = np.where(is_padding, np.inf, sq_norms).astype(vectors.dtype)
        self._box = (
            self._members.min(axis=1),
            self._members.max(axis=1),
            sq_norms.min(axis=1),
        )

    def reachable(
        self, questions: np.ndarray, max_sq_distances: np.ndarray
    ) -> np.ndarray:
        """Return whether each block may hold a vector within each question's distance threshold."""
        return distance_lower_bounds(questions, *self._box) <= max_sq_distances

    def shortlist(
        self, questions: np.ndarray, max_sq_distances: np.ndarray
    ) -> np.ndarray:
        """Return the question and vector indices of all pairs within the distance thresholds."""
        max_scores = max_sq_distances - np.einsum("ij,ij->i", questions, questions)
        pairs = []
        for block_index, is_reachable in enumerate(
            self.reachable(questions, max_sq_distances)
        ):
            question_indices = np.flatnonzero(is_reachable)
            scores = (-2 * self._members[block_index]) @ questions.take(
                question_indices, axis=0
            ).T
            scores += self._norms[block_index, :, None]
            rows, cols = np.divmod(
                np.flatnonzero(scores <= max_scores[question_indices]),
                max(len(question_indices), 1),
            )
            pairs.append((question_indices[cols], self.places[block_index, rows]))
        return np.concatenate(pairs, axis=1)
