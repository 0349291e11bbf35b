"""Word shingling for batches of texts.

ASCII letters are lowercased and texts are split on ASCII whitespace. A text with fewer words than
the shingle width yields a single shingle of all its words; a text with no words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from askfolio.llm.batches import sorted_distinct


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingles:
    """All sliding windows of ``width`` words in a batch of texts. Texts must not be null."""

    def __init__(self, texts: pa.Array, width: int):
        self._words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        words = pc.list_flatten(self._words)
        is_word = pc.not_equal(words, "")
        text_indices = pc.list_parent_indices(self._words).filter(is_word).to_numpy()
        encoded = words.filter(is_word).dictionary_encode()
        self._vocabulary = encoded.dictionary

        # Word ids start at 1; each text is followed by zeros that pad incomplete windows.
        positions = np.arange(len(text_indices)) + text_indices * (width - 1)
        padded_ids = np.zeros(len(text_indices) + len(texts) * (width - 1), np.int32)
        padded_ids[positions] = encoded.indices.to_numpy() + 1
        is_window_start = (np.diff(text_indices, prepend=-1) != 0) | (
            padded_ids[positions + width - 1] != 0
        )
        starts = positions[is_window_start]
        self._columns = [padded_ids[starts + offset] for offset in range(width)]
        self._bounds = np.searchsorted(
            text_indices[is_window_start], np.arange(1, len(texts))
        )

    def word_sequences(self) -> list[bytes]:
        """Return each text's words joined by spaces. Equal sequences have equal shingles."""
        words = self._words.cast(pa.list_(pa.binary()))
        return pc.binary_join(words, pa.scalar(b" ")).to_pylist()

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes that are stable across batches."""
        words = self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.zeros(len(words) + 1, np.uint64)
        word_hashes[1:] = np.fromiter(
            map(xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = np.zeros(len(self._columns[0]), np.uint64)
        for column in self._columns:
            hashes = splitmix64_mix(hashes + word_hashes[column])
        return self._sets(hashes)

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as zero-based, batch-local ids, without hashing."""
        shingle_ids = self._columns[0].astype(np.int64)
        for column in self._columns[1:]:
            pair_keys = shingle_ids * (len(self._vocabulary) + 1) + column
            shingle_ids = np.unique(pair_keys, return_inverse=True)[1]
        return self._sets(shingle_ids)

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        return [
            sorted_distinct(text_values)
            for text_values in np.split(values, self._bounds)
        ]
