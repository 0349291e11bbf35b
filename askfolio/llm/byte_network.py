"""A byte-level convolutional text classifier in NumPy.

The network consists of a byte embedding, a 1D convolution, global max pooling and a hidden layer,
and outputs a single probability. Texts are split into chunks that overlap by the kernel size, so
the convolution covers the same windows as a single pass would, while activation memory is
independent of text length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from askfolio.llm.examples import sigmoid

EMBEDDING_DIM = 8
KERNEL_SIZE = 8
N_FILTERS = 32
HIDDEN_DIM = 16

# Pads each text on both sides. This byte never occurs in valid UTF-8.
_PAD = b"\xff"
_CHUNK_WINDOWS = 256
_CHUNKS_PER_BATCH = 16

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """The weights of a network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "ByteNetwork":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            embedding=sample_normal(0.3, 256, EMBEDDING_DIM),
            filters=sample_normal(
                (KERNEL_SIZE * EMBEDDING_DIM) ** -0.5,
                N_FILTERS,
                KERNEL_SIZE * EMBEDDING_DIM,
            ),
            hidden=sample_normal(N_FILTERS**-0.5, N_FILTERS, HIDDEN_DIM),
            hidden_bias=sample_normal(0, HIDDEN_DIM),
            output=sample_normal(0, HIDDEN_DIM),
            output_bias=sample_normal(0, 1),
        )

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, offsets = _chunk_texts(texts)
        chunk_maxima = np.concatenate(
            [batch.max(axis=2) for batch in self._responses(chunks)]
        )
        return self._head(
            np.maximum.reduceat(chunk_maxima, offsets).astype(np.float64)
        )[1]

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean log loss gradient. Only each filter's argmax window contributes."""
        windows = self._best_windows(texts)
        embedded = self.embedding[windows].reshape(len(texts), N_FILTERS, -1)
        pooled = (embedded * self.filters).sum(axis=2)
        hidden, predicted = self._head(pooled)

        grad_output = (predicted - labels) / len(texts)
        grad_hidden = np.outer(grad_output, self.output) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ self.hidden.T)[:, :, None]
        grad_embedding = np.zeros(self.embedding.shape)
        np.add.at(
            grad_embedding,
            windows.ravel(),
            (grad_pooled * self.filters).reshape(-1, EMBEDDING_DIM),
        )
        return ByteNetwork(
            embedding=grad_embedding,
            filters=(grad_pooled * embedded).sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_output,
            output_bias=grad_output.sum(keepdims=True),
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use explicit sums, since matmul may round the same row differently in another batch.
        hidden = np.tanh(
            (pooled[:, :, None] * self.hidden).sum(axis=1) + self.hidden_bias
        )
        return hidden, sigmoid((hidden * self.output).sum(axis=1) + self.output_bias)

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each filter's activation for every window, one batch of chunks at a time."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            embedded = self.embedding.take(
                chunks[start : start + _CHUNKS_PER_BATCH], axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            windows = sliding_window_view(flat, KERNEL_SIZE * EMBEDDING_DIM, axis=1)[
                :, ::EMBEDDING_DIM
            ]
            yield self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _best_windows(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the byte window with the highest activation for each text and filter."""
        chunks, offsets = _chunk_texts(texts)
        batch_results = [
            (batch.max(axis=2), batch.argmax(axis=2))
            for batch in self._responses(chunks)
        ]
        chunk_maxima, positions = map(np.concatenate, zip(*batch_results))
        best_chunks = offsets[:, None] + [
            maxima.argmax(axis=0) for maxima in np.split(chunk_maxima, offsets[1:])
        ]
        starts = positions[best_chunks, np.arange(N_FILTERS)]
        return chunks[
            best_chunks[:, :, None], starts[:, :, None] + np.arange(KERNEL_SIZE)
        ]


def train_network(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on full texts with AdamW. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(rng)
    if not len(texts):
        return network
    network.output_bias[0] = np.log(
        (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    )

    n_epochs = steps * _BATCH_SIZE // len(texts) + 1
    indices = np.concatenate([rng.permutation(len(texts)) for _ in range(n_epochs)])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = indices[(step - 1) * _BATCH_SIZE : step * _BATCH_SIZE]
        gradients = network.gradient([texts[i] for i in batch], labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _SCALE_MOMENTUM**step)) + 1e-8
            weights -= learning_rate * (
                m / (1 - _MOMENTUM**step) / denom + _WEIGHT_DECAY * weights
            )
    return network


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks covering all padded windows, and each text's first chunk index."""
    counts = np.array(
        [-(-(len(text) + KERNEL_SIZE) // _CHUNK_WINDOWS) for text in texts]
    )
    padded = [
        (_PAD * KERNEL_SIZE + text).ljust(count * _CHUNK_WINDOWS, _PAD)
        for text, count in zip(texts, counts.tolist())
    ]
    buffer = np.frombuffer(b"".join([*padded, _PAD * (KERNEL_SIZE - 1)]), np.uint8)
    chunks = sliding_window_view(buffer, _CHUNK_WINDOWS + KERNEL_SIZE - 1)[
        ::_CHUNK_WINDOWS
    ]
    return chunks, np.cumsum(counts) - counts
