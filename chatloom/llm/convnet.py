"""A small byte-level convolutional network in NumPy.

Each text is split into overlapping chunks so that every filter-width window lies entirely within
one chunk. Learned filters are convolved over each chunk's byte embeddings and max-pooled. The mean
and maximum of these features across chunks, together with the text length, feed one hidden layer
and a single probability output.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chatloom.llm.arrays import lengths_to_offsets, concat_ranges

CHUNK_STRIDE = 128
FILTER_WIDTH = 5
N_FILTERS = 32
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 32

# This byte never occurs in valid UTF-8, so it is safe to use as end-of-text padding.
_PADDING = b"\xff"
_CHUNKS_AT_ONCE = 512
_TEXTS_PER_STEP = 16
_MIN_STEPS = 400
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Network weights, or arrays of the same shapes such as gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(seed: int = 0) -> Network:
    """Initialize a network with random filters and a zero output layer, so it predicts 0.5."""
    rng = np.random.default_rng(seed)

    def init_layer(n_inputs: int, n_outputs: int) -> np.ndarray:
        return rng.standard_normal((n_inputs, n_outputs), np.float32) * n_inputs**-0.5

    return Network(
        embedding=rng.standard_normal((256, EMBEDDING_SIZE), np.float32) * 0.5,
        filters=init_layer(FILTER_WIDTH * EMBEDDING_SIZE, N_FILTERS),
        filter_bias=np.zeros(N_FILTERS, np.float32),
        hidden=init_layer(2 * N_FILTERS + 1, HIDDEN_SIZE),
        hidden_bias=np.zeros(HIDDEN_SIZE, np.float32),
        output=np.zeros(HIDDEN_SIZE, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def predict(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    return ForwardPass(network, texts).probabilities


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    epochs: int,
    turn_bytes: int,
    seed: int = 0,
) -> Network:
    """Train a network by minimizing cross-entropy with AdamW.

    A minimum step count applies, so small datasets get more than ``epochs`` passes. Long texts are
    downsampled rather than truncated: a text n times as long as ``turn_bytes`` is kept in a batch
    with probability 1/n.
    """
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    if not texts:
        return network
    lengths, (downsample_rng,) = np.array([len(text) for text in texts]), rng.spawn(1)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    n_steps = max(_MIN_STEPS, epochs * len(texts) // _TEXTS_PER_STEP)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        batch = batch[lengths[batch] * downsample_rng.random(len(batch)) <= turn_bytes]
        if not len(batch):
            continue
        gradients = ForwardPass(network, [texts[i] for i in batch]).gradients(
            labels[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


class ForwardPass:
    """Network activations for a batch of texts, cached for backpropagation."""

    def __init__(self, network: Network, texts: Sequence[bytes]):
        self._network = network
        lengths = np.array([len(text) for text in texts])
        self._chunks, self._text_of, self._shares = _split_into_chunks(texts, lengths)
        text_offsets = np.searchsorted(self._text_of, np.arange(len(texts)))
        pooled = np.concatenate(
            [self._max_pooled(batch) for batch in _split_into_batches(self._chunks)]
        )
        self._features = np.maximum(0, pooled + network.filter_bias)
        self._peaks = np.maximum.reduceat(self._features, text_offsets)
        means = np.add.reduceat(self._features * self._shares, text_offsets)
        self._summary = np.column_stack(
            [means, self._peaks, np.log1p(lengths) - np.log(1024)]
        )
        self._hidden = np.tanh(self._summary @ network.hidden + network.hidden_bias)
        logits = self._hidden @ network.output + network.output_bias
        self.probabilities = (1 + np.tanh(logits / 2)) / 2

    def gradients(self, labels: np.ndarray) -> Network:
        """Compute the gradients of the mean cross-entropy loss for ``labels``."""
        network = self._network
        d_logits = (self.probabilities - labels) / len(labels)
        d_hidden = np.outer(d_logits, network.output) * (1 - self._hidden**2)
        d_summary = (d_hidden @ network.hidden.T)[self._text_of]
        d_means = d_summary[:, :N_FILTERS]
        d_maxima = d_summary[:, N_FILTERS:-1]
        is_max = self._features == self._peaks[self._text_of]
        n_maxima = np.zeros_like(self._peaks)
        np.add.at(n_maxima, self._text_of, is_max)
        d_features = (
            d_means * self._shares + d_maxima * is_max / n_maxima[self._text_of]
        )
        d_pooled = d_features * (self._features > 0)

        d_by_byte = sum(
            map(
                self._by_byte,
                _split_into_batches(self._chunks),
                _split_into_batches(d_pooled),
            )
        )
        filters = network.filters.reshape(FILTER_WIDTH, EMBEDDING_SIZE, N_FILTERS)
        return Network(
            embedding=np.tensordot(d_by_byte, filters, ([1, 2], [0, 2])),
            filters=np.vstack(network.embedding.T @ d_by_byte.transpose(1, 0, 2)),
            filter_bias=d_pooled.sum(axis=0),
            hidden=self._summary.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ self._hidden,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _by_byte(self, chunks: np.ndarray, d_pooled: np.ndarray) -> np.ndarray:
        """Sum the pooled feature gradients by byte value, offset within the filter, and filter.

        Only the bytes in each filter's argmax window of a chunk receive a gradient.
        """
        activations = (
            self._network.filters.T @ self._windows(chunks).transpose(0, 2, 1).copy()
        )
        positions = (
            activations.argmax(axis=2)[:, None, :] + np.arange(FILTER_WIDTH)[:, None]
        )
        window_bytes = np.take_along_axis(
            chunks, positions.reshape(len(positions), -1), axis=1
        )
        bins = window_bytes.astype(np.int64) * window_bytes.shape[1] + np.arange(
            window_bytes.shape[1]
        )
        return np.bincount(
            bins.ravel(),
            np.tile(d_pooled, FILTER_WIDTH).ravel(),
            256 * window_bytes.shape[1],
        ).reshape(256, FILTER_WIDTH, N_FILTERS)

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the concatenated byte embeddings of every sliding window in each chunk."""
        embedded = self._network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING_SIZE, 1)[
            :, ::EMBEDDING_SIZE
        ]

    def _max_pooled(self, chunks: np.ndarray) -> np.ndarray:
        windows = self._windows(chunks)
        filters = self._network.filters
        pooled = windows[:, 0] @ filters
        for position in range(1, CHUNK_STRIDE):
            np.maximum(pooled, windows[:, position] @ filters, out=pooled)
        return pooled


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_CHUNKS_AT_ONCE, len(rows), _CHUNKS_AT_ONCE))


def _split_into_chunks(
    texts: Sequence[bytes], lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the chunks as rows of bytes, with each one's text index and fraction of that text."""
    chunk_bytes = CHUNK_STRIDE + FILTER_WIDTH - 1
    padded = np.frombuffer((_PADDING * chunk_bytes).join([*texts, b""]), np.uint8)
    sizes = np.maximum(1, lengths)
    n_chunks = -(-sizes // CHUNK_STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * CHUNK_STRIDE
    fractions = (
        np.minimum(CHUNK_STRIDE, sizes[text_indices] - starts) / sizes[text_indices]
    )
    offsets = lengths_to_offsets(lengths + chunk_bytes)[text_indices] + starts
    return (
        sliding_window_view(padded, chunk_bytes)[offsets],
        text_indices,
        fractions[:, None],
    )
