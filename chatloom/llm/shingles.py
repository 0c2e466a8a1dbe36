"""MinHash signatures and exact Jaccard similarity over the word shingles of a batch of texts.

A text shorter than the shingle size, including an empty text, has one shingle of all its words.
"""

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from chatloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    run_start_mask,
)

_SHINGLE_BATCH_SIZE = 2048


def minhash_labels(
    texts: pa.Array, shingle_size: int, n_hashes: int, seed: int
) -> np.ndarray:
    """Return a signature of ``n_hashes`` independent 16-bit MinHash values for each text."""
    vocab, word_ids, starts, counts = _encode_words(texts, shingle_size)
    rng = np.random.default_rng(seed)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, ["", *vocab.to_pylist()]), np.uint64
    )
    weights = rng.integers(0, 2**64, shingle_size, np.uint64) | np.uint64(1)
    window_hashes = sliding_window_view(word_hashes[word_ids], shingle_size) @ weights
    hashes = (window_hashes[starts] >> np.uint64(32)).astype(np.uint32)

    offsets = lengths_to_offsets(counts)[:-1]
    multipliers = rng.integers(0, 2**32, n_hashes, np.uint32) | np.uint32(1)
    minima = np.stack(
        [np.minimum.reduceat(hashes * m, offsets) for m in multipliers], axis=1
    )
    return (minima ^ (minima >> np.uint32(16))).astype(np.uint16)


def jaccard_matrix(
    texts: pa.Array, shingle_size: int, left: slice, right: slice
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity between ``texts[left]`` and ``texts[right]``.

    Shingles are compared by their words, so hash collisions cannot affect the result.
    """
    _, word_ids, starts, counts = _encode_words(texts, shingle_size)
    shingles = sliding_window_view(word_ids, shingle_size)[starts]
    dtype = pa.binary(shingle_size * shingles.itemsize)
    encoded = pa.Array.from_buffers(
        dtype, len(shingles), [None, pa.py_buffer(shingles.tobytes())]
    )
    shingle_ids = encoded.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    shingle_ids, rows = np.divmod(pair_keys[run_start_mask(pair_keys)], len(texts))
    sizes = np.bincount(rows)

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    rows = rows[is_shared]
    columns = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    for batch_start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(texts), columns[batch][-1] - batch_start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - batch_start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _encode_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Encode the texts as a flat array of 1-based word ids, padding each with a shingle of zeros.

    Returns the vocabulary, the id array, the shingle start offsets and the shingle count per text.
    """
    vocab, vocab_indices, rows = split_words(texts)
    n_words = np.bincount(rows, minlength=len(texts))
    offsets = lengths_to_offsets(n_words + shingle_size)
    word_ids = np.zeros(offsets[-1], np.int32)
    word_ids[np.arange(len(rows)) + shingle_size * rows] = vocab_indices + 1
    counts = np.maximum(1, n_words - shingle_size + 1)
    return vocab, word_ids, concat_ranges(offsets[:-1], counts), counts
