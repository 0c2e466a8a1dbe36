"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words.

In a word's lattice, nodes are byte boundaries and edges are the vocabulary pieces that occur in
the word. Sums are computed in log space, so long words do not underflow.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chatloom.llm.arrays import flatten_bytes, run_start_mask


class PieceTrie:
    """Trie over the pieces of a byte-level vocabulary, stored as sorted arrays."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        # Number the states in breadth-first order so their incoming transitions stay sorted.
        bfs_order = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(bfs_order)}
        self.n_pieces = len(pieces)
        self._steps = np.array(
            [-1] + [states[p[:-1]] << 8 | p[-1] for p in bfs_order[1:]]
        )
        self._piece_at = np.full(len(states), -1, np.int32)
        self._piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))
        self._in_some_piece = np.zeros((256, 256), bool)
        self._in_some_piece.flat[
            [p[-2] << 8 | p[-1] for p in bfs_order if len(p) > 1]
        ] = True

    def stretches(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split words into segments between adjacent bytes that appear together in no piece.

        Returns the segments and the word index of each. Every segmentation must split at these
        boundaries, so a word's probability is the product of its segments' probabilities.
        """
        data, offsets = flatten_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._in_some_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        word_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        return (
            pa.Array.from_buffers(pa.large_binary(), len(word_ids), buffers),
            word_ids,
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop and id of each piece in ``data`` with stop <= ``limits[start]``."""
        starts = stops = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            transitions = states << 8 | data[stops]
            states = np.searchsorted(self._steps, transitions, "right") - 1
            stops = stops + 1
            exists = self._steps[states] == transitions
            is_piece = exists & (self._piece_at[states] >= 0)
            matches.append(
                (starts[is_piece], stops[is_piece], self._piece_at[states[is_piece]])
            )
            is_active = exists & (stops < limits[starts])
            starts = starts[is_active]
            stops = stops[is_active]
            states = states[is_active]
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """Segmentation lattice for a batch of words. The batch and every word must be non-empty."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = flatten_bytes(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, stops, self._pieces = trie.occurrences(data, offsets[byte_to_word + 1])
        # A word of n bytes has n + 1 nodes.
        self._word_of = byte_to_word[starts]
        self._tails, self._heads = starts + self._word_of, stops + self._word_of
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of piece ``log_probs``."""
        return self._sweep(self._firsts, self._tails, self._heads, log_probs)[
            self._lasts
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        forward = self._sweep(self._firsts, self._tails, self._heads, log_probs)
        backward = self._sweep(self._lasts, self._heads, self._tails, log_probs)
        edge_scores = (
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._word_of])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._word_of], len(log_probs)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths to each node from its word's origin."""
        totals = np.zeros((self._lasts[-1] + 1, *log_probs.shape[1:]))
        distances = np.abs(targets - origins[self._word_of])
        order = np.argsort(distances << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        # Edges are grouped by target node; groups at the same distance form one level.
        groups = np.flatnonzero(run_start_mask(targets))
        levels = np.cumsum(np.bincount(distances))
        nodes = targets[groups]
        group_offsets = groups - levels[distances[order[groups]] - 1]
        for (start, low), (stop, high) in pairwise(
            zip(levels, np.searchsorted(groups, levels))
        ):
            scores = totals.take(sources[start:stop], 0) + log_probs.take(
                pieces[start:stop], 0
            )
            totals[nodes[low:high]] = np.logaddexp.reduceat(
                scores, group_offsets[low:high]
            )
        return totals
