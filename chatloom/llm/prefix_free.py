"""Per-task suffix array construction using prefix-free parsing (Boucher et al., 2019).

A trigger is a position where the rolling hash of the next few bytes is below a threshold. A phrase
extends from one trigger through the next, so no phrase suffix longer than a trigger is a proper
prefix of another. Text suffixes can therefore be ordered by their phrase suffixes, with ties broken
by the sequence of phrases that follows. Only the phrase dictionary and the parse are suffix-sorted,
and both are small for repetitive text.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chatloom.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPARE_BATCH_SIZE = 4096


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each ``TRIGGER_BYTES``-byte window, read as a base-256 integer."""
    n_windows = max(0, len(data) - TRIGGER_BYTES + 1)
    windows = np.ndarray(n_windows, "<u8", data, strides=(1,))
    return (windows * _HASH_MULTIPLIER) >> np.uint64(32)


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the positions of all suffixes of at least ``min_length`` bytes, in suffix order.

    ``offsets`` marks the text boundaries in ``data``. Suffixes do not cross these boundaries.
    """
    starts, stops, is_last = _split_phrases(data, offsets)
    raw, phrase_ids = data.tobytes(), {}
    phrases = (raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
    parse = np.array(
        [phrase_ids.setdefault(p, len(phrase_ids)) for p in phrases], np.int64
    )

    dict_offsets = lengths_to_offsets([len(phrase) for phrase in phrase_ids])
    dict_ranks = _suffix_ranks(
        np.frombuffer(b"".join(phrase_ids), np.uint8), dict_offsets
    )
    parse_offsets = np.concatenate([[0], np.flatnonzero(is_last) + 1])
    parse_ranks = _suffix_ranks(dict_ranks[dict_offsets[parse]], parse_offsets)
    next_parse_ranks = np.where(is_last, 0, np.roll(parse_ranks, -1))

    positions = concat_ranges(
        offsets[:-1], np.maximum(0, np.diff(offsets) - min_length + 1)
    )
    phrase_idx = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dict_ranks[
        (dict_offsets[parse] - starts)[phrase_idx] + positions
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_idx])
    ]


def repeated_spans(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start and stop of spans covering all repeated ``length``-byte strings.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries need
    a byte comparison.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffixes = suffix_array(data, offsets, length)
    windows = sliding_window_view(data, length)
    is_repeat = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(~run_start_mask(data[suffixes + length - 1]))
    for batch_start in range(0, len(candidates), _COMPARE_BATCH_SIZE):
        batch = candidates[batch_start : batch_start + _COMPARE_BATCH_SIZE]
        previous = suffixes[batch - 1]
        current = suffixes[batch]
        is_match = (windows[previous] == windows[current]).all(axis=1)
        is_repeat[previous[is_match]] = is_repeat[current[is_match]] = True

    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return text_idx, starts - offsets[text_idx], stops + length - 1 - offsets[text_idx]


def _split_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each phrase's start and stop, and whether it is the last phrase in its text."""
    triggers = np.flatnonzero(rolling_hashes(data) < 2**32 // MEAN_PHRASE_BYTES)
    within_text = (
        triggers + TRIGGER_BYTES <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    bounds = np.union1d(triggers[within_text], offsets)
    is_last = np.isin(bounds[1:], offsets)
    return bounds[:-1], bounds[1:] + TRIGGER_BYTES * ~is_last, is_last


def _suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of a set of strings. Equal suffixes share a rank.

    Uses prefix doubling: each pass breaks the remaining ties by the rank of the suffix that starts
    ``depth`` symbols later.
    """
    positions = np.arange(len(symbols))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
    digits = symbols.astype(np.int64) + 1
    bits = int(digits.max(initial=1)).bit_length()
    depth = 63 // bits
    keys = digits
    for step in range(1, depth):
        keys = keys << bits | np.roll(digits, -step) * (suffix_lengths > step)

    ranks = np.zeros(len(symbols), np.int64)
    rank_slots = positions + 1
    while len(positions):
        order = np.argsort(keys)
        positions = positions[order]
        is_first = run_start_mask(keys[order])
        ranks[positions] = np.maximum.accumulate(rank_slots * is_first)
        is_unresolved = ~(is_first & np.roll(is_first, -1)) & (
            suffix_lengths[positions] >= depth
        )
        positions = positions[is_unresolved]
        rank_slots = rank_slots[is_unresolved]
        next_rank = ranks.take(positions + depth, mode="clip") * (
            suffix_lengths[positions] > depth
        )
        keys = ranks[positions] << 32 | next_rank
        depth *= 2
    return ranks
