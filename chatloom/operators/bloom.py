"""A Bloom filter over 64-bit hashes, used by tasks to drop non-matching keys before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

# 16 bits per key gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
# Cap the filter at 64 MiB. Exceeding its capacity adds false positives, never false negatives.
MAX_WORDS = 1 << 23

# Each key sets four bits in one word. Its low bits select the bit positions, its high bits the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def build_bloom_filter(df: DataFrame, key: str) -> np.ndarray:
    """Build the filter's words from the non-null hashes in column ``key`` of a stored table."""
    n_words = min(MAX_WORDS, 1 + df.count() // KEYS_PER_WORD)
    one, bitmask = lit(1).cast("long"), lit(0)
    for shift in _BIT_SHIFTS:
        bit_index = shiftright(key, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
    nonzero_words = (
        df.filter(col(key).isNotNull())
        .groupBy(pmod(shiftright(key, _WORD_SHIFT), n_words).cast("int").alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each signed 64-bit key for membership. False means the key is definitely absent."""
    key_words = words[(keys >> _WORD_SHIFT) % len(words)]
    is_set = np.ones_like(keys)
    for shift in _BIT_SHIFTS:
        is_set &= key_words >> (keys >> shift & 63)
    return is_set.astype(bool)
