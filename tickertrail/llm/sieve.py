"""A size-bounded Bloom filter, built with a Spark aggregation and queried in tasks with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

_BITS_PER_HASH = 24
# Each hash sets four bits in one word. Its top bits select the word, and the 6-bit fields at these
# offsets select the bits.
_FIELD_SHIFTS = (0, 6, 12, 18)


def build_bloom_filter(hashes_df: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter from a materialized column of 64-bit hashes.

    The filter uses at most ``max_bytes``, subject to a minimum of 16 bytes. Exceeding its capacity
    only increases the false positive rate.
    """
    n_words = min(2 * _BITS_PER_HASH * hashes_df.count() // 64, max_bytes // 8)
    n_index_bits = max(1, n_words.bit_length() - 1)
    word_index = shiftrightunsigned("hash", 64 - n_index_bits).cast("int")
    bit_exprs = [
        f"shiftleft(1L, INT(shiftright(hash, {shift}) & 63))" for shift in _FIELD_SHIFTS
    ]
    words_df = (
        hashes_df.toDF("hash")
        .groupBy(word_index)
        .agg(bit_or(expr(" | ".join(bit_exprs))))
    )
    bloom_filter = np.zeros(1 << n_index_bits, np.int64)
    indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
    bloom_filter[indices] = values
    return bloom_filter.view(np.uint64)


def passes(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter, with no false negatives."""
    words = bloom_filter[
        (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    candidates = np.arange(len(hashes))
    for shift in _FIELD_SHIFTS:
        hits = np.flatnonzero(
            (words >> (hashes >> np.uint64(shift) & np.uint64(63)) & 1).astype(bool)
        )
        candidates = candidates[hits]
        words = words[hits]
        hashes = hashes[hits]
    return candidates
