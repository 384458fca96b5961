"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), for one shard within a task.

Longest common prefixes use the permuted LCP array (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from tickertrail.llm import arrays

# Marks a slot that the current pass has yet to fill. Other empty slots hold 0 and induce nothing.
_EMPTY_SLOT = -1
# Runs shorter than this are faster in a Python loop than in NumPy.
_MIN_VECTORIZED_RUN = 48
# Limit on the bytes examined in one step of prefix comparisons.
_COMPARE_CHUNK_BYTES = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of small non-negative integers in lexicographic order."""
    if len(symbols) < 2:
        return np.zeros(len(symbols), np.int32)
    symbols = symbols.astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )

    if len(lms_positions) > 1:
        # Inducing from unsorted LMS (leftmost S-type) suffixes sorts LMS substrings for ranking.
        lms_index = np.full(len(symbols), -1, np.int32)
        lms_index[lms_positions] = np.arange(len(lms_positions))
        order = lms_index[
            _induced_sort(
                symbols,
                is_s_type,
                lms_positions[_radix_argsort(symbols[lms_positions])],
            )
        ]
        order = order[order >= 0]
        ranks = _rank_lms_substrings(symbols, lms_positions, order)
        if ranks.max() + 1 < len(ranks):
            order = build_suffix_array(ranks)
        lms_positions = lms_positions[order]
    return _induced_sort(symbols, is_s_type, lms_positions)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, per position, the LCP length of its suffix and the previous suffix in sorted order.

    When both suffixes are preceded by the same byte, the value is reducible: it equals the previous
    position's value minus one. Only irreducible values are computed directly, and they sum to
    O(n log n).
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int32)
    previous = np.empty(n, np.int32)
    previous[suffix_array] = np.roll(suffix_array, 1)
    previous[suffix_array[0]] = n
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = previous[1:] == previous[:-1] + 1
    is_reducible[1:] &= data[:-1] == data.take(previous[:-1], mode="clip")
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The end of the text sorts first."""
    runs = arrays.run_offsets(symbols)
    values = symbols[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative 32-bit keys, using linear 16-bit radix passes."""
    max_key = keys.max(initial=0)
    order = keys.astype(np.uint8 if max_key < 256 else np.uint16).argsort(kind="stable")
    if max_key >> 16:
        order = order[(keys[order] >> 16).astype(np.uint16).argsort(kind="stable")]
    return order


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    n = len(symbols)
    # Each symbol's bucket holds its L-type suffixes first, then its S-type suffixes.
    bucket_sizes = np.bincount(
        2 * symbols + is_s_type, minlength=2 * (symbols.max() + 1)
    )
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    slots = is_s_slot.astype(np.int32) + _EMPTY_SLOT
    _append_to_buckets(
        slots, bucket_offsets[1::2].copy(), symbols[lms_positions], lms_positions
    )
    prev_buckets = np.full(n, -1, np.int32)
    prev_buckets[1:] = np.where(is_s_type, -1, symbols)[:-1]
    heads = bucket_offsets[:-1:2].copy()
    # The implicit end-of-text sentinel has no slot, but it induces the last suffix.
    _append_to_buckets(slots, heads, symbols[-1:], np.array([n - 1]))
    _induce_pass(slots, heads, prev_buckets)

    # The S-type pass is the L-type pass run on the reversed array.
    slots = np.where(is_s_slot, _EMPTY_SLOT, slots)[::-1].copy()
    prev_buckets[1:] = np.where(is_s_type, symbols, -1)[:-1]
    _induce_pass(slots, n - bucket_offsets[2::2], prev_buckets)
    return slots[::-1]


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``slots``, appending each suffix's predecessor to its bucket from ``prev_buckets``.

    Everything before the next unfilled slot is final, so that run is processed in one vectorized
    step. A run is a whole bucket for small alphabets, and about sqrt(n) slots otherwise.
    """
    pos, lookahead = 0, _MIN_VECTORIZED_RUN
    while pos < len(slots):
        run = slots[pos : pos + lookahead]
        min_index = run.argmin()
        if run[min_index] == _EMPTY_SLOT:
            run = run[:min_index]
        if len(run) < _MIN_VECTORIZED_RUN:
            end = min(pos + 4 * _MIN_VECTORIZED_RUN, len(slots))
            _induce_pass_scalar(
                slots.data, heads.data, prev_buckets.data, range(pos, end)
            )
            pos = end
        else:
            buckets = prev_buckets[run]
            active = (buckets >= 0).nonzero()[0]
            active = active[_radix_argsort(buckets[active])]
            _append_to_buckets(slots, heads, buckets[active], run[active] - 1)
            pos += len(run)
        lookahead = 4 * len(run) + 1024


def _induce_pass_scalar(
    slots: memoryview, heads: memoryview, prev_buckets: memoryview, positions: range
) -> None:
    for pos in positions:
        bucket = prev_buckets[slots[pos]]
        if bucket >= 0:
            slots[heads[bucket]] = slots[pos] - 1
            heads[bucket] += 1


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray, values: np.ndarray
) -> None:
    """Write ``values``, which must be sorted by bucket, at the bucket heads and advance them."""
    is_boundary = np.ones(len(buckets) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    starts = boundaries[:-1]
    sizes = boundaries[1:] - boundaries[:-1]
    unique_buckets = buckets[starts]
    slots[(heads[unique_buckets] - starts).repeat(sizes) + np.arange(len(values))] = (
        values
    )
    heads[unique_buckets] += sizes


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Equal substrings share a rank."""
    # The last substring reaches the end of the text and is unique, so it is given length 0.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    starts = lms_positions[order]
    is_new = np.append(True, lengths[1:] != lengths[:-1])
    for chunk_start in range(1, len(order), _COMPARE_CHUNK_BYTES // 16):
        candidates = chunk_start + np.flatnonzero(
            ~is_new[chunk_start : chunk_start + _COMPARE_CHUNK_BYTES // 16]
        )
        sizes = lengths[candidates]
        current = arrays.concat_ranges(starts[candidates], sizes)
        previous = arrays.concat_ranges(starts[candidates - 1], sizes)
        is_new[np.repeat(candidates, sizes)[symbols[current] != symbols[previous]]] = (
            True
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths of the suffixes at ``left`` and ``right``, comparing 8 bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    limit = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 1
    while len(active):
        offsets = np.minimum(
            lengths[active, None] + 8 * np.arange(width), limit[active, None]
        )
        diff_bits = (
            words[left[active, None] + offsets] ^ words[right[active, None] + offsets]
        )
        is_mismatch = diff_bits.view(np.uint8) != 0
        n_equal = is_mismatch.argmax(axis=1)
        has_mismatch = is_mismatch[np.arange(len(active)), n_equal]
        lengths[active] += np.where(has_mismatch, n_equal, 8 * width)
        active = active[~has_mismatch & (lengths[active] < limit[active])]
        width = max(1, min(2 * width, _COMPARE_CHUNK_BYTES // (8 * len(active) + 1)))
    return np.minimum(lengths, limit)
