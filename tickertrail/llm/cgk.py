"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the symbol at its pointer and then advances or stays, based on a
random bit derived from the step and the symbol. Two walks misaligned by an edit soon resynchronise,
so a few edits cause only a few differences in the output: edit distance is embedded into Hamming
distance. Sampling a few positions of the embedding gives a hash on which similar sequences often
collide. Repeating both the walk and the sampling lowers the false negative rate as far as needed.
"""

from typing import NamedTuple

import numpy as np

from tickertrail.llm import arrays

# Sentinel for a window that gets no key from a hash function.
NO_KEY = 0

# A walk averages two steps per symbol. A faster walk is clamped to the window's last symbol.
_STEPS_PER_SYMBOL = 2
_SAMPLED_POSITIONS = 5
# A key built from fewer symbols, because its walk stalled, would often collide by chance.
_SYMBOLS_PER_KEY = 4
_STRATA = 7
_SAMPLINGS_PER_WALK = 2
_WALK_BATCH_SIZE = 4
_MAX_WALKS = 2_000
_N_TRIALS = 1_000
_TRIAL_BATCH_SIZE = 50
# Safety factor for sampling error: the allowed miss rate is divided by this during calibration.
_MARGIN = 4
# Position of a trial's edits: random (None), or clustered at the start, middle or end.
_EDIT_POSITIONS = (None, 0.0, 0.5, 1.0)


class HashFamily(NamedTuple):
    """A family of hash functions over windows of 64-bit symbols."""

    # Shape (step, walk): odd multipliers. A walk advances if multiplier * symbol sets the top bit.
    coins: np.ndarray
    # Shape (sampled position, walk, sampling): the step to sample and its random weight.
    steps: np.ndarray
    weights: np.ndarray
    # Minimum number of distinct window positions that a sampling must read to produce a key.
    min_symbols: int

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one row per hash function, containing a key or `NO_KEY` for each window.

        Windows are truncated at ``ends`` and padded with their last symbol. The last row hashes
        the entire window, so identical windows always collide.
        """
        n_steps, n_walks = self.coins.shape
        width = n_steps // _STEPS_PER_SYMBOL
        windows = symbols[
            np.minimum(starts[:, None] + np.arange(width), ends[:, None] - 1)
        ]
        first_indices = width * np.arange(len(starts))
        paths = np.empty((n_steps, n_walks, len(starts)), np.int64)
        flat_windows = windows.ravel()
        paths[0], last_indices = first_indices, first_indices + width - 1
        for pointers, next_pointers, multipliers in zip(paths, paths[1:], self.coins):
            advances = (
                flat_windows[pointers] * multipliers[:, None] >> np.uint64(63)
            ).view(np.int64)
            np.minimum(pointers + advances, last_indices, out=next_pointers)

        sampled = paths[self.steps, np.arange(n_walks)[:, None]]
        keys = (flat_windows[sampled] * self.weights[..., None]).sum(axis=0)
        keys[1 + (sampled[1:] != sampled[:-1]).sum(axis=0) < self.min_symbols] = NO_KEY
        exact_keys = windows @ _random_odd_integers(np.random.default_rng(width), width)
        return np.vstack([keys.reshape(-1, len(starts)), exact_keys])


def indexed_windows(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and start of windows covering each sequence with >= 50% overlap."""
    n_strides = -(-2 * (lengths - width) // width)
    seq_indices, window_indices = arrays.enumerate_elements(n_strides + 1)
    return seq_indices, (lengths[seq_indices] - width) * window_indices // np.maximum(
        n_strides[seq_indices], 1
    )


def calibrate_hashes(
    length: int, n_edits: int, width: int, recall: float, seed: int
) -> HashFamily:
    """Build a hash family large enough to reach ``recall`` on copies with ``n_edits`` edits.

    The analytic bound on the embedding is far too loose for sizing an index, so the search is
    simulated: the `indexed_windows` of random sequences of ``length`` are matched against all
    windows of edited copies. Walks are added until the miss rate is low enough both for random
    edits and for edits clustered at the start, middle or end.
    """
    rng = np.random.default_rng([seed, length, n_edits])
    min_symbols = min(_SYMBOLS_PER_KEY, width - 1)
    families = [_random_hash_family(width, 0, min_symbols, rng)]
    if not n_edits:
        return families[0]
    originals = _random_odd_integers(rng, len(_EDIT_POSITIONS) * _N_TRIALS, length)
    edit_positions = [pos for pos in _EDIT_POSITIONS for _ in range(_N_TRIALS)]
    copies = np.stack(
        [
            _apply_random_edits(seq, n_edits, pos, rng)
            for seq, pos in zip(originals, edit_positions)
        ]
    )

    missed = np.arange(len(originals))
    while (
        np.bincount(missed // _N_TRIALS, minlength=1).max()
        > (1 - recall) * _N_TRIALS / _MARGIN
    ):
        if len(families) * _WALK_BATCH_SIZE > _MAX_WALKS:
            raise ValueError(
                f"{n_edits} edits in {length} words are too many for a recall of {recall}"
            )
        families.append(_random_hash_family(width, _WALK_BATCH_SIZE, min_symbols, rng))
        batches = np.array_split(missed, -(-len(missed) // _TRIAL_BATCH_SIZE))
        hits = [
            _has_key_collision(families[-1], originals[batch], copies[batch], width)
            for batch in batches
        ]
        missed = missed[~np.concatenate(hits)]
    *array_fields, _ = zip(*families)
    return HashFamily(
        *[np.concatenate(parts, axis=1) for parts in array_fields], min_symbols
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``pattern``."""
    distance, end = _find_best_end(pattern, text)
    _, length = _find_best_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance and the first end offset that achieves it.

    Uses the bit-vector algorithm of Myers (1999). ``vp``/``vn`` and ``hp``/``hn`` are the positive
    and negative vertical and horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _has_key_collision(
    family: HashFamily, originals: np.ndarray, copies: np.ndarray, width: int
) -> np.ndarray:
    """Return whether an indexed window of each original shares a key with a window of its copy."""
    length = originals.shape[1]
    index_keys = _keys_by_row(
        family, originals, indexed_windows(np.array([length]), width)[1]
    )
    query_keys = _keys_by_row(family, copies, np.arange(length - width + 2))
    return (
        (index_keys[..., None] == query_keys[:, :, None]).any(axis=3)
        & (index_keys != NO_KEY)
    ).any((0, 2))


def _keys_by_row(
    family: HashFamily, rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the keys of each row's windows, with shape (hash function, row, start)."""
    row_offsets = np.repeat(rows.shape[1] * np.arange(len(rows)), len(starts))
    keys = family.keys(
        rows.ravel(),
        row_offsets + np.tile(starts, len(rows)),
        row_offsets + rows.shape[1],
    )
    return keys.reshape(-1, len(rows), len(starts))


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


def _random_hash_family(
    width: int, n_walks: int, min_symbols: int, rng: np.random.Generator
) -> HashFamily:
    n_steps = _STEPS_PER_SYMBOL * width
    shape = (_SAMPLED_POSITIONS, n_walks, _SAMPLINGS_PER_WALK)
    # Sample from distinct strata of the walk so that a hash does not depend on one common word.
    # Skip some strata so that edits in a single stratum do not change every hash.
    strata = rng.random((_STRATA, *shape[1:])).argsort(axis=0)[:_SAMPLED_POSITIONS]
    steps = (n_steps * strata + rng.integers(n_steps, size=shape)) // _STRATA
    multipliers = _random_odd_integers(rng, n_steps, n_walks)
    return HashFamily(
        multipliers,
        np.sort(steps, axis=0),
        _random_odd_integers(rng, *shape),
        min_symbols,
    )


def _apply_random_edits(
    sequence: np.ndarray,
    n_edits: int,
    edit_position: float | None,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply random edits at one of `_EDIT_POSITIONS` and pad the result with random symbols."""
    edited = sequence.tolist()
    new_symbols = _random_odd_integers(rng, 2 * n_edits).tolist()
    for n_remaining, edit_type in zip(
        reversed(range(n_edits)), rng.integers(3, size=n_edits)
    ):
        if edit_position is None:
            index = int(rng.random() * len(edited))
        else:
            index = int(edit_position * (len(sequence) - n_edits)) + n_remaining
        edited[index : index + (edit_type != 0)] = (
            [] if edit_type == 1 else [new_symbols.pop()]
        )
    return np.array((edited + new_symbols)[: len(sequence) + n_edits], np.uint64)
