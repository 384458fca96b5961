"""Hash windows of benchmark items and corpus texts so near duplicates share a key (see `cgk`).

Each item is split into parts of at most `LONGEST_PART` words. In any match, at least one part has
no more than its proportional share of the edits. Each part is indexed by overlapping windows that
cover all of it, so edits that change one window leave others intact. Parts of similar length are
grouped into a class and share hash functions.

Embedding every window of a corpus would be slow, so texts go through a q-gram count filter first.
One edit changes at most ``q`` of a part's word q-grams, so a match retains a known minimum number
of them. Only spans with that many of a class's q-grams close together are embedded for that class.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertrail.llm import arrays, cgk
from tickertrail.llm.sieve import passes
from tickertrail.llm.words import Words, split_normalized_words

LONGEST_PART = 64
# The minimum part length of each class, followed by the exclusive upper bound of the last class.
_CLASS_BORDERS = (1, 2, 3, 4, 5, 7, 10, 15, 20, 30, 45, LONGEST_PART + 1)
# Windows span half a part, or at least this many words if the part is long enough. Shorter windows
# cause chance collisions.
_SHORT_WINDOW = 8
_LONGEST_GRAM = 3
_WINDOWS_AT_ONCE = 512
# Matches one character of a script written without spaces. The explicit code points are marks
# shared by Hiragana and Katakana.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}\p{Javanese}\p{Balinese}]"
)


class MatchConfig(NamedTuple):
    """Edit distance threshold and recall settings for fuzzy matching."""

    # Maximum word insertions, deletions and substitutions, as a percentage of the item's length.
    max_edit_percent: int = 20
    # Target recall for matches at the maximum edit distance. Exact matches are always found.
    target_recall: float = 0.99
    seed: int = 0
    # Size limit of the broadcast filter, for any benchmark. Lowering it increases run time but
    # does not affect recall.
    sieve_bytes: int = 64 << 20

    def max_edits(self, n_words):
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return n_words * self.max_edit_percent // 100


class PartClass:
    """Search parameters and hash functions for parts whose length is in ``lengths``.

    ``reach`` is the number of context words needed on each side of a window to cover the item.
    """

    def __init__(self, lengths: range, reach: int, config: MatchConfig):
        self.lengths, self.reach = lengths, reach
        sizes = np.array(lengths)
        edits = config.max_edits(sizes)
        min_shared_ngrams = {
            q: int((sizes - q + 1 - q * edits).min())
            for q in range(1, _LONGEST_GRAM + 1)
        }
        self.gram = max(q for q, n_shared in min_shared_ngrams.items() if n_shared > 0)
        self._n_kept_grams = min_shared_ngrams[self.gram]
        self._longest_copy = int((sizes + edits).max())

        self.width = min(
            int((sizes - edits).min()), max(_SHORT_WINDOW, lengths.start // 2)
        )
        worst_case_size = int(sizes[np.argmax(edits / sizes)])
        self._hashes = cgk.calibrate_hashes(
            worst_case_size,
            config.max_edits(worst_case_size),
            self.width,
            config.target_recall,
            config.seed,
        )

    def own_grams(self, ngrams: np.ndarray) -> np.ndarray:
        """Salt n-gram hashes so the filter can distinguish this class's n-grams from others."""
        return arrays.splitmix64(ngrams + np.uint64(self.lengths.start))

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of keys and their window starts, truncating windows at ``ends``."""
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            keys = self._hashes.keys(words, starts[batch], ends[batch]).T
            yield keys[keys != cgk.NO_KEY], starts[batch].repeat(
                (keys != cgk.NO_KEY).sum(axis=1)
            )

    def suspect_windows(self, hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return candidate window starts around n-gram ``hits`` dense enough to be a match."""
        last_hits = hits[self._n_kept_grams - 1 :]
        first_hits = hits[: len(last_hits)]
        is_dense = last_hits + self.gram - first_hits <= self._longest_copy
        first_hits = first_hits[is_dense]
        last_hits = last_hits[is_dense]
        text_idx = offsets.searchsorted(first_hits, side="right") - 1
        within_text = last_hits + self.gram <= offsets[text_idx + 1]
        starts = np.maximum(first_hits + self.gram - self.width, offsets[text_idx])
        starts, ends, _ = _merge_overlapping_ranges(
            starts[within_text], last_hits[within_text] + 1
        )
        return arrays.concat_ranges(starts, ends - starts)


def build_part_classes(
    item_lengths: Iterable[int], config: MatchConfig
) -> list[PartClass]:
    """Build the part classes needed for items of the given lengths.

    Of the lengths above `LONGEST_PART`, only the maximum needs to be passed.
    """
    max_length_by_class = {}
    for n_words in sorted(item_lengths):
        part_lengths = (
            [n_words]
            if n_words <= LONGEST_PART
            else range(LONGEST_PART // 2, LONGEST_PART + 1)
        )
        max_length_by_class |= dict.fromkeys(
            np.searchsorted(_CLASS_BORDERS, part_lengths, side="right"), n_words
        )
    reach = {
        idx: n_words + position_tolerance(config.max_edits(n_words))
        for idx, n_words in max_length_by_class.items()
    }
    return [
        PartClass(range(*_CLASS_BORDERS[idx - 1 : idx + 1]), reach[idx], config)
        for idx in reach
    ]


def position_tolerance(max_edits):
    """Return how far a match may be from the position implied by a window hash collision."""
    return 2 * max_edits + LONGEST_PART // 4


def symbols(texts: pa.Array, by_character: bool) -> Words:
    """Tokenize texts into lowercase words without punctuation.

    If ``by_character`` is set, each `_UNSPACED` character becomes its own token.
    """
    if by_character:
        texts = pc.replace_substring_regex(
            texts, _UNSPACED + r"|[^\pL\pM\pN\x00-\x7F]", r" \0 "
        )
    words = split_normalized_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    return words._replace(vocabulary=normalized).without_empty()


def item_words(items: pa.Array) -> pa.StructArray:
    """Tokenize each item into ``words`` (binary-encoded hashes) and a ``by_character`` flag.

    An item is tokenized by character if most of its characters are `_UNSPACED`, or if some are and
    it would otherwise have too few words.
    """
    word_tokens = symbols(items, by_character=False)
    char_tokens = symbols(items, by_character=True)
    n_unspaced = word_tokens.totals(
        pc.count_substring_regex(word_tokens.vocabulary, _UNSPACED)
    )
    n_chars = word_tokens.totals(pc.utf8_length(word_tokens.vocabulary))
    by_character = n_unspaced > np.where(
        word_tokens.counts() < _SHORT_WINDOW, 0, n_chars // 2
    )
    encodings = [
        _to_binary_array(words.hashes(), words.offsets)
        for words in (char_tokens, word_tokens)
    ]
    words = pc.if_else(by_character, *encodings)
    return arrays.to_struct_array({"by_character": by_character, "words": words})


def decode_word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary ``words`` column into a flat array of hashes and per-row offsets."""
    data, offsets = arrays.to_flat_bytes(words)
    return data.copy().view(np.uint64), offsets // 8


def build_index_entries(
    items: pa.RecordBatch, classes: list[PartClass]
) -> Iterator[pa.RecordBatch]:
    """Yield (``key``, ``item``, ``start``) index entries for each item's windows and n-grams.

    N-gram entries are marked with a ``start`` of -1.
    """
    words, offsets = decode_word_hashes(items["words"])
    item_ids = items["item"].to_numpy()
    sizes = np.diff(offsets)
    n_parts = -(-sizes // LONGEST_PART)
    item_idx, part_idx = arrays.enumerate_elements(n_parts)
    part_starts, part_ends = (
        offsets[item_idx]
        + sizes[item_idx] * np.stack([part_idx, part_idx + 1]) // n_parts[item_idx]
    )

    def to_entry_batch(keys: np.ndarray, row_idx: np.ndarray, start) -> pa.RecordBatch:
        columns = [
            keys.view(np.int64),
            item_ids[row_idx],
            np.broadcast_to(start, len(keys)).copy(),
        ]
        return pa.record_batch(columns, ["key", "item", "start"])

    for part_class in classes:
        in_class = np.isin(part_ends - part_starts, part_class.lengths)
        class_item_idx, starts, ends = (
            item_idx[in_class],
            part_starts[in_class],
            part_ends[in_class],
        )
        part_idx, ngram_idx = arrays.enumerate_elements(
            ends - starts - part_class.gram + 1
        )
        ngrams = _hash_ngrams(words, part_class.gram)[starts[part_idx] + ngram_idx]
        yield from (
            to_entry_batch(keys, class_item_idx[part_idx], -1)
            for keys in (ngrams, part_class.own_grams(ngrams))
        )

        part_idx, window_starts = cgk.indexed_windows(ends - starts, part_class.width)
        for batch in part_class.keys(
            words, starts[part_idx] + window_starts, ends[part_idx]
        ):
            keys, positions, key_item_idx = _drop_adjacent_duplicates(*batch, offsets)
            yield to_entry_batch(keys, key_item_idx, positions - offsets[key_item_idx])


def find_candidate_excerpts(
    texts: pa.Array,
    by_character: bool,
    classes: list[PartClass],
    key_filter: np.ndarray,
) -> pa.ListArray:
    """Return the excerpts of each text that contain window keys passing ``key_filter``.

    The filter is built from the keys of `build_index_entries`. Each excerpt has its ``start`` in
    the text, its ``words``, and ``probes``: each passing ``key`` and its position (``at``) in the
    excerpt. An excerpt is wide enough to contain any item that one of its keys could match.
    """
    tokens = symbols(texts, by_character)
    words, offsets = tokens.hashes(), tokens.offsets
    probe_batches = [
        np.zeros((3, 0), np.int64),
        *_iter_probes(words, offsets, classes, key_filter),
    ]
    keys, positions, reach = np.concatenate(probe_batches, axis=1)

    text_idx = offsets.searchsorted(positions, side="right") - 1
    starts = np.maximum(positions - reach, offsets[text_idx])
    ends = np.minimum(positions + reach, offsets[text_idx + 1])
    order = np.lexsort((keys, positions, starts))
    starts, ends, probe_offsets = _merge_overlapping_ranges(starts[order], ends[order])
    text_idx = text_idx[order[probe_offsets[:-1]]]
    probes = {
        "key": keys[order],
        "at": positions[order] - np.repeat(starts, np.diff(probe_offsets)),
    }
    sizes = ends - starts
    excerpt_offsets = text_idx.searchsorted(np.arange(len(offsets)))
    excerpts = {
        "start": starts - offsets[text_idx],
        "words": _to_binary_array(
            words[arrays.concat_ranges(starts, sizes)], arrays.lengths_to_offsets(sizes)
        ),
        "probes": arrays.to_list_array(probe_offsets, arrays.to_struct_array(probes)),
    }
    return arrays.to_list_array(excerpt_offsets, arrays.to_struct_array(excerpts))


def _iter_probes(
    words: np.ndarray,
    offsets: np.ndarray,
    classes: list[PartClass],
    key_filter: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield (3, n) arrays of keys that pass the filter, their window starts and class reach."""
    for size in {part_class.gram for part_class in classes}:
        ngrams = _hash_ngrams(words, size)
        ngram_hits = passes(key_filter, ngrams)
        for part_class in (
            part_class for part_class in classes if part_class.gram == size
        ):
            class_hits = ngram_hits[
                passes(key_filter, part_class.own_grams(ngrams[ngram_hits]))
            ]
            starts = part_class.suspect_windows(class_hits, offsets)
            ends = offsets[offsets.searchsorted(starts, side="right")]
            for keys, positions in part_class.keys(words, starts, ends):
                key_hits = passes(key_filter, keys)
                keys, positions, _ = _drop_adjacent_duplicates(
                    keys[key_hits], positions[key_hits], offsets
                )
                yield np.stack(
                    [
                        keys.view(np.int64),
                        positions,
                        np.full(len(keys), part_class.reach),
                    ]
                )


def _drop_adjacent_duplicates(
    keys: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Deduplicate keys across nearby windows of a text; return keys, positions and text indices."""
    text_idx = offsets.searchsorted(positions, side="right") - 1
    bucket_starts = positions - (positions - offsets[text_idx]) % _SHORT_WINDOW
    _, unique_idx = np.unique(
        keys + arrays.splitmix64(bucket_starts), return_index=True
    )
    return [values[unique_idx] for values in (keys, positions, text_idx)]


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words."""
    ngrams = words
    for shift in range(1, size):
        ngrams = ngrams[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[shift:]
    return ngrams


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping ranges, which must be sorted by ``starts``.

    Return the merged starts and ends, and the offsets that group the inputs by merged range.
    """
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return starts[boundaries[:-1]], max_ends[boundaries[1:] - 1], boundaries


def _to_binary_array(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.from_flat_bytes(words, words.itemsize * offsets, pa.binary())
