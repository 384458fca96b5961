"""Split a text column into dictionary-encoded words, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertrail.llm import arrays

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one per vocabulary entry) over the words of each text."""
        return arrays.sums(self.each(vocab_values), self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.codes
        ]

    def without_empty(self) -> "Words":
        """Return a copy with empty words removed."""
        is_nonempty = self.each(pc.not_equal(self.vocabulary, ""))
        n_dropped = np.searchsorted(np.flatnonzero(~is_nonempty), self.offsets)
        return Words(self.vocabulary, self.codes[is_nonempty], self.offsets - n_dropped)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching `WORD_PATTERN`. Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = arrays.lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    ).without_empty()


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words after lowercasing A-Z and replacing ASCII punctuation with spaces."""
    data, offsets = arrays.to_flat_bytes(texts)
    normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
    return split_words(arrays.from_flat_bytes(normalized, offsets, pa.string()))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds and return the flattened lines and each text's offsets into them."""
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), arrays.lengths_to_offsets(
        line_lists.value_lengths().to_numpy()
    )
