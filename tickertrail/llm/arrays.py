"""Vectorised helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_elements(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    return np.repeat(np.arange(len(lengths)), lengths), concat_ranges(
        np.zeros_like(lengths), lengths
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty. uint64 hashes wrap modulo 2**64."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(columns: dict) -> pa.StructArray:
    """Combine named columns into an Arrow struct array."""
    return pa.record_batch(columns).to_struct_array()


def to_flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def excerpts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract the given byte ranges of ``data`` as a binary array."""
    return from_flat_bytes(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths), pa.binary()
    )


def iter_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `SLICE_BYTES`, without splitting any text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        yield texts
        return
    boundaries = run_offsets(to_flat_bytes(texts)[1][:-1] // SLICE_BYTES)
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        yield texts[start:end]
