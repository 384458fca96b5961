"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of ``min_bytes`` bytes. Text is partitioned so that equal windows are
always compared:

1. A window's anchor is its minimizer: the minimum hash over its fixed-length substrings. Equal
   windows have equal anchors, so a window with a unique anchor cannot repeat and is filtered out.
2. The remaining windows are merged into contiguous pieces of text and shuffled by ``home``, the
   partition key derived from their anchor.
3. Each shard builds a suffix array of its pieces. Suffixes that share a full window are adjacent
   in it, and all except those from the earliest document are marked as duplicates.
4. A skewed ``home`` key is salted across several shards. Windows left unmarked in those shards (at
   most one document's copies per shard) go through a second pass with the full window as the
   anchor. This separates a common passage from the high-cardinality text around it.
5. The few windows that are still unresolved are compared individually with an aggregation.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from tickertrail.llm import arrays, frames
from tickertrail.llm.census import FingerprintStats, map_with_census
from tickertrail.llm.frames import ROW_KEY
from tickertrail.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize, release_materialized

MIN_BYTES = 50
_PIECES = "doc_id BIGINT, text_key BIGINT, start BIGINT, text BINARY, home BIGINT"
# Duplicate spans have null text. Rows with text are runs of unresolved windows from a salted key.
_OUTCOMES = "doc_id BIGINT, text_key BIGINT, start BIGINT, end BIGINT, text BINARY"
_CUT = "removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"
# Number of windows hashed at a time, chosen so that the working set fits in the CPU cache.
_ANCHOR_BLOCK = 1 << 15


class ShardingConfig(NamedTuple):
    """Size limits, in bytes, that bound per-task memory. They do not affect the result."""

    # Long documents are split into overlapping segments of this size.
    segment: int = 256 << 10
    # Size of the document range that maps to one ``home`` partition key.
    home: int = 2 << 10
    # A ``home`` key is salted when its pieces exceed this size.
    group: int = 256 << 10
    # Groups are batched until they fill a suffix array of this size.
    shard: int = 2 << 20
    # Minimum size counted for each piece, which also bounds the number of rows in a group.
    piece: int = 512


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, located by byte offset within a batch."""

    start: np.ndarray
    n_windows: np.ndarray
    segment: np.ndarray
    anchor: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Adds ``n_bytes``,
    ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept_bytes``. ``text`` is replaced
    by the remaining text, with U+FFFD where a span boundary splits a character.

    Null text is treated as empty. Nothing is removed from texts shorter than a window, from rows
    with a null id, or for repeats within the same id. Long texts are split across tasks. Existing
    columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    grouped_spans = _find_repeated_spans(docs, min_bytes, sharding).groupBy(*ROW_KEY)
    doc_spans_df = grouped_spans.agg(collect_list(array("start", "end")).alias("spans"))

    text_bytes = frames.sanitized_text("row.text").cast("binary")
    remove_spans_udf = arrow_udf(_remove_spans, _CUT).asNondeterministic()
    df = frames.join_findings(docs, doc_spans_df).withColumn("whole", text_bytes)
    df = df.withColumn(
        "cut", remove_spans_udf(when(col("spans").isNotNull(), col("whole")), "spans")
    )
    kept_bytes = coalesce("cut.kept_bytes", "whole")
    return frames.unpack_rows(
        df,
        text=make_valid_utf8(kept_bytes.cast("string")),
        n_bytes=octet_length("whole").cast("bigint"),
        removed_spans=col("cut.removed_spans"),
        kept_bytes=kept_bytes,
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping spans that cover each document's duplicate windows."""
    unresolved_df = _split_into_segments(docs, window, sharding.segment)
    span_dfs = []
    short_anchor = 1 << max(0, (2 * window // 3).bit_length() - 1)
    for anchor in (short_anchor, window):
        results_df = _run_sharded_pass(unresolved_df, window, anchor, sharding)
        span_dfs.append(results_df.filter(col("text").isNull()).drop("text"))
        unresolved_df = results_df.filter(col("text").isNotNull()).drop("end")
        if unresolved_df.isEmpty():
            break
    else:
        span_dfs.append(_resolve_runs(unresolved_df, window))
    return reduce(DataFrame.unionByName, span_dfs)


def _run_sharded_pass(
    texts: DataFrame, window: int, anchor: int, sharding: ShardingConfig
) -> DataFrame:
    """Run one pass with ``anchor``-byte anchors and return duplicate spans and unresolved runs."""
    pieces_df = materialize(
        map_with_census(
            texts,
            partial(
                _anchors_and_locations,
                window=window,
                anchor=anchor,
                home_bytes=sharding.home,
            ),
            partial(_find_candidate_pieces, window=window, anchor=anchor),
            _PIECES,
        )
    )
    piece_size = greatest(octet_length("text"), lit(sharding.piece))
    n_parts = ceil(F.sum(piece_size) / sharding.group).alias("n_parts")
    skewed_keys_df = pieces_df.groupBy("home").agg(n_parts).filter(col("n_parts") > 1)
    salted_df = salted_join(
        pieces_df, skewed_keys_df, ["home"], ["doc_id", "start"], "left"
    ).select(
        *ROW_KEY,
        "start",
        "text",
        col("n_parts").isNotNull().alias("is_split"),
        xxhash64("home", pmod(xxhash64("doc_id", "start"), "n_parts")).alias("group"),
    )
    find_repeats = partial(
        _find_repeats_in_shards, window=window, shard_bytes=sharding.shard
    )
    results_df = materialize(
        frames.map_groups(salted_df, "group", find_repeats, _OUTCOMES)
    )
    release_materialized(pieces_df)
    return results_df


def _split_into_segments(docs: DataFrame, window: int, size: int) -> DataFrame:
    """Split texts into byte segments that overlap so that each window is in exactly one."""
    texts_df = frames.DistinctRows(docs).texts.withColumn(
        "text", col("text").cast("binary")
    )
    last_start = greatest(octet_length("text") - window, lit(0))
    starts_df = texts_df.withColumn(
        "start", explode(sequence(lit(0), last_start, lit(size)))
    )
    return starts_df.withColumn(
        "text", substring("text", col("start") + 1, size + window - 1)
    )


def _resolve_runs(runs_df: DataFrame, window: int) -> DataFrame:
    """Return the spans of windows in ``runs_df`` that also occur in an earlier document's run."""
    shifts = explode(sequence(lit(0), octet_length("text") - window))
    windows_df = runs_df.withColumn("shift", shifts).select(
        *ROW_KEY,
        (col("start") + col("shift")).alias("start"),
        substring("text", col("shift") + 1, window).alias("window"),
    )
    id_range_df = windows_df.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_windows_df = id_range_df.filter(col("first_id") < col("last_id")).drop(
        "last_id"
    )
    duplicates_df = salted_join(
        windows_df, shared_windows_df, ["window"], ["doc_id"]
    ).filter("doc_id > first_id")
    return duplicates_df.select(*ROW_KEY, "start", (col("start") + window).alias("end"))


def _window_anchors(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``, building hashes and minima by doubling."""
    span = min(1 << (anchor.bit_length() - 1), 8)
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
        np.uint64
    )
    while span < anchor:
        step = min(span, anchor - span)
        left = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (left ^ left >> np.uint64(29)) + hashes[step:]
        span = span + step
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    while span < window:
        step = min(span - anchor + 1, window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> _AnchorRuns:
    """Find the anchor runs in all segments, excluding windows that cross a segment boundary."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(data) - window + 1, _ANCHOR_BLOCK):
        block = _window_anchors(
            data[block_start : block_start + _ANCHOR_BLOCK + window - 1], window, anchor
        )
        is_run_start = np.append(True, block[1:] != block[:-1])
        segment_starts = offsets[
            slice(*np.searchsorted(offsets, [block_start, block_start + len(block)]))
        ]
        is_run_start[segment_starts - block_start] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + block_start)
        anchors.append(block[run_starts])
    start = np.concatenate(starts)
    segment = arrays.offsets_to_parent_indices(np.searchsorted(start, offsets))
    end = np.minimum(np.append(start, len(data))[1:], offsets[segment + 1] - window + 1)
    runs = _AnchorRuns(
        start, end - start, segment, arrays.splitmix64(np.concatenate(anchors))
    )
    return _AnchorRuns(*[column[end > start] for column in runs])


def _anchors_and_locations(lot: pa.Table, window: int, anchor: int, home_bytes: int):
    data, offsets = arrays.to_flat_bytes(lot["text"])
    runs = _find_anchor_runs(data, offsets, window, anchor)
    base_location = arrays.lengths_to_offsets(np.diff(offsets) // home_bytes + 1)[
        runs.segment
    ]
    return (
        runs.anchor,
        base_location + (runs.start - offsets[runs.segment]) // home_bytes,
    )


def _find_candidate_pieces(
    lot: pa.Table, census: FingerprintStats, window: int, anchor: int
) -> pa.Table:
    """Merge consecutive windows with recurring anchors and the same ``home`` key into pieces."""
    data, offsets = arrays.to_flat_bytes(lot["text"])
    runs = _find_anchor_runs(data, offsets, window, anchor)
    candidates, _, home_keys = census.recurring(runs.anchor)
    piece_offsets = arrays.run_offsets(
        candidates - np.arange(len(candidates)), runs.segment[candidates], home_keys
    )
    first_runs = candidates[piece_offsets[:-1]]
    start = runs.start[first_runs]
    segment = runs.segment[first_runs]
    lengths = arrays.sums(runs.n_windows[candidates], piece_offsets) + window - 1
    return pa.table(
        {
            **{name: lot[name].take(segment) for name in ROW_KEY},
            "start": lot["start"].to_numpy()[segment] + start - offsets[segment],
            "text": arrays.excerpts(data, start, lengths),
            "home": home_keys[piece_offsets[:-1]],
        }
    )


def _find_repeats_in_shards(groups: Iterator[pa.Table], window: int, shard_bytes: int):
    shard, size = [], 0
    for group in groups:
        shard.append(group)
        size += group["text"].nbytes
        if size >= shard_bytes:
            yield from _find_repeats_in_shard(
                pa.concat_tables(shard).combine_chunks(), window
            )
            shard, size = [], 0
    if shard:
        yield from _find_repeats_in_shard(
            pa.concat_tables(shard).combine_chunks(), window
        )


def _find_repeats_in_shard(pieces: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans and unresolved runs of one shard.

    Identical pieces are added to the suffix array once, under their smallest document id.
    """
    _, ranks = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)
    ranks = ranks.astype(np.int32)
    encoded = pieces["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = arrays.to_flat_bytes(encoded.dictionary)
    min_piece_ranks = np.full(len(offsets) - 1, len(ranks), np.int32)
    np.minimum.at(min_piece_ranks, codes, ranks)
    min_window_ranks = _min_rank_per_window(data, offsets, min_piece_ranks, window)

    n_windows = np.diff(offsets)[codes] - window + 1
    positions = arrays.concat_ranges(offsets[codes], n_windows)
    piece_ids = np.repeat(np.arange(len(codes), dtype=np.int32), n_windows)
    is_repeat = min_window_ranks[positions] < ranks[piece_ids]
    run_bounds = arrays.run_offsets(piece_ids, is_repeat)
    piece = piece_ids[run_bounds[:-1]]
    position = positions[run_bounds[:-1]]
    is_repeat = is_repeat[run_bounds[:-1]]
    start = pieces["start"].to_numpy()[piece] + position - offsets[codes[piece]]
    length = np.diff(run_bounds) + window - 1

    def build_batch(mask: np.ndarray, text: pa.Array) -> pa.RecordBatch:
        keys = {name: pieces[name].to_numpy()[piece[mask]] for name in ROW_KEY}
        spans = {"start": start[mask], "end": (start + length)[mask]}
        return pa.record_batch({**keys, **spans, "text": text})

    is_unresolved = ~is_repeat & pieces["is_split"].to_numpy()[piece]
    yield build_batch(is_repeat, pa.nulls(is_repeat.sum(), pa.binary()))
    yield build_batch(
        is_unresolved,
        arrays.excerpts(data, position[is_unresolved], length[is_unresolved]),
    )


def _min_rank_per_window(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, window: int
):
    """Return, per position, the minimum rank of the pieces containing the window starting there."""
    position_ranks = np.repeat(ranks, np.diff(offsets))
    position_ranks[offsets[1:, None] - np.arange(1, window)] = np.iinfo(
        position_ranks.dtype
    ).max
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < window)[suffix_array]
    )
    min_ranks = np.empty_like(position_ranks)
    group_sizes = np.diff(group_starts, append=len(suffix_array))
    min_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(position_ranks[suffix_array], group_starts), group_sizes
    )
    return min_ranks


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's merged spans and remaining bytes. Texts without spans arrive as null."""
    bounds = spans.flatten().flatten().to_numpy().reshape(-1, 2)
    # Offset the texts as if concatenated with one-byte gaps, so all spans merge in a single pass.
    text_offsets = arrays.lengths_to_offsets(
        [len(text or b"") + 1 for text in texts.to_pylist()]
    )
    shift = np.repeat(text_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts = np.sort(bounds[:, 0] + shift)
    ends = np.sort(bounds[:, 1] + shift)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    span_offsets = np.searchsorted(starts[is_boundary[:-1]], text_offsets)
    shift = text_offsets[arrays.offsets_to_parent_indices(span_offsets)]
    starts = starts[is_boundary[:-1]] - shift
    ends = ends[is_boundary[1:]] - shift

    kept_bytes = []
    for text, first, last in zip(texts.to_pylist(), span_offsets, span_offsets[1:]):
        gaps = zip([0, *ends[first:last]], [*starts[first:last], None])
        kept_bytes.append(text and b"".join(text[start:end] for start, end in gaps))
    merged_spans = arrays.to_list_array(
        span_offsets, arrays.to_struct_array({"start": starts, "end": ends})
    )
    return arrays.to_struct_array(
        {"removed_spans": merged_spans, "kept_bytes": pa.array(kept_bytes, pa.binary())}
    )
