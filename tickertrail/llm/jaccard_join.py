"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so documents are first partitioned into blocks. Two similar sets
must share one of their rarest shingles (prefix filter). Each document is assigned to the block of
every shingle in its prefix, so it shares a block with every document it could match. A document
with too many unique shingles is assigned to no block. A pair only needs to be found in the block of
its rarest common shingle, so a document's overlap there is bounded by the number of its shingles
from that one onward, stored as ``room`` (positional filter).

Within each cell of a block, the count vectors are indexed in a `CountTree` that each document
queries. Shingles are shuffled, as 64-bit hashes, only to verify the candidate pairs that pass this
bound. A block too large for one task is split into tiles, and a cell is then a tile or a pair of
tiles. A first pass over small tiles cheaply connects large groups of duplicates. The remaining
pairs are compared in a grid of large tiles, which form the top level of the tree: tiles are packed
in order of set size, and a document is sent only to tiles whose bounding box allows a match.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tickertrail.llm import arrays, frames
from tickertrail.llm.census import FingerprintStats, map_with_census
from tickertrail.llm.count_tree import (
    CountTree,
    count_vector,
    meets_jaccard_threshold,
    decode_count_vector,
)
from tickertrail.llm.frames import ROW_KEY
from tickertrail.llm.words import split_words
from tickertrail.operators.components import connected_components
from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize, release_materialized

_SETS = """
    doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, point BINARY, shared BINARY,
    blocks ARRAY<STRUCT<block: BIGINT, searches: BOOLEAN, room: BIGINT>>
"""
_TILE_BYTES = 16 << 20


class SimilarityConfig(NamedTuple):
    """Shingle size and Jaccard threshold. The last three fields only affect performance."""

    shingle_words: int = 5
    percent: int = 75
    # Number of dimensions in a count vector.
    n_groups: int = 256
    # Documents per tile of a large block; fewer if the documents are very long.
    tile_rows: int = 128
    # Documents per tile of a grid, where tiles are compared pairwise.
    grid_rows: int = 8_192


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component of near duplicates.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased; a shorter text is a single shingle. Null or blank texts have no shingles and match
    nothing. Texts are never truncated. Rows with the same id share a component, rows with a null id
    are dropped, other columns are ignored, and empty input gives empty output.

    Pairs that are already connected are not compared, so the cost of a large group of duplicates
    is linear in its size rather than quadratic. Duplicate rows are compared only once.
    """
    distinct_rows = frames.DistinctRows(docs)
    shingle_sets = _build_shingle_sets(distinct_rows.texts, similarity)
    sizes = distinct_rows.for_every_row(shingle_sets.select(*ROW_KEY, "n_shingles"))
    labelled = sizes.join(_component_labels(shingle_sets, similarity), "doc_id", "left")
    component_id = coalesce("label", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return, unchanged, the rows of ``docs`` whose id is null or the minimum in its component."""
    shingle_sets = _build_shingle_sets(frames.DistinctRows(docs).texts, similarity)
    labels = _component_labels(shingle_sets, similarity)
    duplicate_ids = materialize(
        labels.filter(col("label") != col("doc_id")).select("doc_id")
    )
    release_materialized(shingle_sets)
    packed_rows = frames.pack_rows(docs, col("doc_id"))
    return frames.unpack_rows(
        packed_rows.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each document's representative.

    Each distinct text is represented by its minimum id. The first DataFrame has ``left_id``,
    ``right_id``, ``n_common`` and ``jaccard`` for each similar pair of representatives. The second
    maps each ``doc_id`` to its ``representative_id``. Inputs are handled as in
    `near_duplicate_components`, which is much cheaper when duplicate groups are large.
    """
    texts = frames.select_texts_with_id(docs)
    digests = materialize(texts.select(*ROW_KEY, sha2("text", 256).alias("digest")))
    first_per_digest = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id"),
        min_by("text_key", "doc_id").alias("text_key"),
    )
    membership = salted_join(
        digests, first_per_digest.drop("text_key"), ["digest"], ["doc_id"]
    )
    representative_keys = first_per_digest.select(
        col("representative_id").alias("doc_id"), "text_key"
    )

    representatives = frames.DistinctRows(
        texts.join(representative_keys, ROW_KEY, "left_semi")
    )
    shingle_sets = _build_shingle_sets(representatives.texts, similarity)
    members = _assign_blocks(shingle_sets, similarity).withColumn("grid", col("block"))
    pairs = frames.map_groups(
        _prefilter_candidates(
            _grid_cells(members, similarity), shingle_sets, similarity
        ),
        "cell",
        partial(_iter_similar_pairs, similarity=similarity),
        "left_id BIGINT, right_id BIGINT, n_common BIGINT, jaccard DOUBLE",
    )
    return pairs.distinct(), membership.select("doc_id", "representative_id")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, recurring shingles, their count vector, and its blocks."""

    def compute_fingerprints(lot: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = _hash_shingles(lot["text"], similarity.shingle_words)
        return shingles, arrays.offsets_to_parent_indices(offsets)

    compute_features = partial(_compute_set_features, similarity=similarity)
    return materialize(
        map_with_census(texts, compute_fingerprints, compute_features, _SETS)
    )


def _assign_blocks(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and block, with the block's tile count.

    Blocks with no pairs to compare are dropped.
    """
    members = shingle_sets.select(
        *ROW_KEY,
        "n_shingles",
        inline("blocks"),
        lit(True).alias("indexed"),
        col("doc_id").alias("label"),
    )
    block_stats = members.groupBy("block").agg(
        ceil(F.sum(_tile_weight(similarity.tile_rows)) / _TILE_BYTES).alias("n_tiles"),
        ((F.count("*") > 1) & bool_or("searches")).alias("has_pairs"),
    )
    return salted_join(
        members,
        block_stats.filter("has_pairs").drop("has_pairs"),
        ["block"],
        ["doc_id"],
    )


def _component_labels(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``label`` (its component's minimum id) for documents with a match."""

    def find_edges(cells: DataFrame) -> DataFrame:
        iter_edges = partial(_iter_spanning_edges, similarity=similarity)
        candidates = _prefilter_candidates(cells, shingle_sets, similarity)
        return materialize(
            frames.map_groups(
                candidates, "cell", iter_edges, "doc_id BIGINT, label BIGINT"
            )
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, "doc_id", "label").toDF("doc_id", "label")

    members = materialize(_assign_blocks(shingle_sets, similarity))
    labels = label_components(find_edges(_build_tile_cells(members)))
    large_block_members = members.filter(col("n_tiles") > 1)
    if not large_block_members.isEmpty():
        unresolved = materialize(_build_unresolved_grids(large_block_members, labels))
        if not unresolved.isEmpty():
            new_edges = find_edges(_grid_cells(unresolved, similarity))
            labels = (
                labels
                if new_edges.isEmpty()
                else label_components(labels.unionByName(new_edges))
            )
        release_materialized(unresolved)
    release_materialized(members)
    return labels


def _build_tile_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per tile, tiling large blocks twice so components connect across tiles."""
    tilings = explode(sequence(lit(1), least("n_tiles", lit(2))))
    tile = pmod(xxhash64("doc_id", "tiling"), col("n_tiles"))
    tiled = members.withColumn("tiling", tilings)
    return tiled.withColumn("cell", xxhash64("block", "tiling", tile))


def _build_unresolved_grids(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build two grids per block, covering all pairs except those within its largest component.

    Exact duplicates within a component have the same matches, so only one of them is kept.
    """
    label = coalesce("label", "doc_id").alias("label")
    labelled = materialize(
        members.drop("label")
        .join(labels, "doc_id", "left")
        .groupBy("block", label, "text_key", "searches", "n_shingles", "room")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    component_sizes = labelled.groupBy("block", "label").count()
    block_stats = component_sizes.groupBy("block").agg(
        max_by("label", struct("count", "label")).alias("largest"),
        F.count("*").alias("n_labels"),
    )
    unresolved = salted_join(
        labelled, block_stats.filter(col("n_labels") > 1), ["block"], ["doc_id"]
    )
    is_outside_largest = col("label") != col("largest")
    outsiders_search = col("outsiders_search")
    return unresolved.withColumn(
        "outsiders_search", explode(lit([True, False]))
    ).select(
        *ROW_KEY,
        "label",
        "n_shingles",
        "room",
        xxhash64("block", outsiders_search).alias("grid"),
        (col("searches") & (is_outside_largest == outsiders_search)).alias("searches"),
        (outsiders_search | is_outside_largest).alias("indexed"),
    )


def _grid_cells(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign one cell per pair of a query tile and an indexed tile within each ``grid``.

    A row is pruned from a cell if the other tile's bounding box rules out any match.
    """
    is_query = col("searches")
    max_overlap = col("room")
    tiled = materialize(_assign_tiles(members, similarity.grid_rows))
    tile_bounds = tiled.groupBy(
        "grid", (~is_query).alias("searches"), col("tile").alias("other")
    ).agg(
        F.min("n_shingles").alias("least_size"), F.max(max_overlap).alias("most_room")
    )
    overlap_bound = least(max_overlap, "most_room")
    other_size = greatest("least_size", overlap_bound)
    candidates = salted_join(
        tiled, tile_bounds, ["grid", "searches"], ["doc_id"]
    ).filter(
        meets_jaccard_threshold(
            overlap_bound, col("n_shingles"), other_size, similarity.percent
        )
    )
    cell = when(is_query, xxhash64("grid", "tile", "other"))
    return candidates.withColumns(
        {
            "indexed": ~is_query,
            "cell": cell.otherwise(xxhash64("grid", "other", "tile")),
        }
    )


def _assign_tiles(members: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per member and role (query or indexed), with a ``tile`` ordered by set size.

    Only a histogram of the sizes is sorted. Rows of equal size are distributed by hash across that
    size's offset range.
    """
    roles = array(when(col("searches"), True), when(col("indexed"), False))
    rows = members.withColumn("searches", explode(array_compact(roles)))
    group_cols = ["grid", "searches", "n_shingles"]
    total = col("total")
    size_window = Window.partitionBy("grid", "searches").orderBy("n_shingles")
    histogram = rows.groupBy(*group_cols).agg(
        F.sum(_tile_weight(max_rows)).alias("total")
    )
    offset_ranges = histogram.withColumn(
        "before", F.sum(total).over(size_window) - total
    )
    offset = col("before") + pmod(xxhash64("doc_id"), total)
    rows_with_ranges = salted_join(rows, offset_ranges, group_cols, ["doc_id"])
    tile = floor(offset / _TILE_BYTES).alias("tile")
    return rows_with_ranges.select(*ROW_KEY, *group_cols, "label", "room", tile)


def _tile_weight(max_rows: int) -> Column:
    """Return a row's shingle bytes, clamped between ``1 / max_rows`` of a tile and a full tile."""
    row_weight = greatest(8 * col("n_shingles"), lit(_TILE_BYTES // max_rows))
    return least(row_weight, lit(_TILE_BYTES))


def _prefilter_candidates(
    cells: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the rows of ``cells`` with a candidate match by count vector and join their shingles."""
    sets_with_blocks = shingle_sets.filter(F.size("blocks") > 0)
    cell_rows = cells.select(
        *ROW_KEY, "cell", "label", "searches", "indexed", "n_shingles", "room"
    )
    with_vectors = cell_rows.join(sets_with_blocks.select(*ROW_KEY, "point"), ROW_KEY)
    find_candidates = partial(_rows_with_candidates, similarity=similarity)
    candidates = frames.map_groups(
        with_vectors, "cell", find_candidates, with_vectors.schema.simpleString()
    )
    return candidates.join(sets_with_blocks.select(*ROW_KEY, "shared"), ROW_KEY)


def _hash_shingles(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    hashes_per_text = []
    for chunk in arrays.iter_slices(texts):
        words = split_words(pc.ascii_lower(chunk))
        # Zero-pad each text so shingles never span two texts and short texts fill one shingle.
        starts = words.offsets + (n_words - 1) * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1] + n_words, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], words.counts())] = words.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(n_words):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(words.counts() - n_words + 1, words.counts() > 0)
        hashes_per_text += [
            np.sort(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
    shingles = np.concatenate([np.zeros(0, np.uint64), *hashes_per_text])
    offsets = arrays.lengths_to_offsets(
        [len(text_hashes) for text_hashes in hashes_per_text]
    )
    distinct_idx = arrays.run_offsets(
        shingles, arrays.offsets_to_parent_indices(offsets)
    )[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _compute_set_features(
    lot: pa.Table, census: FingerprintStats, similarity: SimilarityConfig
) -> pa.Table:
    shingles, offsets = _hash_shingles(lot["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    percent = similarity.percent
    recurring_idx, counts, block_ids = census.recurring(shingles)
    recurring_offsets = np.searchsorted(recurring_idx, offsets)
    n_recurring = np.diff(recurring_offsets)
    doc_idx = arrays.offsets_to_parent_indices(recurring_offsets)

    # At threshold t, a match must overlap at least t of the larger set and 2t / (1 + t) of the
    # smaller. The rarest common shingle is therefore in both the larger set's prefix and the
    # smaller set's short prefix.
    prefix_len = np.maximum(0, n_recurring + -percent * sizes // 100 + (sizes > 0))
    short_prefix_len = n_recurring + -2 * percent * sizes // (100 + percent) + 1
    prefix_idx = np.lexsort((counts, doc_idx))[
        arrays.concat_ranges(recurring_offsets[:-1], prefix_len)
    ]
    rank = arrays.concat_ranges(np.zeros_like(prefix_len), prefix_len)
    is_query = rank < short_prefix_len[doc_idx[prefix_idx]]
    max_overlap = n_recurring[doc_idx[prefix_idx]] - rank

    order = np.lexsort((rank, block_ids[prefix_idx], doc_idx[prefix_idx]))
    rarest_idx = order[
        arrays.run_offsets(doc_idx[prefix_idx[order]], block_ids[prefix_idx[order]])[
            :-1
        ]
    ]
    blocks = {
        "block": block_ids[prefix_idx[rarest_idx]],
        "searches": is_query[rarest_idx],
        "room": max_overlap[rarest_idx],
    }
    block_offsets = np.searchsorted(
        doc_idx[prefix_idx[rarest_idx]], np.arange(len(offsets))
    )

    shared = shingles[recurring_idx[prefix_len[doc_idx] > 0]]
    shared_offsets = arrays.lengths_to_offsets(n_recurring * (prefix_len > 0))
    count_vectors = [
        (
            count_vector(shared[start:end], similarity.n_groups).tobytes()
            if end > start
            else None
        )
        for start, end in zip(shared_offsets, shared_offsets[1:])
    ]
    return pa.table(
        {
            **{name: lot[name] for name in ROW_KEY},
            "n_shingles": sizes,
            "point": pa.array(count_vectors, pa.binary()),
            "shared": arrays.from_flat_bytes(
                shared, shared.itemsize * shared_offsets, pa.binary()
            ),
            "blocks": arrays.to_list_array(
                block_offsets, arrays.to_struct_array(blocks)
            ),
        }
    )


class _Cell:
    """A group of documents compared in one task, with an R-tree over the indexed rows."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.percent = similarity.percent
        self.labels = rows["label"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.searching = np.flatnonzero(rows["searches"].to_numpy())
        self._rows = rows
        encoded_vectors = rows["point"].to_pylist()
        self._points = np.stack(
            [
                decode_count_vector(encoded, similarity.n_groups)
                for encoded in encoded_vectors
            ]
        )
        self._indexed = np.flatnonzero(rows["indexed"].to_numpy())
        self._rooms = rows["room"].to_numpy()
        features = self._points, self.sizes, self._rooms
        self._tree = CountTree(*[values[self._indexed] for values in features])

    @cached_property
    def _sets(self) -> list[np.ndarray]:
        return [
            np.frombuffer(shared, np.uint64)
            for shared in self._rows["shared"].to_pylist()
        ]

    def candidates(self, row: int) -> np.ndarray:
        """Return the indices of rows that may match ``row``, most likely first."""
        point = self._points[row]
        size = self.sizes[row]
        max_overlap = self._rooms[row]
        return self._indexed[
            self._tree.candidates(point, size, self.percent, max_overlap)
        ]

    def verified_overlap(self, row: int, other: int) -> int:
        """Return the number of shingles two rows share, or 0 if below the Jaccard threshold."""
        left, right = self._sets[row], self._sets[other]
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return (
            overlap
            if meets_jaccard_threshold(
                overlap, self.sizes[row], self.sizes[other], self.percent
            )
            else 0
        )


def _rows_with_candidates(cells: Iterator[pa.Table], similarity: SimilarityConfig):
    for rows in cells:
        cell = _Cell(rows, similarity)
        has_candidate = np.zeros(len(rows), bool)
        for row in cell.searching:
            candidates = cell.candidates(row)
            candidates = candidates[cell.labels[candidates] != cell.labels[row]]
            if len(candidates):
                has_candidate[row] = has_candidate[candidates] = True
                if has_candidate.all():
                    break
        yield from rows.filter(has_candidate).to_batches()


def _iter_spanning_edges(
    cells: Iterator[pa.Table], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched label to the minimum label connected to it in its cell."""
    edges = []
    for rows in cells:
        cell = _Cell(rows, similarity)
        min_labels = cell.labels.copy()
        for row in cell.searching:
            if (min_labels == min_labels[row]).all():
                break
            candidates = cell.candidates(row)
            while len(
                candidates := candidates[min_labels[candidates] != min_labels[row]]
            ):
                if cell.verified_overlap(row, candidates[0]):
                    low, high = sorted((min_labels[row], min_labels[candidates[0]]))
                    min_labels[min_labels == high] = low
                candidates = candidates[1:]
        edges += set(
            zip(
                cell.labels[min_labels < cell.labels],
                min_labels[min_labels < cell.labels],
            )
        )
        if len(edges) >= 10_000:
            yield _to_edge_batch(edges)
            edges = []
    yield _to_edge_batch(edges)


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "label"]
    )


def _iter_similar_pairs(
    cells: Iterator[pa.Table], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for rows in cells:
        cell = _Cell(rows, similarity)
        pairs = [
            {
                "left_id": cell.labels[[row, other]].min(),
                "right_id": cell.labels[[row, other]].max(),
                "n_common": overlap,
                "jaccard": overlap / (cell.sizes[row] + cell.sizes[other] - overlap),
            }
            for row in cell.searching
            for other in cell.candidates(row)
            if cell.labels[row] != cell.labels[other]
            and (overlap := cell.verified_overlap(row, other))
        ]
        if pairs:
            yield pa.RecordBatch.from_pylist(pairs)
