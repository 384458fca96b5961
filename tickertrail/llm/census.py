"""Find and count the fingerprints of each text that also occur elsewhere in the corpus.

Each line of text has dozens of fingerprints, too many to shuffle as individual rows. Instead, texts
are hash-partitioned into lots (batches of a few megabytes). Each lot pre-aggregates its
fingerprints and shuffles them in `packets`, at about six bytes per fingerprint, to as many buckets
as there are lots. Buckets send back counts for duplicated fingerprints only. A bucket receives each
fingerprint at most once per lot, so frequent fingerprints cause little skew.

Fingerprints are truncated to a bucket ID and a 32-bit tag. Colliding fingerprints are counted
together, so a duplicate is never reported as unique, and all its occurrences get the same count.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tickertrail.llm import arrays
from tickertrail.llm.packets import EntryArrays, PacketRouter, group_round_robin

LOT_BYTES = 6 << 20
# Estimated per-row overhead in a lot, excluding the text.
_ROW_BYTES = 64
_COUNTED = {"bucket": "INT", "tag": "INT", "lot": "INT", "count": "FLOAT"}
_TALLY = _COUNTED | {"place": "SMALLINT"}
_ANSWER = _COUNTED | {"home_lot": "INT", "home_place": "SMALLINT"}


class FingerprintStats(NamedTuple):
    """Corpus-wide statistics for the fingerprints of one lot."""

    answers: EntryArrays
    n_buckets: int

    def recurring(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, counts and first locations of the duplicated fingerprints.

        A first location packs ``home_lot`` and ``home_place``. The fingerprints of a duplicated
        passage share one, so it can serve as a key for grouping the passage with all its copies.
        """
        duplicate_keys = pa.array(
            _pack_bits(self.answers["bucket"], self.answers["tag"])
        )
        keys = pa.array(_compact_fingerprints(fingerprints, self.n_buckets))
        matches = pc.index_in(keys, duplicate_keys).fill_null(-1).to_numpy()
        indices = np.flatnonzero(matches >= 0)
        first_locations = _pack_bits(
            self.answers["home_lot"], self.answers["home_place"]
        )
        return (
            indices,
            self.answers["count"][matches[indices]],
            first_locations[matches[indices]],
        )


def map_with_census(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, FingerprintStats], pa.Table],
    returns: str,
) -> DataFrame:
    """Apply ``map_fn`` to each lot of ``df`` together with its `FingerprintStats`.

    ``df`` must have a ``text`` column, and ``returns`` is the output schema. ``fingerprint_fn``
    returns a lot's 64-bit hashes and, in ascending order, the ID of the location that contains
    each one. A fingerprint is counted once per location.
    """
    n_bytes = (
        df.agg(F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0] or 0
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_lots = max(n_cores, -(-n_bytes // LOT_BYTES))
    row_hash = xxhash64(*[name for name in df.columns if name != "text"])
    with_lot = df.withColumn("lot", pmod(row_hash, lit(n_lots)).cast("int"))
    lots = group_round_robin(with_lot, "lot", n_lots)
    bucket_router = PacketRouter(_TALLY, "bucket", n_lots)
    lot_router = PacketRouter(_ANSWER, "lot", n_lots)

    def count_lot(lot: pa.Table) -> pa.Table:
        lot_id = lot["lot"][0].as_py()
        return bucket_router.pack(
            _count_fingerprints(lot_id, *fingerprint_fn(lot), n_lots), lot_id
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return lot_router.pack(
            _aggregate_recurring(bucket_router.unpack(bucket)),
            bucket["stop"][0].as_py(),
        )

    def map_lot(lot: pa.Table, packed_stats: pa.Table) -> pa.Table:
        return map_fn(lot, FingerprintStats(lot_router.unpack(packed_stats), n_lots))

    buckets = bucket_router.deliver(lots.applyInArrow(count_lot, bucket_router.schema))
    stats_by_lot = lot_router.deliver(
        buckets.applyInArrow(aggregate_bucket, lot_router.schema)
    )
    return lots.cogroup(stats_by_lot).applyInArrow(map_lot, returns)


def _compact_fingerprints(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return keys with the bucket ID in the high 32 bits and the tag in the low 32 bits."""
    high = fingerprints >> np.uint64(32)
    low = fingerprints & np.uint64(0xFFFFFFFF)
    return (high * np.uint64(n_buckets) & np.uint64(0xFFFFFFFF << 32) | low).view(
        np.int64
    )


def _pack_bits(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack each pair of integers into the high and low bits of one int64."""
    return high.astype(np.int64) << 8 * low.itemsize | low.view(f"u{low.itemsize}")


def _count_fingerprints(
    lot: int, fingerprints: np.ndarray, locations: np.ndarray, n_buckets: int
) -> EntryArrays:
    """Return a lot's distinct fingerprints with their counts and first locations."""
    keys = _compact_fingerprints(fingerprints, n_buckets)
    order = np.argsort(keys, kind="stable")
    keys, locations = keys[order], locations[order]
    distinct_indices = arrays.run_offsets(keys, locations)[:-1]
    key_offsets = arrays.run_offsets(keys[distinct_indices])
    first_indices = distinct_indices[key_offsets[:-1]]
    return {
        "bucket": (keys[first_indices] >> 32).astype(np.int32),
        "tag": keys[first_indices].astype(np.int32),
        "lot": np.full(len(first_indices), lot, np.int32),
        "count": np.diff(key_offsets).astype(np.float32),
        "place": locations[first_indices].astype(np.int16),
    }


def _aggregate_recurring(partial_counts: EntryArrays) -> EntryArrays:
    """Filter a bucket's entries to duplicates, with their total counts and first locations."""
    encoded = pa.array(partial_counts["tag"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    counts = np.bincount(codes, partial_counts["count"], n_distinct).astype(np.float32)
    duplicate_indices = np.flatnonzero(counts[codes] > 1)
    codes = codes[duplicate_indices]
    duplicates = {
        name: values[duplicate_indices] for name, values in partial_counts.items()
    }
    first_locations = np.full(n_distinct, np.iinfo(np.int64).max)
    np.minimum.at(
        first_locations, codes, _pack_bits(duplicates["lot"], duplicates["place"])
    )
    return duplicates | {
        "count": counts[codes],
        "home_lot": (first_locations[codes] >> 16).astype(np.int32),
        "home_place": first_locations[codes].astype(np.int16),
    }
