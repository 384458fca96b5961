"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

1. Identical sets are deduplicated, with one owner chosen as the representative.
2. Items are sorted by ascending frequency. Similar sets must share an item in their prefixes, so
   only prefixes are joined, which skips most frequent items (prefix filter; Xiao et al., 2008).
3. Candidate pairs are pruned by set size, item position and bit signature (bitmap filter;
   Sandes et al., 2020). None of these filters produces false negatives.
4. Intersection sizes are computed with a join, so no set is ever collected into an array.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickertrail.operators.joins import salted_join, tiled_join
from tickertrail.operators.running import with_running_aggregates, running_count
from tickertrail.sources.scratch import materialize

_SIGNATURE_WORDS = 4
_BUCKETS_PER_FREQUENCY = 64
# Floating-point tolerance, so that rounding cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-6


class SimilarSets(NamedTuple):
    """The result of a similarity join, with identical sets deduplicated.

    ``members`` maps each ``owner`` to its set ``size`` and the ``leader`` representing all owners
    of the same set. ``links`` has ``leader_a``, ``leader_b``, ``n_shared`` and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    elements: DataFrame, threshold: float, min_size: int = 1
) -> SimilarSets:
    """Find similar sets of at least ``min_size`` items, given distinct ``owner``, ``item`` rows."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    elements = materialize(elements)
    members = materialize(_group_identical_sets(elements, min_size))
    leaders = members.filter(col("owner") == col("leader")).drop("leader")
    sets = materialize(salted_join(elements, leaders, ["owner"], spread_by=["item"]))
    links = _count_shared_items(_find_candidate_pairs(sets, threshold), sets).filter(
        col("jaccard") >= threshold
    )
    return SimilarSets(members.drop("signature"), links)


def expand_owner_pairs(similar_sets: SimilarSets) -> DataFrame:
    """Expand leader pairs into all pairs of similar owners, with ``owner_a`` < ``owner_b``."""
    members = similar_sets.members
    duplicate_sets = (
        members.filter(col("owner") != col("leader"))
        .select("leader", "size")
        .distinct()
    )
    self_links = duplicate_sets.select("leader", "leader", "size", lit(1.0)).toDF(
        *similar_sets.links.columns
    )
    pairs = similar_sets.links.unionByName(self_links)
    for side in "ab":
        owners = members.select("leader", "owner").toDF(f"leader_{side}", side)
        pairs = tiled_join(pairs, owners, [f"leader_{side}"])
    unique_pairs = pairs.filter(
        (col("leader_a") != col("leader_b")) | (col("a") < col("b"))
    )
    return unique_pairs.select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        "n_shared",
        "jaccard",
    )


def _group_identical_sets(elements: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's size, signature and leader, matching equal sets by a 128-bit hash."""
    bit_index = pmod(F.hash("item"), lit(64 * _SIGNATURE_WORDS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    signature_words = [
        bit_xor(when(floor(bit_index / 64) == word, mask).otherwise(0))
        for word in range(_SIGNATURE_WORDS)
    ]
    digests = [bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)]
    fingerprints = (
        elements.groupBy("owner")
        .agg(
            count("*").alias("size"),
            array(*signature_words).alias("signature"),
            array(*digests).alias("digest"),
        )
        .filter(col("size") >= min_size)
    )
    set_key = ["size", "signature", "digest"]
    leaders = fingerprints.groupBy(*set_key).agg(F.min("owner").alias("leader"))
    return salted_join(fingerprints, leaders, set_key, spread_by=["owner"]).drop(
        "digest"
    )


def _find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass all filters, with set ``a`` at least as large as set ``b``."""
    frequencies = sets.groupBy("item").agg(
        floor(4 * log2(count("*"))).alias("frequency")
    )
    tie_break = pmod(xxhash64("item"), lit(_BUCKETS_PER_FREQUENCY))
    ordered = with_running_aggregates(
        salted_join(sets, frequencies, ["item"], spread_by=["owner"]),
        group=["owner"],
        bucket=col("frequency") * _BUCKETS_PER_FREQUENCY + tie_break,
        order=["item"],
        position=running_count(),
    ).withColumn("rest", col("size") - col("position"))

    # A pair's overlap must be at least this fraction of the sum of its set sizes.
    overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(
        ordered.filter(_meets_threshold(col("rest"), threshold * col("size")))
    )
    short_prefixes = prefixes.filter(
        _meets_threshold(col("rest"), 2 * overlap_ratio * col("size"))
    )

    def to_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "item", struct("size", "owner", "signature", "rest").alias(alias)
        )

    a, b = col("a"), col("b")
    size_sum = a["size"] + b["size"]
    hamming_distance = sum(
        bit_count(a["signature"][word].bitwiseXOR(b["signature"][word]))
        for word in range(_SIGNATURE_WORDS)
    )
    max_overlap = least(a["rest"], b["rest"], (size_sum - hamming_distance) / 2)
    is_ordered = (a["size"] > b["size"]) | (
        (a["size"] == b["size"]) & (a["owner"] > b["owner"])
    )
    return (
        tiled_join(
            to_join_side(prefixes, "a"), to_join_side(short_prefixes, "b"), ["item"]
        )
        .filter(is_ordered & _meets_threshold(max_overlap, overlap_ratio * size_sum))
        .select(a["owner"], b["owner"], size_sum)
        .toDF("leader_a", "leader_b", "both_sizes")
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute each pair's overlap and Jaccard index by semi-joining the smaller set to the larger."""
    items = sets.select("owner", "item")
    shared_items = tiled_join(
        candidates, items.toDF("leader_b", "item"), ["leader_b"]
    ).join(items.toDF("leader_a", "item"), ["leader_a", "item"], "left_semi")
    overlaps = shared_items.groupBy(*candidates.columns).agg(
        count("*").alias("n_shared")
    )
    jaccard = col("n_shared") / (col("both_sizes") - col("n_shared"))
    return overlaps.select("leader_a", "leader_b", "n_shared", jaccard.alias("jaccard"))


def _meets_threshold(value: Column, bound: Column) -> Column:
    return value >= bound - _EPSILON
