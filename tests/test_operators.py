"""Compare the generic operators with brute-force results on small, skewed random inputs."""

import random
import statistics
import weakref
from collections import Counter
from datetime import timedelta
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_same_rows, at, to_sorted_rows, table
from tickertrail.operators import asof, bootstrap, itemsets
from tickertrail.operators.bootstrap import bootstrap_mean
from tickertrail.operators.components import connected_components
from tickertrail.operators.joins import salted_join, tiled_join
from tickertrail.operators.median import exact_median
from tickertrail.operators.pagerank import pagerank
from tickertrail.operators.running import top_n_per_group
from tickertrail.operators.similar_sets import find_similar_sets, expand_owner_pairs

# Timestamps on and around hour and day boundaries, before and after the epoch.
TIMESTAMP_STRATEGY = st.builds(
    lambda hours, micros: at("1970-01-01")
    + timedelta(hours=hours, microseconds=micros),
    st.sampled_from([-25, -1, 0, 0.5, 1, 24, 1000]),
    st.sampled_from([-1, 0, 1]),
)
KEYED_TIMESTAMP_STRATEGY = st.tuples(st.sampled_from("AB"), TIMESTAMP_STRATEGY)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(KEYED_TIMESTAMP_STRATEGY, min_size=15),
    series=st.sets(KEYED_TIMESTAMP_STRATEGY, min_size=3),
)
def test_as_of_joins_match_brute_force(spark, events, series):
    events_df = table(spark, "ticker STRING, time TIMESTAMP", events)
    series_df = table(spark, "ticker STRING, ts TIMESTAMP", series)

    def brute_force_join(aggregate, predicate):
        for ticker, time in events:
            matches = [
                ts for key, ts in series if key == ticker and predicate(ts, time)
            ]
            yield ticker, time, aggregate(matches, default=None)

    previous_df = asof.join_previous(events_df, "time", series_df).select(
        "ticker", "time", "previous.ts"
    )
    assert_same_rows(previous_df, brute_force_join(max, lambda ts, time: ts <= time))
    following_df = asof.join_following(events_df, "time", series_df).select(
        "ticker", "time", "earliest.ts"
    )
    assert_same_rows(following_df, brute_force_join(min, lambda ts, time: ts >= time))
    within_df = asof.join_within(events_df, "time", series_df, 3_600).select(
        "ticker", "time", "next.ts"
    )
    assert_same_rows(
        within_df,
        brute_force_join(min, lambda ts, time: time <= ts <= time + timedelta(hours=1)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = table(spark, "n INT, k STRING", enumerate(["hot"] * 40 + ["a", "b", None]))
    lookup_df = table(
        spark, "k STRING, v INT", [("hot", 1), ("a", None), ("c", 3), (None, 4)]
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["k"], ["n"], how), df.join(lookup_df, "k", how)
    )


def test_tiled_join_matches_regular_join(spark):
    left = table(spark, "a INT, k STRING", enumerate(["hot"] * 20 + ["x", "y", None]))
    right = table(
        spark, "b INT, k STRING", [*enumerate(["hot"] * 30 + ["x", None]), (0, "hot")]
    )
    assert_same_rows(tiled_join(left, right, ["k"], tile_rows=4), left.join(right, "k"))


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group(spark, limit):
    df = spark.range(3_000).withColumn("hot", col("id") >= 2)
    expected = [
        (0, False, 1),
        (1, False, 2),
        *[(n + 2, True, n + 1) for n in range(limit)],
    ]
    assert_same_rows(top_n_per_group(df, ["hot"], ["id"], limit), expected)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 20, 501, 4_000)
    }
    groups[0] = [0.0] * 500 + [1.0] * 500
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, "g INT, v DOUBLE", rows).repartition(8)
    medians_df = exact_median(df, ["g"], "v", accuracy)
    assert_same_rows(
        medians_df, [(g, statistics.median(values)) for g, values in groups.items()]
    )


def test_connected_components_with_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(300, 400)]]
    edges += [(500, 501), (501, 500), (500, 501), (600, 600), (700, None)]
    expected = [(n, 0) for n in chain] + [(n, 300) for n in [*range(300, 400), 999]]
    components_df = connected_components(table(spark, "a INT, b INT", edges), "a", "b")
    assert_same_rows(components_df, [*expected, (500, 500), (501, 500)])


@pytest.mark.parametrize("hub_edges", [5, 1_000])
def test_pagerank_with_hub_dangling_nodes_and_cycles(spark, hub_edges):
    rng = random.Random(3)
    weights = np.zeros((40, 40))
    for source in range(25):
        for target in rng.sample(range(40), 20 if source == 0 else 2):
            weights[source, target] = rng.randrange(1, 9)
    weights[1, 25:] = weights[36, 37] = weights[37, 38] = weights[38, 36] = 1

    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(40, 1 / 40) for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * transition_matrix.T, np.full(40, 0.15 / 40)
    )
    edges = [(int(s), int(t), int(weights[s, t])) for s, t in zip(*weights.nonzero())]
    edges_df = table(spark, "source INT, target INT, weight INT", edges)
    scores_df = pagerank(edges_df, hub_edges=hub_edges)
    assert_same_rows(scores_df, list(enumerate(expected.tolist())), tolerance=1e-7)


@pytest.mark.parametrize(
    "min_support, block_items", [(1, 32), (3, 32), (5, 32), (3, 2)]
)
def test_frequent_itemsets(spark, min_support, block_items, monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", block_items)
    rng = random.Random(4)
    baskets = [(sorted(rng.sample(range(12), rng.randrange(7))), 1) for _ in range(60)]
    baskets += [(list(range(20, 28)), 5), (list(range(25, 33)), 2)]
    support_counts = Counter()
    for items, weight in baskets:
        for size in range(1, 5):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))

    rows = [(basket_id, *basket) for basket_id, basket in enumerate(baskets)]
    df = table(spark, "basket BIGINT, items ARRAY<INT>, weight BIGINT", rows)
    expected = [pair for pair in support_counts.items() if pair[1] >= min_support]
    assert_same_rows(itemsets.itemsets_of_sizes(df, min_support, range(1, 5)), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(5)
    sets = [{0, *rng.sample(range(25), rng.randrange(1, 16))} for _ in range(80)]
    sets += [sets[0] | {1, 2, 3}] * 6 + [
        set(range(100, end)) for end in (110, 120, 700, 1_000)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    similar_sets = find_similar_sets(
        table(spark, "owner INT, item INT", rows), threshold, min_size=3
    )
    assert_same_rows(expand_owner_pairs(similar_sets), expected)


@pytest.mark.parametrize("chunk_size", [7, 2_048])
def test_bootstrap_intervals_do_not_depend_on_chunks_or_partitions(spark, chunk_size):
    rng = np.random.default_rng(6)
    groups = {"skewed": rng.lognormal(0, 1.5, 45), "plain": rng.normal(size=300)}
    groups |= {"constant": np.full(12, 0.1), "too small": np.ones(9)}
    rows = [
        (g, n, float(v)) for g, values in groups.items() for n, v in enumerate(values)
    ]

    def compute_intervals(n_partitions):
        df = table(spark, "g STRING, n INT, v DOUBLE", rows).repartition(n_partitions)
        return to_sorted_rows(
            bootstrap_mean(df, "g", "v", min_size=10, chunk_size=chunk_size)
        )

    constant_row, *other_rows = compute_intervals(1)
    assert_same_rows(compute_intervals(5), [constant_row, *other_rows])
    assert constant_row[3:] == (0.1, 0.1) and len(other_rows) == 2
    for group, size, mean, low, high in other_rows:
        assert (size, mean) == (len(groups[group]), pytest.approx(groups[group].mean()))
        means = rng.choice(groups[group], (50_000, size)).mean(axis=1)
        assert (
            0.02 < (means < low).mean() < 0.08 and 0.92 < (means < high).mean() < 0.98
        )


def test_bootstrap_memory_is_bounded_with_many_groups(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    original_chunk_sums = bootstrap._chunk_sums
    live_refs = []

    def tracked_chunk_sums(*args):
        sums = original_chunk_sums(*args)
        live_refs[:] = [ref for ref in live_refs if ref() is not None] + [
            weakref.ref(sums)
        ]
        if len(live_refs) * sums.nbytes > 4_000_000:
            raise MemoryError(f"the sums of {len(live_refs)} groups are held at once")
        return sums

    df = spark.range(6_000).selectExpr("id % 3000 AS g", "id", "double(id % 3000) AS v")
    with mock.patch.object(bootstrap, "_chunk_sums", tracked_chunk_sums):
        intervals = to_sorted_rows(bootstrap_mean(df, "g", "v"))
    assert intervals == to_sorted_rows(
        [(g, 2, float(g), float(g), float(g)) for g in range(3_000)]
    )
