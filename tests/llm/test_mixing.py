"""Tests for source mixing: target sizes, exponentially tilted sampling rates and copy counts."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import table
from tickertrail.llm.mixing import (
    round_robin_weights,
    weights_from_table,
    mix_documents,
    plan_mix,
)
from tickertrail.llm.queries import source_mix


def corpus(spark, sizes_by_source: dict):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(
        spark,
        "doc_id BIGINT, source STRING, text STRING",
        [(n, *r) for n, r in enumerate(rows)],
    )


def group_by_source(plan) -> dict:
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def bisect_sampling_rates(sizes: list[int], scale_factor: float) -> list[float]:
    """Bisect for the capped, exponentially tilted rates that scale total size by `scale_factor`."""
    low, high = -750.0, 3.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [math.exp(min(tilt * size, math.log(3))) for size in sizes]
        below_target = sum(
            rate * size for rate, size in zip(rates, sizes)
        ) < scale_factor * sum(sizes)
        low, high = (tilt, high) if below_target else (low, tilt)
    return rates


def assert_balanced(rows: list) -> None:
    """Assert that rates match the reference and that rounding to copies stays near the target."""
    target = rows[0].target
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        target, rel=1e-5, abs=1e-5
    )
    for bucket in {row.size.bit_length() for row in rows} - {0}:
        sizes, rates = zip(
            *[(row.size, row.rate) for row in rows if row.size.bit_length() == bucket]
        )
        assert rates == pytest.approx(
            bisect_sampling_rates(sizes, target / rows[0].source_size), abs=1e-4
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )
    sampled_size = sum(row.copies * row.size for row in rows)
    assert abs(sampled_size - target) <= max(row.size for row in rows) / 2


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": [10] * 89, "a": [4, 6, 0], "é": [20] * 5, "😀": [0], None: [50] * 4}
    groups = group_by_source(
        plan_mix(corpus(spark, sizes), round_robin_weights([1, 2, 3]))
    )
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == {"B": 290, "a": 30, "é": 300, "😀": 0, None: 580}
    assert {row.size: row.copies for row in groups["a"]} == {4: 3, 6: 3, 0: 1}
    for rows in groups.values():
        assert_balanced(rows)


def test_converges_on_heavy_tailed_sizes_and_is_deterministic(spark):
    rng = random.Random(0)
    sizes = {
        name: [int(rng.lognormvariate(3, 2)) for _ in range(200)] for name in "abcde"
    }
    docs = corpus(spark, sizes | {"f": [1, 1, 60_000]})
    weight_rows = [("a", 0.001), ("b", 1.0), ("c", 2.0), ("d", 3.5), ("f", 2.5)]
    weights = weights_from_table(
        table(spark, "source STRING, weight DOUBLE", weight_rows)
    )
    plan = plan_mix(docs, weights)
    groups = group_by_source(plan)
    for rows in groups.values():
        assert_balanced(rows)
    assert groups["e"][0].target == 0
    assert groups["c"][0].target == pytest.approx(2 * groups["b"][0].target)

    mixed = mix_documents(docs.repartition(5), weights).collect()
    assert Counter(row.doc_id for row in mixed) == +Counter(
        {r.doc_id: r.copies for r in plan.collect()}
    )
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)


def test_downsampling_keeps_same_word_fraction_in_every_length_bucket(spark):
    rng = random.Random(0)
    sizes = [rng.randrange(low, 2 * low) for low in (8, 64, 1_024) for _ in range(300)]
    docs = corpus(spark, {"a": sizes, "b": sizes})
    rows = group_by_source(plan_mix(docs, round_robin_weights([1, 3])))["a"]
    for low in (8, 64, 1_024):
        bucket = [row for row in rows if low <= row.size < 2 * low]
        fraction = sum(row.copies * row.size for row in bucket) / sum(
            row.size for row in bucket
        )
        assert fraction == pytest.approx(0.5, abs=0.08)


def test_small_documents_offset_rounding_error_of_large_document(spark):
    docs = corpus(spark, dict.fromkeys("abcdef", [10] * 500 + [2_000]))
    for rows in group_by_source(plan_mix(docs, round_robin_weights([1, 3]))).values():
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 5


def brute_force_targets(sizes: dict) -> dict:
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_query_allocates_full_word_budget(spark, small_data):
    groups = group_by_source(source_mix(spark, small_data))
    for rows in groups.values():
        assert_balanced(rows)
        assert all(row.taken == row.copies * row.size for row in rows)
        assert rows[0].source_size == sum(row.size for row in rows)
    sizes = Counter()
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        sizes[doc["source"]] += len(doc["text"].encode().split())
    assert {source: rows[0].source_size for source, rows in groups.items()} == sizes
    targets = {source: rows[0].target for source, rows in groups.items()}
    assert targets == pytest.approx(brute_force_targets(sizes))
