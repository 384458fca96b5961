"""Tests that shards have exact sizes, contiguous slots and a uniformly random row order."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_id, random_sentence, read_texts_by_id
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows, table
from tickertrail.llm.queries import document_shards
from tickertrail.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shard_documents,
    shard_stored_documents,
    write_shards,
)


def assert_chi_square_fit(observed, expected) -> None:
    """Assert that Pearson's chi-square statistic is within five standard deviations of its mean."""
    observed, expected = np.broadcast_arrays(np.ravel(observed), np.ravel(expected))
    statistic = ((observed - expected) ** 2 / expected).sum()
    assert abs(statistic - len(observed)) < 5 * math.sqrt(2 * len(observed))


def assert_contiguous_slots(df, n_rows: int, n_shards: int) -> None:
    expected = [(i % n_shards, i // n_shards) for i in range(n_rows)]
    assert to_sorted_rows(df.select("shard", "slot")) == to_sorted_rows(expected)


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory) -> str:
    path = f"{tmp_path_factory.mktemp('numbers')}/rows"
    spark.range(0, 20_003, numPartitions=5).toDF("doc_id").write.parquet(path)
    return path


def test_samples_follow_hypergeometric_distribution():
    population = np.array([3, 0, 5, 2])
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(sample_hypergeometric(population, 4, rng)) for _ in range(10_500)
    )
    n_combinations = [
        math.prod(map(math.comb, population, sample)) for sample in observed
    ]
    assert sum(n_combinations) == math.comb(10, 4)
    assert_chi_square_fit(list(observed.values()), 50 * np.array(n_combinations))


def test_matrix_has_exact_marginals_and_supports_random_row_access():
    matrix = CommunicationMatrix(10_007, 7, seed=1)
    matrix_rows = np.stack(list(matrix.lines(np.arange(matrix.n_partitions))))
    assert matrix_rows.min() >= 0 and matrix_rows.sum(axis=1).tolist() == [
        100
    ] * 100 + [7]
    assert (
        np.bincount(matrix.shards, matrix_rows.sum(axis=0)).tolist()
        == [1_430] * 4 + [1_429] * 3
    )
    assert np.array_equal(list(matrix.lines(np.array([3, 77]))), matrix_rows[[3, 77]])


def test_matrix_row_sampling_scales_to_30_billion_records():
    matrix = CommunicationMatrix(30 * 10**9, 16, seed=-1)
    [matrix_row] = matrix.lines(np.array([12_345]))
    assert matrix_row.min() >= 0 and matrix_row.sum() == matrix.partition_rows
    assert matrix.sizes.max() < 200_000


def test_shard_assignments_are_uniformly_distributed():
    assignments = (
        CommunicationMatrix(6, 3, seed).stretches_of(np.arange(6))
        for seed in range(2_700)
    )
    observed = Counter(map(tuple, assignments))
    assert len(observed) == 90
    assert_chi_square_fit(list(observed.values()), 30)


def test_output_position_is_independent_of_input_position(spark, numbers):
    result = shard_stored_documents(spark.read.parquet(numbers), 4)
    assert_contiguous_slots(result, 20_003, 4)
    doc_ids = result.orderBy("shard", "slot").toArrow()["doc_id"].to_numpy()
    assert sorted(doc_ids) == list(range(20_003))
    for first, second in ((doc_ids, np.arange(20_003)), (doc_ids[:-1], doc_ids[1:])):
        assert_chi_square_fit(
            np.histogram2d(first, second, bins=20)[0], len(first) / 400
        )


def test_result_depends_on_seed_not_partitioning(spark, numbers, configure):
    def shard_with_seed(seed):
        return to_sorted_rows(
            shard_stored_documents(spark.read.parquet(numbers), 16, seed)
        )

    baseline = shard_with_seed(0)
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.files.maxPartitionBytes": "4k"}
    )
    assert shard_with_seed(0) == baseline
    assert len(set(shard_with_seed(1)) & set(baseline)) < 10


def test_writes_files_in_slot_order_with_single_shuffle(spark, numbers, tmp_path):
    result = shard_stored_documents(spark.read.parquet(numbers), 3)
    assert get_executed_plan(result).count("Exchange") == 1
    write_shards(result, f"{tmp_path}/shards")
    for shard, n_rows in enumerate([6_668, 6_668, 6_667]):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(paths) > 1 and slots == list(range(n_rows))


@pytest.mark.parametrize("n_shards", [1, 3, 100])
def test_assigns_one_slot_to_each_edge_case_row(spark, n_shards):
    rows = [(1, "same")] * 40 + [
        (None, None),
        (None, None),
        (2, ""),
        (3, random_sentence(0, 200_000)),
    ]
    docs = table(spark, "doc_id BIGINT, text STRING", rows)
    conflicting_columns = ["row", "file", "index", "task", "_metadata", "a.b"]
    docs = docs.select(
        "*",
        *[lit("mine").alias(name) for name in [*conflicting_columns, "shard", "slot"]],
    )
    result = shard_documents(docs, n_shards)
    assert result.columns == docs.columns
    assert_contiguous_slots(result, len(rows), n_shards)
    assert_same_rows(result.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert shard_documents(docs.limit(0), n_shards).collect() == []


def test_filtered_input_must_be_materialized_first(spark, numbers):
    filtered_df = spark.read.parquet(numbers).filter("doc_id % 100 = 1")
    with pytest.raises(ValueError, match="whole files"):
        shard_stored_documents(filtered_df, 4)
    assert_contiguous_slots(shard_documents(filtered_df, 4), 201, 4)


def test_query_returns_each_document_exactly_once(spark, small_data):
    result = document_shards(spark, small_data)
    texts = read_texts_by_id(small_data)
    assert_contiguous_slots(result, len(texts), 16)
    assert {
        doc_id: (*row[1:4], row.grown_shard)
        for doc_id, row in collect_by_id(result).items()
    } == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    }
