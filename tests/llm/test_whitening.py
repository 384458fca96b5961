"""Test that the bit-sliced scatter matrix is exact and that whitening matches an SVD reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import to_sorted_rows, table
from tickertrail.llm.queries import whitened_embeddings
from tickertrail.llm.whitening import (
    QuantizationGrid,
    cross_products,
    fit_whitening,
    whiten,
)


def embeddings(spark, vectors):
    return table(
        spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", list(enumerate(vectors))
    )


def assert_matches_brute_force(result_df, vectors: dict) -> None:
    points = {
        key: tuple(math.floor(64 * c) + 10**6 for c in vec)
        for key, vec in vectors.items()
    }
    distinct_points = np.array(sorted(set(points.values())), object)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    _, singular, axes = np.linalg.svd(
        ((n * distinct_points - sums) / n).astype(float), False
    )
    scaled = n * np.array([points[key] for key in sorted(points)], object) - sums
    expected = (scaled / n).astype(float) @ axes[:16].T / (singular[:16] / math.sqrt(n))

    rows = result_df.orderBy("vec_id", "component").toArrow()
    actual = {name: rows[name].to_numpy().reshape(-1, 16) for name in rows.column_names}
    assert actual["vec_id"][:, 0].tolist() == sorted(points)
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"], expected * signs, rtol=0, atol=1e-8)
    assert np.allclose(
        actual["explained"], singular[:16] ** 2 / (singular**2).sum(), 1e-10, 0
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-10


@pytest.mark.parametrize("n_rows", [1, 63, 64, 65, 200])
@pytest.mark.parametrize("n_bits", [0, 1, 7, 61])
def test_cross_products_match_big_integer_arithmetic(n_rows, n_bits):
    points = (
        np.random.default_rng(n_rows).integers(1 - 2**n_bits, 2**n_bits, (n_rows, 3))
        + 5
    )
    exact = points.astype(object)
    assert (cross_products(points) == exact.T @ exact).all()


def test_whitened_embeddings_match_brute_force(spark, small_data):
    columns = pq.read_table(f"{small_data}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    assert_matches_brute_force(whitened_embeddings(spark, small_data), vectors)


def test_duplicates_do_not_bias_fit_and_invalid_vectors_are_dropped(spark, tmp_path):
    valid = (np.random.default_rng(0).normal(size=(60, 20)) * np.arange(1, 21)).tolist()
    valid += [valid[0]] * 200 + [[c + 1e-12 for c in valid[1]]]
    invalid = [
        [bad, *valid[2][1:]] for bad in (None, math.nan, math.inf, -math.inf, 1e300)
    ]
    df = embeddings(spark, [*valid, *invalid, None, [], [1.0], [1.0] * 500])
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_brute_force(
        whitened_embeddings(spark, str(tmp_path)), dict(enumerate(valid))
    )


def test_whitening_is_invariant_to_grid_offset_and_partitioning(spark, configure):
    df = embeddings(spark, np.random.default_rng(1).normal(size=(300, 5)).tolist())
    baseline = fit_whitening(df, 5)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    shifted = fit_whitening(df.repartition(7), 5, QuantizationGrid(offset=-(2**60)))
    assert np.array_equal(baseline.components, shifted.components)
    assert np.array_equal(baseline.variances, shifted.variances)
    assert to_sorted_rows(whiten(df, baseline)) == to_sorted_rows(whiten(df, shifted))


@pytest.mark.parametrize(
    "vectors, n_components",
    [
        ([], 0),
        ([None, []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[step, 2.0 * step, 7.0] for step in (0.0, 1.0, 5.0)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, n_components):
    extra_cols = [
        lit("mine").alias(name)
        for name in ("x", "row", "done", "whitened", "deviation")
    ]
    df = embeddings(spark, vectors).select(
        lit(None).alias("vec_id"), "embedding", *extra_cols
    )
    whitening = fit_whitening(df, 16)
    assert len(whitening.variances) == n_components and whitening.identity_error < 1e-12
    result_df = whiten(df, whitening)
    assert result_df.columns == df.columns
    actual = [(len(row.whitened), row.x, row.row) for row in result_df.collect()]
    assert actual == [(n_components, "mine", "mine") for vector in vectors if vector]


def test_deviation_is_exact_up_to_63_bits_and_null_on_overflow(spark):
    def compute_deviations(gap):
        df = embeddings(spark, [[0.0], [float(gap)]])
        return {
            row.deviation
            for row in whiten(df, fit_whitening(df, 1, QuantizationGrid(1))).collect()
        }

    max_gap = math.isqrt(2**63 - 1)
    assert [compute_deviations(gap) for gap in (max_gap, max_gap + 1, 2**32)] == [
        {max_gap**2},
        {None},
        {None},
    ]
