"""PCA whitening of embeddings, based on an exact bit-sliced scatter matrix.

Vectors are quantized to an integer grid. Each task shifts every dimension to a minimum of 0, slices
it into bit planes and packs 64 rows of a plane into one word. The dot product of two dimensions is
then a sum of popcounts of ANDed planes, each weighted by a power of two. Aggregation and centering
use integer arithmetic, so the covariance is independent of partitioning and free of catastrophic
cancellation, even for vectors far from the origin. Only the eigendecomposition involves rounding.

The driver collects one value per pair of dimensions, regardless of the row count.
"""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    floor,
    forall,
    lit,
    transform,
    when,
)

from tickertrail.llm import arrays
from tickertrail.llm.frames import pack_rows, unpack_rows
from tickertrail.sources.scratch import materialize, release_materialized

# Bound on scaled values and offsets, so that the difference of any two points fits in an int64.
_GRID_LIMIT = 2**61
# Exact sums are shuffled as a quotient and remainder in this base, so each part fits in a decimal.
_CARRY_BASE = 2**64
_ROWS_PER_BLOCK = 8_192
_MODEL_SCHEMA = """
    steps BIGINT, offset BIGINT, n BIGINT, sums ARRAY<DECIMAL(38, 0)>,
    components ARRAY<ARRAY<DOUBLE>>, variances ARRAY<DOUBLE>, explained ARRAY<DOUBLE>,
    identity_error DOUBLE
"""


class QuantizationGrid(NamedTuple):
    """Parameters that quantize a value ``c`` to the integer ``floor(steps * c) + offset``."""

    steps: int = 64
    offset: int = 0


class WhiteningModel(NamedTuple):
    """PCA whitening model fitted on ``n`` distinct vectors quantized with ``grid``."""

    grid: QuantizationGrid
    n: int
    # Exact per-dimension sums of the training vectors.
    sums: tuple[int, ...]
    # Unit eigenvectors, shaped (dimensions, components). Each has its largest entry positive.
    components: np.ndarray
    # Variance and explained variance ratio of each component, in descending order.
    variances: np.ndarray
    explained: np.ndarray
    # Measured maximum absolute difference between the whitened covariance and the identity matrix.
    identity_error: float = 0.0

    def project(self, points: np.ndarray) -> np.ndarray:
        """Center quantized vectors, project them onto the components and scale to unit variance."""
        quotient, remainder = self._mean()
        return (
            ((points - quotient) - remainder / self.n)
            @ self.components
            / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return the exact sum of ``(n * x - sums) ** 2`` per vector, or null on int64 overflow."""
        quotient, remainder = self._mean()
        # The integer result is correct modulo 2**64; the floating-point estimate detects overflow.
        wrapped = np.square(self.n * (points - quotient) - remainder).sum(axis=1)
        estimate = np.square(float(self.n) * (points - quotient) - remainder).sum(
            axis=1
        )
        return pa.array(wrapped, mask=(wrapped < 0) | (estimate > 1.5 * 2**63))

    def _mean(self) -> np.ndarray:
        """Return the per-dimension mean as an integer quotient and remainder."""
        return np.array([divmod(total, self.n) for total in self.sums], np.int64).T


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit the top principal components of ``embedding``, using the population covariance.

    Quantized vectors are deduplicated, so duplicates do not bias the fit. A vector is excluded if
    it is null or empty, contains a null, non-finite or out-of-range value, or does not have the
    most common length (ties go to the longest). Zero-variance directions cannot be scaled, so small
    or empty inputs yield fewer than ``n_components`` components. Components with equal variance
    form an arbitrary orthonormal basis. Other columns are ignored.
    """
    points = embeddings.select(_quantize_embedding(grid).alias("x")).filter(
        F.size("x") > 0
    )
    distinct_points = materialize(points.distinct())
    try:
        length_counts = distinct_points.groupBy(F.size("x").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), desc("length")).first()
        if most_common is None:
            return WhiteningModel(
                grid, 0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0)
            )
        train_df = distinct_points.filter(F.size("x") == most_common.length)
        model = _fit_from_scatter(
            _compute_scatter_matrix(train_df, most_common.length), n_components, grid
        )
        return model._replace(identity_error=_identity_error(train_df, model))
    finally:
        release_materialized(distinct_points)


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add the ``whitened`` vector and its ``deviation`` (see `WhiteningModel.deviations`).

    Rows whose vector `fit_whitening` would exclude are dropped. IDs may be null, and duplicate rows
    get the same result. Existing output columns are overwritten, and empty input yields empty
    output.
    """

    @arrow_udf("whitened ARRAY<DOUBLE>, deviation BIGINT")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        points = _as_matrix(vectors, len(model.sums))
        whitened = model.project(points)
        list_array = arrays.to_list_array(
            whitened.shape[1] * np.arange(len(points) + 1), whitened.ravel()
        )
        return arrays.to_struct_array(
            {"whitened": list_array, "deviation": model.deviations(points)}
        )

    packed = pack_rows(embeddings, _quantize_embedding(model.grid).alias("x"))
    valid_df = packed.filter((F.size("x") == len(model.sums)) & lit(model.n > 0))
    whitened_df = valid_df.select(
        "row", whiten_udf.asNondeterministic()("x").alias("done")
    )
    return unpack_rows(
        whitened_df, whitened=col("done.whitened"), deviation=col("done.deviation")
    )


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model to the new directory ``path``, so later embeddings map to the same space."""
    grid, n, sums, *array_fields, identity_error = model
    row = (
        *grid,
        n,
        list(map(Decimal, sums)),
        *[field.tolist() for field in array_fields],
        identity_error,
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by `write_whitening`. The round trip is lossless."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return WhiteningModel(
        QuantizationGrid(row.steps, row.offset),
        row.n,
        tuple(map(int, row.sums)),
        np.reshape(row.components, (len(row.sums), len(row.variances))),
        np.array(row.variances),
        np.array(row.explained),
        row.identity_error,
    )


def cross_products(points: np.ndarray) -> np.ndarray:
    """Compute ``points.T @ points`` as exact Python integers, using popcounts of ANDed bit planes."""
    min_values = points.min(axis=0)
    shifted = np.zeros((points.shape[1], -(-len(points) // 64) * 64), np.int64)
    shifted[:, : len(points)] = (points - min_values).T
    planes = [
        np.packbits(shifted >> bit & 1, axis=1).view(np.uint64)
        for bit in range(int(shifted.max()).bit_length())
    ]

    n_dimensions = len(min_values)
    products = np.zeros((n_dimensions, n_dimensions), object)
    sums = np.zeros(n_dimensions, object)
    for (bit_a, plane_a), (bit_b, plane_b) in combinations_with_replacement(
        enumerate(planes), 2
    ):
        counts = np.stack(
            [np.bitwise_count(words & plane_b).sum(axis=1) for words in plane_a]
        )
        if bit_a == bit_b:
            sums += counts.diagonal().astype(object) << bit_a
        products += (counts if bit_a == bit_b else counts + counts.T).astype(
            object
        ) << bit_a + bit_b

    shift = min_values.astype(object)
    return (
        products + np.outer(shift, sums) + np.outer(sums + len(points) * shift, shift)
    )


def _quantize_embedding(grid: QuantizationGrid) -> Column:
    """Quantize ``embedding``, returning null if any value is null, non-finite or out of range."""
    if grid.steps < 1 or abs(grid.offset) >= _GRID_LIMIT:
        raise ValueError(
            "a grid needs at least one step, and an offset of under 61 bits"
        )
    values = col("embedding").cast("array<double>")
    in_range = forall(values, lambda x: F.abs(x * grid.steps) < _GRID_LIMIT)
    return when(
        in_range, transform(values, lambda x: floor(x * grid.steps) + grid.offset)
    )


def _as_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_dimensions)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], n_dimensions: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield _as_matrix(batch["x"][start : start + _ROWS_PER_BLOCK], n_dimensions)


def _prepend_ones_column(points: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the cross products include the row count and column sums."""
    return np.insert(points, 0, 1, axis=1)


def _compute_scatter_matrix(train_df: DataFrame, n_dimensions: int) -> np.ndarray:
    """Compute the exact cross products of all vectors, augmented by `_prepend_ones_column`."""
    partial_sums = train_df.mapInArrow(
        partial(_compute_partial_scatter, n_dimensions=n_dimensions),
        "i BIGINT, j BIGINT, high DECIMAL(38, 0), low DECIMAL(38, 0)",
    )
    scatter = np.zeros((n_dimensions + 1, n_dimensions + 1), object)
    for i, j, high, low in partial_sums.groupBy("i", "j").sum("high", "low").collect():
        scatter[i, j] = scatter[j, i] = int(high) * _CARRY_BASE + int(low)
    return scatter


def _compute_partial_scatter(
    batches: Iterable[pa.RecordBatch], n_dimensions: int
) -> Iterator[pa.RecordBatch]:
    total = sum(
        cross_products(_prepend_ones_column(points))
        for points in _iter_blocks(batches, n_dimensions)
    )
    if np.ndim(total):
        i, j = np.triu_indices(n_dimensions + 1)
        parts = {"high": total[i, j] // _CARRY_BASE, "low": total[i, j] % _CARRY_BASE}
        decimals = {
            name: pa.array(part, pa.decimal128(38)) for name, part in parts.items()
        }
        yield pa.record_batch({"i": i, "j": j} | decimals)


def _fit_from_scatter(
    scatter: np.ndarray, n_components: int, grid: QuantizationGrid
) -> WhiteningModel:
    n, sums = scatter[0, 0], scatter[0, 1:]
    centered = n * scatter[1:, 1:] - np.outer(sums, sums)
    variances, eigenvectors = np.linalg.eigh((centered / n**2).astype(float))
    rank = np.count_nonzero(variances > variances[-1] * len(sums) * np.finfo(float).eps)
    top_indices = np.arange(len(sums))[::-1][: min(rank, n_components)]
    variances = variances[top_indices]
    eigenvectors = eigenvectors[:, top_indices]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(top_indices))]
    )
    explained_ratio = variances / (centered.trace() / n**2)
    return WhiteningModel(
        grid, n, tuple(sums), eigenvectors * signs, variances, explained_ratio
    )


def _identity_error(train_df: DataFrame, model: WhiteningModel) -> float:
    """Whiten the training vectors and return their covariance's maximum deviation from identity."""
    size = len(model.variances) + 1

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for points in _iter_blocks(batches, len(model.sums)):
            whitened = _prepend_ones_column(model.project(points))
            total += whitened.T @ whitened
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    cell_sums = (
        train_df.mapInArrow(compute_moments, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .sum("total")
    )
    means = (
        np.reshape([total for _, total in sorted(cell_sums.collect())], (size, size))
        / model.n
    )
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))
