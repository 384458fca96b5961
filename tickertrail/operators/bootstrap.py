"""Bootstrap confidence intervals for the mean of arbitrarily large groups.

Each group is split into chunks that are resampled in separate tasks. Each chunk derives its number
of draws per resample from a seed shared by the group. Together, the chunks therefore make exactly
as many draws, with the same probabilities, as a single task resampling the whole group.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import with_running_aggregates, running_count
from tickertrail.sources.scratch import materialize

RESAMPLES = 1_000
CHUNK_SIZE = 2_048
_NUMBERING_BUCKETS = 1_024
_SUMS_PER_BATCH = 2**17

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_mean(
    df: DataFrame,
    group: str,
    value_col: str,
    min_size: int = 1,
    confidence: float = 0.9,
    resamples: int = RESAMPLES,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``size``, ``mean``, ``ci_low`` and ``ci_high`` per group of ``min_size`` rows or more.

    The rows must be distinct and contain no nulls. The result depends only on their content.
    """
    chunks = materialize(
        _split_into_chunks(materialize(df), group, value_col, min_size, chunk_size)
    )
    is_single_chunk = col("summary.size") <= chunk_size
    complete_sums = _resample_chunks(
        chunks.where(is_single_chunk), group, chunk_size, resamples
    )
    partial_sums = _resample_chunks(
        chunks.where(~is_single_chunk), group, chunk_size, resamples
    )
    totals = complete_sums.unionByName(_merge_chunk_sums(partial_sums, group))

    def mean_at_rank(rank: int) -> Column:
        mean = element_at("sums", rank) / col("summary.size")
        # Clamp to the group's min and max, which floating-point summation error can overshoot.
        return least(greatest(mean, "summary.least"), "summary.greatest")

    tail_rank = max(1, round(resamples * (1 - confidence) / 2))
    return totals.withColumn("sums", sort_array("sums")).select(
        group,
        "summary.size",
        "summary.mean",
        mean_at_rank(tail_rank).alias("ci_low"),
        mean_at_rank(-tail_rank).alias("ci_high"),
    )


def _split_into_chunks(
    df: DataFrame, group: str, value_col: str, min_size: int, chunk_size: int
) -> DataFrame:
    """Split each group into sorted ``values`` arrays of ``chunk_size``; the last may be shorter."""
    summary = struct(
        count("*").alias("size"),
        avg(value_col).alias("mean"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    summaries = df.groupBy(group).agg(summary.alias("summary"))
    numbered = with_running_aggregates(
        df,
        group=[group],
        bucket=pmod(F.hash(*df.columns), lit(_NUMBERING_BUCKETS)),
        order=df.columns,
        position=running_count(),
    )
    chunks = numbered.groupBy(
        group, floor(col("position") / chunk_size).alias("chunk_no")
    ).agg(sort_array(collect_list(value_col)).alias("values"))
    eligible_groups = summaries.where(col("summary.size") >= min_size)
    return salted_join(chunks, eligible_groups, [group], spread_by=["chunk_no"])


def _resample_chunks(
    chunks: DataFrame, group: str, chunk_size: int, resamples: int
) -> DataFrame:
    """Return each chunk's group, summary and ``sums``, an array with one sum per resample.

    The sums of a small chunk take far more space than its values, so output batches are limited to
    about one megabyte regardless of the number of chunks in the input batch.
    """
    chunks_per_batch = max(1, _SUMS_PER_BATCH // resamples)

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunks_per_batch):
                groups, summaries, payloads = batch.slice(
                    start, chunks_per_batch
                ).columns
                sums = [_chunk_sums(chunk, chunk_size, resamples) for chunk in payloads]
                columns = [groups, summaries, pa.array(sums, from_pandas=True)]
                yield pa.record_batch(columns, names=[group, "summary", "sums"])

    payload = struct(
        xxhash64(group).alias("seed"), "summary.size", "chunk_no", "values"
    )
    schema = chunks.select(
        group, "summary", lit(None).cast("array<double>").alias("sums")
    ).schema
    return chunks.select(group, "summary", payload.alias("_task")).mapInArrow(
        resample_batches, schema
    )


def _merge_chunk_sums(partial_sums: DataFrame, group: str) -> DataFrame:
    """Merge the partial sums of each group's chunks into one total per resample."""
    return (
        partial_sums.select(
            group, "summary", posexplode_outer("sums").alias("resample", "sum")
        )
        .groupBy(group, "resample")
        .agg(first("summary").alias("summary"), F.sum("sum").alias("sum"))
        .groupBy(group)
        .agg(first("summary").alias("summary"), collect_list("sum").alias("sums"))
    )


def _chunk_sums(chunk: pa.StructScalar, chunk_size: int, resamples: int) -> np.ndarray:
    """Return the sum of the values drawn from this chunk for each resample."""
    seed = chunk["seed"].as_py() % 2**64
    chunk_index = chunk["chunk_no"].as_py()
    values = chunk["values"].values.to_numpy(zero_copy_only=False)
    n_draws = _count_chunk_draws(
        seed, chunk["size"].as_py(), chunk_index, chunk_size, resamples
    )
    samples = np.random.default_rng([seed, chunk_index]).choice(values, n_draws.sum())
    return np.bincount(
        np.repeat(np.arange(resamples), n_draws), samples, minlength=resamples
    )


def _count_chunk_draws(
    seed: int, size: int, chunk_index: int, chunk_size: int, resamples: int
) -> np.ndarray:
    """Count the chunk's draws per resample by repeatedly bisecting with binomial splits."""
    n_draws = np.full(resamples, size)
    start, end = 0, math.ceil(size / chunk_size)
    while end - start > 1:
        mid = (start + end) // 2
        p_left = (
            (mid - start)
            * chunk_size
            / (min(end * chunk_size, size) - start * chunk_size)
        )
        n_left = np.random.default_rng([seed, start, end]).binomial(n_draws, p_left)
        if chunk_index < mid:
            n_draws, end = n_left, mid
        else:
            n_draws, start = n_draws - n_left, mid
    return n_draws
