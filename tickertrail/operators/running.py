"""Running aggregates, ranks and top-N rows within arbitrarily large groups.

A standard window sorts a whole group in one task. Here each group is split into consecutive
buckets, and a window over a row's own bucket is combined with the earlier buckets' partial
aggregates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    zeroifnull,
)

_TOP_N_SALTS = 256


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_count() -> RunningAggregate:
    """Return the number of preceding rows."""
    return running_sum(lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum ``value`` over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    **results: RunningAggregate,
) -> DataFrame:
    """Add a column per keyword, aggregating the rows before the current one in its ``group``.

    Rows are ordered by ``bucket``, then by ``order``. Neither the group columns nor the bucket may
    be null. Choose a bucket that keeps both the rows per bucket and the buckets per group modest,
    such as a timestamp truncated to the hour.
    """
    # A non-nullable bucket keeps both plans of ``df`` identical, so it is computed only once.
    bucketed = df.withColumn("_bucket", bucket).fillna(0, ["_bucket"])
    bucket_aggs = bucketed.groupBy(*group, "_bucket").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in results.items()]
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*group).orderBy("_bucket").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(*frame)
    )

    prefix_cols, result_cols = {}, {}
    for name, spec in results.items():
        prefix_cols[f"_carried_{name}"] = spec.aggregate(col(name)).over(
            preceding_buckets
        )
        within_bucket = spec.aggregate(spec.value).over(preceding_rows)
        result_cols[name] = spec.combine(col(f"_carried_{name}"), within_bucket)

    prefix_aggs = bucket_aggs.withColumns(prefix_cols).drop(*results)
    joined = bucketed.join(prefix_aggs, [*group, "_bucket"])
    return joined.withColumns(result_cols).select(*df.columns, *results)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a small limit map-side, before the shuffle. It does not do so for a larger one, so
    in that case each group is first salted by a hash of the row and limited per salt.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        salt = pmod(F.hash(*df.columns), lit(_TOP_N_SALTS))
        df = _rank_and_limit(df, [*group, salt], order, limit)
    return _rank_and_limit(df, group, order, limit)


def _rank_and_limit(
    df: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= limit)
