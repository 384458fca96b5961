"""Exact medians of groups that are too large to fit in a single task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, median, percentile_approx

from tickertrail.operators.joins import salted_join

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, group: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return one row per group with the exact ``median`` of the non-null values in ``value_col``.

    Spark's ``median`` keeps every distinct value of a group in memory. To avoid this, a quantile
    sketch first finds bounds guaranteed to contain the median, and all values are clamped to them.
    This preserves the median while leaving only a small number of distinct values.
    """
    margin = min(0.5, 3 / accuracy)
    non_null = df.filter(col(value_col).isNotNull())
    bounds = non_null.groupBy(*group).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bounds"
        )
    )
    clamped = least(greatest(value_col, col("_bounds")[0]), col("_bounds")[1])
    with_bounds = salted_join(non_null, bounds, group, spread_by=df.columns)
    return with_bounds.groupBy(*group).agg(median(clamped).alias("median"))
