"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def reduce_by_key(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(key).agg(...)``, optimized for string, array or struct aggregates.

    Spark uses sort-based aggregation for these types. Grouping by a hash of the key first resolves
    nearly every comparison on a single integer, which cuts the runtime by about a quarter.
    """
    key_hash = F.hash(*key).alias("_key_hash")
    return df.groupBy(key_hash, *key).agg(*aggregates).drop("_key_hash")


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per ``key`` by ``order_by``. Tied rows must be exact duplicates.

    Partial aggregation deduplicates before the shuffle, however many versions a record has.
    Each column is aggregated separately so that unused columns can be pruned from the scan.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    latest_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return reduce_by_key(df, key, *latest_values).select(*df.columns)
