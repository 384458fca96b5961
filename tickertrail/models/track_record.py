"""Target encoding of an account's past outcomes.

One coefficient per account would not fit in a model with many millions of accounts, so their
outcomes are stored in a table and passed to the model as two numeric features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tickertrail.operators.joins import salted_join


def track_records(examples: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the number of training examples and the sum of their ``label`` per ``key``."""
    return examples.groupBy(*key).agg(
        count("*").alias("n_past"), F.sum("label").alias("total")
    )


def with_track_record(
    examples: DataFrame,
    label_stats: DataFrame,
    spread_by: Sequence[str],
    shrinkage: float,
    in_training: bool,
) -> DataFrame:
    """Add ``record`` (the key's mean label shrunk towards 0) and ``novelty`` (the shrinkage share).

    A linear model on both features learns a baseline for unseen keys. Training uses leave-one-out
    encoding, excluding each example from its own record to prevent target leakage.
    """
    key = [name for name in label_stats.columns if name not in ("n_past", "total")]
    n_past = zeroifnull("n_past")
    total = zeroifnull("total")
    if in_training:
        n_past, total = n_past - 1, total - col("label")
    features = {
        "record": total / (n_past + shrinkage),
        "novelty": shrinkage / (n_past + shrinkage),
    }
    return salted_join(examples, label_stats, key, spread_by, "left").withColumns(
        features
    )
