"""Cluster tickers by trend, volatility and daily range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tickertrail.functions.prices import finite_or_null
from tickertrail.functions.statistics import varies
from tickertrail.plans.market import MIN_DAYS
from tickertrail.sources.scratch import materialize

N_CLUSTERS = 8
FEATURE_COLUMNS = ["drift", "volatility", "mean_range"]


def compute_ticker_features(bars: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute each ticker's daily log return mean and standard deviation, and mean relative range."""
    log_return = log1p("day_return")
    return (
        bars.filter(col("day_return").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            avg(log_return).alias("drift"),
            stddev_samp(log_return).alias("volatility"),
            avg(F.abs(col("high") - col("low")) / col("close")).alias("mean_range"),
        )
        .filter(col("n_days") >= min_days)
        .drop("n_days")
    )


def cluster_tickers(
    bars: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each ticker's features and ``cluster``, using k-means on the standardized features."""
    features = materialize(compute_ticker_features(bars))
    stats = features.agg(
        count("*").alias("n_tickers"),
        *[
            array(avg(c), when(varies(c), stddev_pop(c))).alias(c)
            for c in FEATURE_COLUMNS
        ],
    ).first()
    if stats.n_tickers == 0:
        return features.withColumn("cluster", lit(0))

    def standardize(col_name: str) -> Column:
        mean, stddev = stats[col_name]
        return zeroifnull(finite_or_null(try_divide(col(col_name) - mean, lit(stddev))))

    scaled = features.withColumn(
        "features", array_to_vector(array(*map(standardize, FEATURE_COLUMNS)))
    )
    estimator = KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster")
    return estimator.fit(scaled).transform(scaled).drop("features")
