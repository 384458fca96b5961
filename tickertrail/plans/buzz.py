"""Ticker mention volume and its relationship to price returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    lead,
    posexplode,
    unix_date,
    zeroifnull,
)

from tickertrail.functions.statistics import correlation
from tickertrail.plans.candles import DAY_KEY, ticker_day_window
from tickertrail.plans.market import MIN_DAYS
from tickertrail.sources.scratch import materialize


def daily_mention_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions and distinct accounts per ticker and UTC day."""
    return mentions.groupBy("ticker", col("mention_date").alias("day")).agg(
        count("*").alias("n_mentions"),
        count_distinct("screen_name").alias("n_accounts"),
    )


def mention_spikes(
    mentions: DataFrame,
    bars: DataFrame,
    min_mentions: int = 10,
    factor: int = 5,
    lookback_days: int = 14,
) -> DataFrame:
    """Find days when a ticker's mentions reach ``factor`` times its ``lookback_days`` average.

    Days at the start of the data without a full lookback window are excluded.
    """
    daily_counts = materialize(daily_mention_counts(mentions))
    first_day = daily_counts.agg(F.min("day")).scalar()
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    n_mentions = col("n_mentions")
    spikes = daily_counts.withColumn(
        "prior_mentions", zeroifnull(F.sum(n_mentions).over(lookback_window))
    ).filter(
        (n_mentions >= min_mentions)
        & (lookback_days * n_mentions >= factor * col("prior_mentions"))
        & (datediff("day", first_day) >= lookback_days)
    )
    return spikes.join(bars.select(*DAY_KEY, "day_return"), DAY_KEY, "left")


def buzz_return_correlation(
    mentions: DataFrame, bars: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Correlate each ticker's daily mentions with the previous, same and next bar's return."""
    shifted_returns = [
        lead("day_return", offset).over(ticker_day_window()) for offset in (-1, 0, 1)
    ]
    observations = (
        bars.select(*DAY_KEY, array(*shifted_returns).alias("returns"))
        .join(daily_mention_counts(mentions), DAY_KEY, "left")
        .select(
            "ticker",
            zeroifnull("n_mentions").alias("buzz"),
            posexplode("returns").alias("position", "day_return"),
        )
        .filter(col("day_return").isNotNull())
    )
    return (
        observations.groupBy("ticker", (col("position") - 1).alias("bar_offset"))
        .agg(
            count("*").alias("n_days"),
            correlation("buzz", "day_return").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )
