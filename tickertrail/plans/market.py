"""Market-level analytics: the trading calendar, the market index and per-ticker beta.

The calendar and index have one row per day (at most 366 a year) regardless of input size,
so they are safe to sort in a single partition and to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    product,
    row_number,
)

from tickertrail.functions.statistics import correlation, slope
from tickertrail.sources.scratch import materialize

MIN_DAYS = 20
INDEX_BASE = 100.0


def market_calendar(daily_rows: DataFrame) -> DataFrame:
    """Return the distinct days with a zero-based ``day_no`` and the previous and next market day."""
    day_window = Window.orderBy("day")
    return (
        daily_rows.select("day")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(day_window) - 1,
                "day_before": lag("day").over(day_window),
                "day_after": lead("day").over(day_window),
                "n_market_days": count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )


def join_by_day(df: DataFrame, daily_lookup: DataFrame, on: str = "day") -> DataFrame:
    """Broadcast join ``df`` with a lookup table that has one row per calendar day."""
    return df.join(broadcast(daily_lookup), on)


def market_index(bars: DataFrame) -> DataFrame:
    """Build an equal-weight index by compounding the mean daily return of all tickers from 100."""
    index_returns = bars.groupBy("day").agg(
        count("day_return").alias("n_tickers"),
        coalesce(avg("day_return"), lit(0.0)).alias("index_return"),
    )
    growth = product(1 + col("index_return")).over(Window.orderBy("day"))
    return index_returns.withColumn("index_level", INDEX_BASE * growth)


def market_beta(bars: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least-squares regression of each ticker's daily return on the index return."""
    bars = materialize(bars.select("ticker", "day", "day_return"))
    observations = join_by_day(
        bars.filter(col("day_return").isNotNull()), market_index(bars)
    )
    beta = slope("index_return", "day_return")
    regressions = observations.groupBy("ticker").agg(
        count("*").alias("n_days"),
        beta.alias("beta"),
        (avg("day_return") - beta * avg("index_return")).alias("alpha"),
        F.pow(correlation("index_return", "day_return"), 2).alias("r_squared"),
    )
    return regressions.filter(col("n_days") >= min_days)
