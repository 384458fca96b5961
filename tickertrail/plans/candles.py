"""Clean, deduplicate and resample the raw price feed into series and daily bars.

Candles per ticker are unbounded, so they are only aggregated or sorted within one-second partitions.
Windows partitioned by ticker alone are reserved for daily data, with at most one row per day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    inline,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from tickertrail.functions.prices import (
    CANDLE_TYPE,
    PRICE_COLUMNS,
    all_prices_positive,
    candle_struct,
    finite_or_null,
    negate_candle_timestamp,
    price_deltas,
    relative_change,
)
from tickertrail.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_start,
    utc_day,
)
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import with_running_aggregates, running_sum
from tickertrail.operators.versions import reduce_by_key
from tickertrail.schemas import CANDLE_KEY

DAY_KEY = ["ticker", "day"]
DAY_ENDPOINTS_SCHEMA = (
    f"ticker STRING, day DATE, earliest {CANDLE_TYPE}, latest {CANDLE_TYPE}"
)
_SECOND_KEY = ["ticker", "second"]


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending day."""
    return Window.partitionBy("ticker").orderBy("day")


def with_finite_prices(candles: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices in raw candles with null."""
    return candles.withColumns(
        {price: finite_or_null(col(price)) for price in PRICE_COLUMNS}
    )


def clean_candles(candles: DataFrame) -> DataFrame:
    """Drop raw candles with a null timestamp and replace non-finite prices with null."""
    return with_finite_prices(candles.filter(col("ts").isNotNull()))


def deduplicate_candles(candles: DataFrame) -> DataFrame:
    """Keep the last fetched candle per ticker and timestamp, breaking ties by highest prices."""
    latest_version = F.max(struct("fetched_at", *PRICE_COLUMNS)).alias("version")
    deduplicated = reduce_by_key(clean_candles(candles), CANDLE_KEY, latest_version)
    return deduplicated.select(
        *CANDLE_KEY, *[f"version.{name}" for name in (*PRICE_COLUMNS, "fetched_at")]
    )


def candles_since(picks: DataFrame, candles: DataFrame) -> DataFrame:
    """Return each picked ticker's candles, starting at UTC midnight of its earliest pick date."""
    start_dates = picks.groupBy("ticker").agg(
        F.min("first_mention_date").alias("start")
    )
    picked_candles = salted_join(candles, start_dates, ["ticker"], spread_by=["ts"])
    return picked_candles.filter(utc_day("ts") >= col("start")).drop("start")


def rank_by_recency(deduplicated_candles: DataFrame) -> DataFrame:
    """Rank each ticker's deduplicated candles by recency as ``place``, where 1 is the newest.

    Candles are sorted only within each second, then offset by a running total of per-second counts.
    """
    df = deduplicated_candles.withColumn("second", unix_seconds("ts"))
    rank_offsets = with_running_aggregates(
        df.groupBy(*_SECOND_KEY).count(),
        group=["ticker"],
        bucket=-floor(col("second") / SECONDS_PER_DAY),
        order=[desc("second")],
        n_newer=running_sum(col("count")),
    )
    per_second_window = Window.partitionBy(*_SECOND_KEY).orderBy(desc("ts"))
    rank = col("n_newer") + row_number().over(per_second_window)
    return df.join(rank_offsets, _SECOND_KEY).select(
        *CANDLE_KEY, *PRICE_COLUMNS, rank.alias("place")
    )


def endpoints_by_second(candles: DataFrame) -> DataFrame:
    """Return the first and last deduplicated candle per ticker and second, one row per candle.

    Post timestamps have one-second precision, so no other candle can be the nearest to a post.
    Partial aggregation reduces a ticker to at most 7,200 candles per hour before the shuffle.
    """
    df = clean_candles(candles).withColumn("second", unix_seconds("ts"))
    endpoints = reduce_by_key(
        df, _SECOND_KEY, *endpoint_aggregates(candle_struct(), candle_struct())
    )
    is_single_candle = col("earliest.ts") == col("latest.ts")
    distinct_endpoints = when(is_single_candle, array("latest")).otherwise(
        array("earliest", "latest")
    )
    return endpoints.select("ticker", inline(distinct_endpoints))


def series_endpoints(candles: DataFrame) -> DataFrame:
    """Summarize each ticker's first and last candle and the change in each price between them."""

    def aggregate_endpoint(agg_func: Callable[[str, str], Column]) -> Column:
        return struct(
            *[agg_func(name, "ts").alias(name) for name in ("ts", *PRICE_COLUMNS)]
        )

    endpoints = (
        deduplicate_candles(candles)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_candles"),
            aggregate_endpoint(min_by).alias("earliest"),
            aggregate_endpoint(max_by).alias("latest"),
        )
    )
    return endpoints.select(
        "ticker",
        "n_candles",
        col("earliest.ts").alias("first_ts"),
        col("latest.ts").alias("last_ts"),
        col("earliest.close").alias("first_close"),
        col("latest.close").alias("last_close"),
        *price_deltas(col("earliest"), col("latest")),
    )


def day_ends(candles: DataFrame) -> DataFrame:
    """Return the ``earliest`` and ``latest`` candle per ticker and UTC day.

    Returns between two days depend only on these candles. Corrections are resolved in the same
    aggregation, so the raw feed is reduced to daily rows before the shuffle.
    """
    df = clean_candles(candles).withColumn("day", utc_day("ts"))
    return _endpoints_by_day(df, candle_struct(), candle_struct())


def merge_day_ends(ends: DataFrame) -> DataFrame:
    """Merge the `day_ends` of multiple batches into one row per ticker and day."""
    return _endpoints_by_day(ends, col("earliest"), col("latest"))


def endpoint_aggregates(earliest: Column, latest: Column) -> list[Column]:
    """Build aggregates for the ``earliest`` and ``latest`` candle, each in its newest version."""
    first_candle = negate_candle_timestamp(F.max(negate_candle_timestamp(earliest)))
    return [first_candle.alias("earliest"), F.max(latest).alias("latest")]


def daily_bars(candles: DataFrame) -> DataFrame:
    """Resample candles with all-positive prices to UTC daily bars with close-to-close returns."""
    valid_candles = deduplicate_candles(candles).filter(all_prices_positive())
    bars = _resample(valid_candles, utc_day("ts").alias("day"))
    previous_close = lag("close").over(ticker_day_window())
    return bars.withColumn("day_return", relative_change(previous_close, col("close")))


def hourly_bars(candles: DataFrame) -> DataFrame:
    """Resample deduplicated candles to one bar per ticker and UTC hour, with no price filter."""
    return _resample(
        deduplicate_candles(candles),
        period_start("ts", SECONDS_PER_HOUR).alias("hour_start"),
    )


def quoted_days(candles: DataFrame) -> DataFrame:
    """Return the distinct UTC days on which each ticker has a candle, with no price filter."""
    timestamped_candles = candles.filter(col("ts").isNotNull())
    return timestamped_candles.select("ticker", utc_day("ts").alias("day")).distinct()


def _endpoints_by_day(df: DataFrame, earliest: Column, latest: Column) -> DataFrame:
    return reduce_by_key(df, DAY_KEY, *endpoint_aggregates(earliest, latest))


def _resample(deduplicated_candles: DataFrame, period: Column) -> DataFrame:
    return deduplicated_candles.groupBy("ticker", period).agg(
        min_by("open", "ts").alias("open"),
        max_by("close", "ts").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        count("*").alias("n_candles"),
    )
