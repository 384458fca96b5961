"""Data quality and completeness checks for price data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    exists,
    greatest,
    isnull,
    lag,
    least,
    lit,
    size,
    struct,
    when,
)

from tickertrail.functions.prices import (
    PRICE_COLUMNS,
    all_prices_positive,
    relative_change,
)
from tickertrail.functions.times import utc_day
from tickertrail.operators.joins import salted_join
from tickertrail.plans.candles import (
    deduplicate_candles,
    quoted_days,
    ticker_day_window,
    with_finite_prices,
)
from tickertrail.plans.market import join_by_day, market_calendar
from tickertrail.schemas import CANDLE_KEY
from tickertrail.sources.responses import OK
from tickertrail.sources.scratch import materialize


def validate_responses(decoded_responses: DataFrame) -> DataFrame:
    """Return each response's status, candle count and time range."""
    timestamps = concat(
        array_compact("entries.datetime"), coalesce("odd_times", array())
    )
    n_candles = (
        when(col("status") == OK, array_size(timestamps)).otherwise(0).cast("bigint")
    )
    return decoded_responses.select(
        "response_id",
        "ticker",
        "status",
        n_candles.alias("n_candles"),
        "first_ts",
        "last_ts",
    )


def audit_candle_quality(candles: DataFrame) -> DataFrame:
    """Count the raw feed rows that fail each data quality check, per ticker."""
    has_valid_range = (col("high") == greatest(*PRICE_COLUMNS)) & (
        col("low") == least(*PRICE_COLUMNS)
    )
    defect_conditions = {
        "n_missing_price": exists(array(*PRICE_COLUMNS), isnull),
        "n_not_positive": least(*PRICE_COLUMNS) <= 0,
        "n_inconsistent": all_prices_positive() & ~has_valid_range,
    }
    # Infinite prices are removed first, so infinity is a safe null sentinel for comparing versions.
    prices = [coalesce(price, lit(float("inf"))) for price in PRICE_COLUMNS]
    versions_differ = greatest(*[F.min(price) < F.max(price) for price in prices])
    candle_stats = (
        with_finite_prices(candles)
        .groupBy(*CANDLE_KEY)
        .agg(
            count("*").alias("n_rows"),
            versions_differ.alias("versions_differ"),
            *[
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
    has_timestamp = col("ts").isNotNull()
    return candle_stats.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(has_timestamp, 0).otherwise(col("n_rows"))).alias("n_no_time"),
        F.sum(when(has_timestamp, col("n_rows") - 1).otherwise(0)).alias("n_surplus"),
        count_if(has_timestamp & col("versions_differ")).alias("n_conflicts"),
        *[F.sum(name).alias(name) for name in defect_conditions],
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Find ranges of consecutive market days with no candle within each ticker's series."""
    ticker_days = materialize(quoted_days(candles))
    gaps = join_by_day(ticker_days, market_calendar(ticker_days)).select(
        "ticker",
        lag("day_after").over(ticker_day_window()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(ticker_day_window()) - 1).alias("n_days"),
    )
    return gaps.filter(col("n_days") > 0)


def build_quote_request_plan(picks: DataFrame, candles: DataFrame) -> DataFrame:
    """Summarize the market days to backfill for each mentioned ticker since its earliest pick.

    The collected arrays hold distinct days, so their size is bounded by the number of calendar days.
    """
    ticker_days = materialize(quoted_days(candles))
    market_days = ticker_days.agg(collect_set("day")).scalar()
    required_tickers = picks.groupBy("ticker").agg(
        count("*").alias("n_accounts"), F.min("first_mention_date").alias("needed_from")
    )
    days_by_ticker = ticker_days.groupBy("ticker").agg(
        collect_list("day").alias("quoted")
    )
    unquoted_days = array_except(market_days, coalesce("quoted", array()))
    return (
        required_tickers.join(days_by_ticker, "ticker", "left")
        .withColumn("unquoted", unquoted_days)
        .withColumn(
            "missing", F.filter("unquoted", lambda day: day >= col("needed_from"))
        )
        .select(
            *required_tickers.columns,
            size("missing").cast("bigint").alias("missing_days"),
            array_min("missing").alias("fetch_from"),
        )
    )


def find_stale_results(
    picks: DataFrame, candles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find priced picks whose ticker's series ends before the latest market day, and the days of lag.

    Only candles up to and including ``as_of`` are used. By default, candles dated after the day they
    were fetched are ignored, so that one future-dated candle cannot make every other series stale.
    """
    cutoff_day = lit(as_of) if as_of else utc_day("fetched_at")
    eligible_candles = candles.filter(utc_day("ts") <= cutoff_day)
    last_days = materialize(
        eligible_candles.groupBy("ticker").agg(utc_day(F.max("ts")).alias("last_day"))
    )
    days_stale = datediff(last_days.agg(F.max("last_day")).scalar(), "last_day")
    stale_tickers = last_days.withColumn("days_stale", days_stale).filter(
        col("days_stale") > 0
    )
    return (
        salted_join(picks, stale_tickers, ["ticker"], spread_by=["screen_name"])
        .filter(col("first_mention_date") <= col("last_day"))
        .select(*picks.columns, "last_day", "days_stale")
    )


def compare_sources(feed_candles: DataFrame, fetched_candles: DataFrame) -> DataFrame:
    """Reconcile two raw candle sources, reporting overlap and price mismatches per ticker."""

    def select_prices(candles: DataFrame, alias: str) -> DataFrame:
        return deduplicate_candles(candles).select(
            *CANDLE_KEY, struct(*PRICE_COLUMNS).alias(alias)
        )

    in_feed = col("feed").isNotNull()
    in_fetched = col("fetched").isNotNull()
    close_diff = F.abs(relative_change(col("feed.close"), col("fetched.close")))
    joined = select_prices(feed_candles, "feed").join(
        select_prices(fetched_candles, "fetched"), CANDLE_KEY, "full"
    )
    return joined.groupBy("ticker").agg(
        count_if(~in_fetched).alias("n_feed_only"),
        count_if(~in_feed).alias("n_fetched_only"),
        count_if(in_feed & in_fetched).alias("n_common"),
        count_if(col("feed") != col("fetched")).alias("n_different"),
        F.max(close_diff).alias("max_close_gap"),
    )
