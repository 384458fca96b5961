"""Performance metrics for each pick after its first mention, computed on daily bars.

A pick's base bar is its ticker's first bar on or after the first mention; picks without one are
dropped. Metrics depend only on the ticker and the base bar, so they are computed once per bar and
then joined to the picks, regardless of how many accounts picked the same ticker. Windows and
arrays hold one ticker's daily bars, so their size is bounded by the number of calendar days.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    get,
    lead,
    least,
    lit,
    posexplode,
    posexplode_outer,
    product,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickertrail.functions.exits import exit_positions
from tickertrail.functions.prices import relative_change
from tickertrail.operators.asof import join_next_day, join_remaining_days
from tickertrail.plans.candles import ticker_day_window
from tickertrail.plans.market import join_by_day, market_index
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import materialize

HORIZONS = (1, 5, 20)
TRADING_DAYS_PER_YEAR = 252
# Daily returns at or beyond these thresholds suggest a stock split or a reverse split.
SPLIT_DROP_THRESHOLD = -0.4
SPLIT_RISE_THRESHOLD = 1.0


def join_base_bar(picks: DataFrame, bar_metrics: DataFrame) -> DataFrame:
    """Join each pick to its base bar in ``bar_metrics``, renaming ``day`` to ``base_day``."""
    return join_next_day(picks, "first_mention_date", bar_metrics).withColumnRenamed(
        "day", "base_day"
    )


def remaining_bars_window(skip: int = 0) -> WindowSpec:
    """Return a window over a ticker's bars from ``skip`` bars after the current one to the last.

    Rows are sorted in descending order so that Spark evaluates an expanding frame in a single pass.
    """
    descending_window = Window.partitionBy("ticker").orderBy(desc("day"))
    return descending_window.rowsBetween(Window.unboundedPreceding, -skip)


def last_bar_value(column_name: str) -> Column:
    """Return the value of a column on the ticker's last bar."""
    return first(column_name).over(remaining_bars_window())


def return_after(n_bars: int) -> Column:
    """Compute the return from this close to the close ``n_bars`` later (earlier if negative)."""
    return relative_change(
        col("close"), lead("close", n_bars).over(ticker_day_window())
    )


def horizon_returns(
    picks: DataFrame, bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each pick's return at each horizon, in bars; null if the series ends earlier."""
    returns = [return_after(n_bars).alias(f"return_{n_bars}") for n_bars in horizons]
    bar_metrics = bars.select(
        "ticker", "day", col("close").alias("base_close"), *returns
    )
    return join_base_bar(picks, bar_metrics)


def peak_and_drawdown(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each pick's peak gain, worst loss and maximum close drawdown since its base bar."""
    forward_window = remaining_bars_window()
    close = col("close")
    peak = F.max(struct("high", -unix_date("day"), "day")).over(forward_window)
    drawdown = (close - F.min("close").over(forward_window)) / close
    bar_metrics = bars.withColumns({"peak": peak, "fall": drawdown}).select(
        "ticker",
        "day",
        relative_change(close, col("peak.high")).alias("peak_gain"),
        col("peak.day").alias("peak_day"),
        relative_change(close, F.min("low").over(forward_window)).alias("worst_loss"),
        F.max("fall").over(forward_window).alias("max_drawdown"),
    )
    return _select_base_metrics(picks, bar_metrics)


def target_or_stop(
    picks: DataFrame, bars: DataFrame, target: float = 0.1, stop: float = -0.1
) -> DataFrame:
    """Determine whether each pick's close hit the ``target`` gain or the ``stop`` loss first."""
    series = col("series")
    exit_indices = exit_positions(series["close"], target, stop)
    exits = (
        bars.groupBy("ticker")
        .agg(sort_array(collect_list(struct("day", "close"))).alias("series"))
        .select("*", posexplode_outer(exit_indices).alias("base", "exit"))
    )
    base_bar = get(series, "base")
    exit_bar = get(series, "exit")
    exit_return = relative_change(base_bar["close"], exit_bar["close"])
    outcome = (
        when(exit_return >= target, "target")
        .when(exit_return <= stop, "stop")
        .otherwise("open")
    )
    bar_metrics = exits.select(
        "ticker",
        base_bar["day"].alias("day"),
        outcome.alias("outcome"),
        exit_bar["day"].alias("exit_day"),
        exit_return.alias("exit_return"),
        (col("exit") - col("base")).alias("bars_held"),
    )
    return _select_base_metrics(picks, bar_metrics)


def risk_profile(
    picks: DataFrame, bars: DataFrame, lookback_bars: int = 20
) -> DataFrame:
    """Compute annualized volatility before and after each base bar, and the reward-to-risk ratio."""
    lookback_window = ticker_day_window().rowsBetween(-lookback_bars, -1)
    forward_window = remaining_bars_window(skip=1)

    def volatility(window: WindowSpec) -> Column:
        return stddev_samp("day_return").over(window) * math.sqrt(TRADING_DAYS_PER_YEAR)

    annualized_return = TRADING_DAYS_PER_YEAR * avg("day_return").over(forward_window)
    has_variance = F.min("day_return").over(forward_window) < F.max("day_return").over(
        forward_window
    )
    bar_metrics = bars.select(
        "ticker",
        "day",
        count("*").over(forward_window).cast("int").alias("n_days"),
        volatility(lookback_window).alias("volatility_before"),
        volatility(forward_window).alias("volatility_after"),
        when(
            has_variance, try_divide(annualized_return, volatility(forward_window))
        ).alias("reward_to_risk"),
    )
    return _select_base_metrics(picks, bar_metrics)


def find_suspected_splits(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Find picks with a split-like jump after the base bar, and their growth with and without it."""
    forward_window = remaining_bars_window(skip=1)
    day_return = col("day_return")
    is_jump = (day_return <= SPLIT_DROP_THRESHOLD) | (
        day_return >= SPLIT_RISE_THRESHOLD
    )
    adjusted_growth = when(is_jump, 1.0).otherwise(1 + day_return)
    bar_metrics = bars.select(
        "ticker",
        "day",
        count_if(is_jump).over(forward_window).cast("int").alias("n_jumps"),
        F.min(when(is_jump, col("day"))).over(forward_window).alias("first_jump_day"),
        (last_bar_value("close") / col("close")).alias("growth"),
        product(adjusted_growth).over(forward_window).alias("growth_without_jumps"),
    )
    # Bars with a later jump form a prefix of the series, so filtering first changes no base bar.
    return _select_base_metrics(picks, bar_metrics.filter(col("n_jumps") > 0))


def excess_returns(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each pick's return to its last bar minus the market return over the same period."""
    bars = materialize(bars.select("ticker", "day", "close", "day_return"))
    bar_metrics = join_by_day(bars, market_index(bars)).select(
        "ticker",
        "day",
        last_bar_value("day").alias("last_day"),
        relative_change(col("close"), last_bar_value("close")).alias("pick_return"),
        relative_change(col("index_level"), last_bar_value("index_level")).alias(
            "market_return"
        ),
    )
    excess = col("pick_return") - col("market_return")
    return (
        join_base_bar(picks, bar_metrics)
        .drop("first_mention_date")
        .withColumn("excess_return", excess)
    )


def event_study(
    picks: DataFrame, bars: DataFrame, bars_before: int = 10, bars_after: int = 20
) -> DataFrame:
    """Compute the mean return across all picks at each offset from the base bar."""
    pick_counts = picks.groupBy("ticker", "first_mention_date").agg(
        count("*").alias("weight")
    )
    event_windows = bars.select(
        "ticker",
        "day",
        "close",
        least(row_number().over(ticker_day_window()) - 1, lit(bars_before)).alias(
            "n_before"
        ),
        collect_list("close")
        .over(ticker_day_window().rowsBetween(-bars_before, bars_after))
        .alias("around"),
    )
    observations = join_base_bar(pick_counts, event_windows).select(
        "weight",
        "close",
        "n_before",
        posexplode("around").alias("position", "other_close"),
    )
    weight = col("weight")
    offset_return = relative_change(col("close"), col("other_close"))
    return observations.groupBy(
        (col("position") - col("n_before")).alias("bar_offset")
    ).agg(
        F.sum(weight).alias("n_picks"),
        (F.sum(weight * offset_return) / F.sum(weight)).alias("mean_return"),
        (F.sum(weight * (offset_return > 0).cast("int")) / F.sum(weight)).alias(
            "share_above"
        ),
    )


def return_paths(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per pick and bar from the base bar onward, with the cumulative return."""
    paths = join_remaining_days(
        picks,
        "first_mention_date",
        bars.select("ticker", "day", "close"),
        days=lambda remaining_bars: remaining_bars["day"],
        closes=lambda remaining_bars: remaining_bars["close"],
    )
    return paths.select(
        "*", posexplode_outer("closes").alias("bar_no", "close")
    ).select(
        *picks.columns,
        get("days", "bar_no").alias("day"),
        "bar_no",
        "close",
        relative_change(get("closes", 0), col("close")).alias("close_delta"),
    )


def _select_base_metrics(picks: DataFrame, bar_metrics: DataFrame) -> DataFrame:
    """Return each pick's key columns with the metrics of its base bar."""
    metric_columns = [
        name for name in bar_metrics.columns if name not in ("ticker", "day")
    ]
    return join_base_bar(picks, bar_metrics).select(*PICK_KEY, *metric_columns)
