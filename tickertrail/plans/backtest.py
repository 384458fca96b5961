"""Backtest copy trading of accounts with a good track record, without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    getbit,
    inline,
    lead,
    lit,
    pmod,
    product,
    struct,
    unix_date,
    when,
)

from tickertrail.operators.joins import salted_join
from tickertrail.plans.candles import DAY_KEY, ticker_day_window
from tickertrail.plans.market import INDEX_BASE, market_index
from tickertrail.plans.picks import join_base_bar, return_after
from tickertrail.sources.scratch import materialize

HOLDING_BARS = 20
MIN_MATURED = 5
MIN_WIN_PERCENT = 60
_DAYS_PER_MASK = 64


def backtest_copy_trading(
    picks: DataFrame,
    bars: DataFrame,
    holding_bars: int = HOLDING_BARS,
    min_matured: int = MIN_MATURED,
    min_win_percent: int = MIN_WIN_PERCENT,
) -> DataFrame:
    """Compute open positions, mean return, and strategy and index levels per market day.

    A pick matures ``holding_bars`` after its base bar. It is held for that period if, before its
    base day, its account had ``min_matured`` matured picks and a win rate of ``min_win_percent``.
    """
    bars = materialize(bars.select("ticker", "day", "close", "day_return"))
    outcomes = bars.select(
        "ticker",
        "day",
        lead("day", holding_bars).over(ticker_day_window()).alias("matured_on"),
        (return_after(holding_bars) > 0).alias("won"),
    )
    pick_outcomes = materialize(join_base_bar(picks, outcomes))
    qualifying_days = _find_qualifying_days(pick_outcomes, min_matured, min_win_percent)
    copied_picks = salted_join(
        pick_outcomes,
        qualifying_days,
        ["screen_name", "base_day"],
        ["ticker"],
        "left_semi",
    )
    copied_picks = materialize(copied_picks.select("screen_name", "ticker", "base_day"))

    ledger = materialize(_build_position_ledger(copied_picks, bars, holding_bars))
    daily_stats = (
        _aggregate_daily_positions(ledger)
        .join(_count_daily_accounts(copied_picks, ledger), "day")
        .select("day", "n_positions", "n_accounts", "strategy_return")
    )
    growth = product(1 + col("strategy_return")).over(Window.orderBy("day"))
    strategy_level = (INDEX_BASE * growth).alias("strategy_level")
    all_days = (
        market_index(bars)
        .join(daily_stats, "day", "left")
        .fillna(0, daily_stats.columns[1:])
    )
    return all_days.select(*daily_stats.columns, strategy_level, "index_level")


def _find_qualifying_days(
    pick_outcomes: DataFrame, min_matured: int, min_win_percent: int
) -> DataFrame:
    """Return the distinct (account, day) pairs where the prior track record meets both thresholds."""
    entry_event = struct(col("base_day").alias("day"), lit(None).alias("won"))
    maturity_event = struct(col("matured_on").alias("day"), "won")
    prior_window = Window.partitionBy("screen_name").orderBy("day")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    track_records = (
        pick_outcomes.select("screen_name", inline(array(entry_event, maturity_event)))
        .filter(col("day").isNotNull())
        .groupBy("screen_name", "day")
        .agg(count("won").alias("n_matured"), count_if("won").alias("n_won"))
        .withColumns(
            {name: F.sum(name).over(prior_window) for name in ("n_matured", "n_won")}
        )
    )
    n_matured = col("n_matured")
    is_qualified = (n_matured >= min_matured) & (
        100 * col("n_won") >= min_win_percent * n_matured
    )
    return track_records.filter(is_qualified).select(
        "screen_name", col("day").alias("base_day")
    )


def _build_position_ledger(
    copied_picks: DataFrame, bars: DataFrame, holding_bars: int
) -> DataFrame:
    """Return bars with open positions (``n_held``) or new purchases (``days_to_hold``).

    Picks are pre-aggregated before the union with bars, so a ticker has at most two rows per day.
    """
    purchases = copied_picks.groupBy("ticker", col("base_day").alias("day")).agg(
        count("ticker").alias("n_bought")
    )
    is_bought = col("n_bought") > 0
    n_held = F.sum("n_bought").over(ticker_day_window().rowsBetween(-holding_bars, -1))
    holding_days = collect_list("day").over(
        ticker_day_window().rowsBetween(1, holding_bars)
    )
    return (
        bars.unionByName(purchases, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy(*DAY_KEY)
        .agg(
            F.max("day_return").alias("day_return"), F.max("n_bought").alias("n_bought")
        )
        .withColumns({"n_held": n_held, "days_to_hold": when(is_bought, holding_days)})
        .filter(is_bought | (col("n_held") > 0))
        .select(*DAY_KEY, "day_return", "n_held", "days_to_hold")
    )


def _aggregate_daily_positions(ledger: DataFrame) -> DataFrame:
    """Compute each day's open position count and mean return, weighting bars by position count."""
    n_held = col("n_held")
    day_return = col("day_return")
    mean_return = F.sum(n_held * day_return) / F.sum(
        when(day_return.isNotNull(), n_held)
    )
    by_day = ledger.filter(n_held > 0).groupBy("day")
    return by_day.agg(
        F.sum(n_held).alias("n_positions"), mean_return.alias("strategy_return")
    )


def _count_daily_accounts(copied_picks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the exact number of distinct accounts with an open position on each day.

    Holding days are shuffled as a bitmask (``mask``) of offsets from ``start``. Masks are exploded
    into rows only after merging per account, and are partially aggregated before the next shuffle.
    """
    offset = pmod(unix_date("day"), lit(_DAYS_PER_MASK))
    day_bit = call_function("shiftleft", lit(1).cast("long"), offset)
    holding_masks = (
        ledger.withColumnRenamed("day", "base_day")
        .withColumn("day", explode("days_to_hold"))
        .groupBy("ticker", "base_day", date_sub("day", offset).alias("start"))
        .agg(bit_or(day_bit).alias("mask"))
    )
    return (
        salted_join(
            copied_picks,
            holding_masks,
            ["ticker", "base_day"],
            spread_by=["screen_name"],
        )
        .groupBy("screen_name", "start")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("offset", explode(lit(list(range(_DAYS_PER_MASK)))))
        .filter(getbit("mask", "offset") == 1)
        .groupBy(date_add("start", "offset").alias("day"))
        .agg(count("*").alias("n_accounts"))
    )
