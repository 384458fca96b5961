"""Model accounts as buy-and-hold portfolios that invest one unit in each pick at its base bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    exp,
    flatten,
    get,
    lead,
    lit,
    log,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from tickertrail.operators.asof import join_remaining_days
from tickertrail.plans.candles import ticker_day_window
from tickertrail.plans.market import join_by_day, market_calendar
from tickertrail.plans.picks import join_base_bar, last_bar_value
from tickertrail.sources.scratch import materialize

_NEWTON_ITERATIONS = 20


def portfolio_curve(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each account's portfolio value on every market day from its first base bar onward.

    Missing closes are forward-filled. Each pick is shuffled as one row with an array of its daily
    closes. The arrays are exploded only after partitioning by account, so that they are partially
    aggregated before the next shuffle. Unlike repartitioning, the rebalance hint splits a skewed
    account that is too large for one task.
    """
    bars = materialize(bars.select("ticker", "day", "close"))
    calendar = market_calendar(bars)
    next_bar_day_no = coalesce(
        lead("day_no").over(ticker_day_window()), "n_market_days"
    )
    filled_closes = join_by_day(bars, calendar).select(
        "ticker",
        "day",
        "day_no",
        array_repeat("close", next_bar_day_no - col("day_no")).alias("held"),
    )
    holdings = join_remaining_days(
        picks,
        "first_mention_date",
        filled_closes,
        base_no=lambda remaining_bars: remaining_bars[0]["day_no"],
        closes=lambda remaining_bars: flatten(remaining_bars["held"]),
    )
    positions = (
        holdings.select("screen_name", "base_no", "closes")
        .hint("rebalance", "screen_name")
        .select("*", posexplode_outer("closes").alias("days_held", "close"))
    )
    day_no = (col("base_no") + col("days_held")).alias("day_no")
    curve = positions.groupBy("screen_name", day_no).agg(
        count("*").alias("n_picks"),
        F.sum(col("close") / get("closes", 0)).alias("portfolio_value"),
    )
    dated_curve = join_by_day(curve, calendar, on="day_no")
    return dated_curve.select("screen_name", "day", "n_picks", "portfolio_value")


def compute_money_weighted_return(picks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the constant daily growth rate that yields each account's final portfolio value."""
    bar_metrics = bars.select(
        "ticker",
        "day",
        datediff(last_bar_value("day"), "day").alias("days"),
        (last_bar_value("close") / col("close")).alias("growth"),
    )
    holding_periods = (
        join_base_bar(picks, bar_metrics.filter(col("days") > 0))
        .groupBy("screen_name", "days")
        .agg(count("*").alias("n_picks"), F.sum("growth").alias("value"))
    )
    account_totals = holding_periods.groupBy("screen_name").agg(
        F.sum("n_picks").alias("n_picks"),
        F.sum("value").alias("final_value"),
        # One element per distinct holding period in days, regardless of the number of picks.
        sort_array(collect_list(struct("days", "n_picks"))).alias("ages"),
    )
    daily_growth = _solve_daily_growth_rate(col("ages"), col("final_value")).alias(
        "daily_growth"
    )
    return account_totals.select("screen_name", "n_picks", "final_value", daily_growth)


def _solve_daily_growth_rate(holding_periods: Column, final_value: Column) -> Column:
    """Solve ``sum(n_picks * g ** days) = final_value`` for ``g`` using Newton's method.

    ``holding_periods`` must be sorted by days. The logarithm of the sum is convex, increasing and
    nearly linear in ``log(g)``, so the method converges in a few iterations from any initial guess.
    Terms are scaled by the largest exponential to avoid overflow (the log-sum-exp trick).
    """

    def newton_step(log_rate: Column, _: Column) -> Column:
        dominant_days = element_at(
            holding_periods, when(log_rate > 0, -1).otherwise(1)
        )["days"]

        def add_term(acc: Column, period: Column) -> Column:
            term = period["n_picks"] * exp((period["days"] - dominant_days) * log_rate)
            return array(acc[0] + term, acc[1] + term * period["days"])

        def update_rate(acc: Column) -> Column:
            residual = log(acc[0]) + dominant_days * log_rate - log(final_value)
            return log_rate - residual * acc[0] / acc[1]

        return aggregate(holding_periods, lit([0.0, 0.0]), add_term, update_rate)

    return exp(
        aggregate(sequence(lit(1), lit(_NEWTON_ITERATIONS)), lit(0.0), newton_step)
    )
