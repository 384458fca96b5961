"""Queries for the performance of individual picks."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.plans import picks, returns
from tickertrail.plans.mentions import first_post_times
from tickertrail.queries.posts import (
    FIRST_POST_TIMES_SQL,
    PICKS_SQL,
    TICKER_MENTIONS_SQL,
)
from tickertrail.queries.prices import (
    CURRENT_CANDLES_SQL,
    DAILY_BARS_SQL,
    MARKET_INDEX_SQL,
)

# Join each pick to all daily bars for its ticker. ``step`` is the offset from the base bar (the
# first on or after the first mention date), and ``gain`` is the return relative to its close.
PICK_BARS_SQL = f"""
    WITH bars AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day) AS nth
        FROM ({DAILY_BARS_SQL})
    ), bases AS (
        SELECT screen_name, ticker, first_mention_date, min(day) AS base_day,
               arg_min(close, day) AS base_close, min(nth) AS base_nth
        FROM ({PICKS_SQL}) JOIN bars USING (ticker) WHERE day >= first_mention_date GROUP BY ALL
    )
    SELECT *, (nth - base_nth)::INT AS step, (close - base_close) / base_close AS gain
    FROM bases JOIN bars USING (ticker)
"""


def returns_from_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns achievable by a follower entering at the first price after the post."""
    data = Dataset(spark, data_dir)
    return returns.returns_from_post_time(first_post_times(data.posts), data.candles)


RETURNS_FROM_POST_TIME_SQL = f"""
    SELECT screen_name, ticker, first_posted_at, min(ts) AS entry_ts,
           arg_min_null(open, ts) AS entry_price, arg_max_null(close, ts) AS last_close,
           (last_close - entry_price) / nullif(entry_price, 0) AS pick_return
    FROM ({FIRST_POST_TIMES_SQL}) JOIN ({CURRENT_CANDLES_SQL}) USING (ticker)
    WHERE ts >= first_posted_at GROUP BY screen_name, ticker, first_posted_at
"""


def price_at_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every mention, not just the first, to the latest price at posting time."""
    data = Dataset(spark, data_dir)
    return returns.price_at_mention(data.mentions, data.candles)


PRICE_AT_MENTION_SQL = f"""
    SELECT screen_name, m.ticker, posted_at, ts AS candle_ts, open AS price,
           (epoch_us(posted_at) - epoch_us(ts)) // 1000000 AS age_seconds
    FROM ({TICKER_MENTIONS_SQL}) m
    ASOF LEFT JOIN ({CURRENT_CANDLES_SQL}) c ON m.ticker = c.ticker AND posted_at >= ts
"""


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns after 1, 5 and 20 trading days, so picks of any age are comparable."""
    data = Dataset(spark, data_dir)
    return picks.horizon_returns(data.picks, data.bars)


HORIZON_RETURNS_SQL = f"""
    SELECT screen_name, ticker, first_mention_date, base_day, base_close,
           max(gain) FILTER (step = 1) AS return_1, max(gain) FILTER (step = 5) AS return_5,
           max(gain) FILTER (step = 20) AS return_20
    FROM ({PICK_BARS_SQL}) GROUP BY ALL
"""


def peak_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pick's peak gain, worst loss and max drawdown, which total return omits."""
    data = Dataset(spark, data_dir)
    return picks.peak_and_drawdown(data.picks, data.bars)


PEAK_AND_DRAWDOWN_SQL = f"""
    SELECT screen_name, ticker, (max(high) - base_close) / base_close AS peak_gain,
           first(day ORDER BY high DESC, day) AS peak_day,
           (min(low) - base_close) / base_close AS worst_loss,
           max((top - close) / top) AS max_drawdown
    FROM (
        SELECT *, max(close) OVER (PARTITION BY screen_name, ticker ORDER BY day) AS top
        FROM ({PICK_BARS_SQL}) WHERE step >= 0
    )
    GROUP BY screen_name, ticker, base_close
"""


def target_or_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pick first hit a 10% target or 10% stop loss, and its holding period."""
    data = Dataset(spark, data_dir)
    return picks.target_or_stop(data.picks, data.bars)


TARGET_OR_STOP_SQL = f"""
    SELECT screen_name, ticker,
           if(gain >= 0.1, 'target', if(gain <= -0.1, 'stop', 'open')) AS outcome,
           day AS exit_day, gain AS exit_return, step AS bars_held
    FROM ({PICK_BARS_SQL}) WHERE step >= 0 WINDOW pick AS (PARTITION BY screen_name, ticker)
    QUALIFY step = coalesce(min(step) FILTER (abs(gain) >= 0.1) OVER pick, max(step) OVER pick)
"""


def pick_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility before and after each first mention, and the risk-adjusted return."""
    data = Dataset(spark, data_dir)
    return picks.risk_profile(data.picks, data.bars)


PICK_RISK_PROFILE_SQL = f"""
    SELECT screen_name, ticker, max(step) AS n_days,
           stddev_samp(day_return) FILTER (step BETWEEN -20 AND -1) * sqrt(252)
               AS volatility_before,
           stddev_samp(later) * sqrt(252) AS volatility_after,
           if(min(later) < max(later), 252 * avg(later) / volatility_after, NULL) AS reward_to_risk
    FROM (SELECT *, if(step > 0, day_return, NULL) AS later FROM ({PICK_BARS_SQL}))
    GROUP BY screen_name, ticker
"""


def suspect_split_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find picks whose return includes a price jump that suggests an unadjusted stock split."""
    data = Dataset(spark, data_dir)
    return picks.find_suspected_splits(data.picks, data.bars)


SUSPECT_SPLIT_RETURNS_SQL = f"""
    SELECT screen_name, ticker, (count(*) FILTER (is_jump))::INT AS n_jumps,
           min(day) FILTER (is_jump) AS first_jump_day, arg_max(close / base_close, day) AS growth,
           coalesce(product(1 + day_return) FILTER (NOT is_jump), 1) AS growth_without_jumps
    FROM (SELECT *, day_return <= -0.4 OR day_return >= 1 AS is_jump FROM ({PICK_BARS_SQL}))
    WHERE step > 0 GROUP BY screen_name, ticker HAVING n_jumps > 0
"""


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pick's return minus the market return over the same period."""
    data = Dataset(spark, data_dir)
    return picks.excess_returns(data.picks, data.bars)


EXCESS_RETURNS_SQL = f"""
    SELECT screen_name, ticker, base_day, max(day) AS last_day, arg_max(gain, day) AS pick_return,
           arg_max(index_level, day) / arg_min(index_level, day) - 1 AS market_return,
           pick_return - market_return AS excess_return
    FROM ({PICK_BARS_SQL}) JOIN ({MARKET_INDEX_SQL}) USING (day)
    WHERE step >= 0 GROUP BY screen_name, ticker, base_day
"""


def mention_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean returns around first mentions to test if accounts lead or lag price moves."""
    data = Dataset(spark, data_dir)
    return picks.event_study(data.picks, data.bars)


MENTION_EVENT_STUDY_SQL = f"""
    SELECT step AS bar_offset, count(*) AS n_picks, avg(gain) AS mean_return,
           avg((gain > 0)::INT) AS share_above
    FROM ({PICK_BARS_SQL}) WHERE step BETWEEN -10 AND 20 GROUP BY step
"""
