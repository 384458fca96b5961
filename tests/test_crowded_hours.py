"""Test that downsampling or splitting a skewed ticker-hour of candles does not change results."""

import random
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, at, make_candle, make_input_df, table
from tickertrail.plans import returns
from tickertrail.plans.candles import (
    deduplicate_candles,
    rank_by_recency,
    endpoints_by_second,
)

# The epoch is a second, hour and day boundary, and timestamps change sign there.
EPOCH = at("1970-01-01")
OFFSET_SECONDS = [-3, -2, -1, 0, 2, 3]
POST_TIMES = [EPOCH + timedelta(seconds=second) for second in range(-6, 6)]


@pytest.fixture(scope="module")
def prices() -> dict:
    """Return prices by timestamp, oldest first. Only even seconds have a candle at microsecond 0."""
    rng = random.Random(0)
    timestamps = [
        EPOCH + timedelta(seconds=second, microseconds=micros)
        for second in OFFSET_SECONDS
        for micros in [second % 2, *rng.sample(range(2, 10**6), 500)]
    ]
    return {ts: rng.uniform(1, 9) for ts in sorted(timestamps)}


@pytest.fixture(scope="module")
def feed(spark, prices):
    rows = [make_candle("HOT", ts, price) for ts, price in prices.items()]
    rows += [make_candle("HOT", ts, 99.0, fetched_at=EPOCH) for ts in prices]
    return make_input_df(spark, "candles", rows)


def test_keeps_first_and_last_candle_per_second(feed, prices):
    by_second = {}
    for ts in prices:
        by_second.setdefault(ts.replace(microsecond=0), []).append(ts)
    expected = [
        (ts, prices[ts]) for group in by_second.values() for ts in (group[0], group[-1])
    ]
    assert_same_rows(endpoints_by_second(feed).select("ts", "open"), expected)


def test_as_of_joins_match_full_series_lookup(spark, feed, prices):
    schema = "screen_name STRING, ticker STRING, posted_at TIMESTAMP"
    mentions_df = table(spark, schema, [("a", "HOT", time) for time in POST_TIMES])

    def find_nearest(agg_fn, predicate):
        matches = [
            agg_fn((ts for ts in prices if predicate(ts, time)), default=None)
            for time in POST_TIMES
        ]
        return [(time, ts, prices.get(ts)) for time, ts in zip(POST_TIMES, matches)]

    columns = ["posted_at", "candle_ts", "price"]
    one_second = timedelta(seconds=1)
    before_df = returns.price_at_mention(mentions_df, feed).select(*columns)
    assert_same_rows(before_df, find_nearest(max, lambda ts, time: ts <= time))
    after_df = returns.get_price_after_mention(mentions_df, feed, 1).select(*columns)
    assert_same_rows(
        after_df, find_nearest(min, lambda ts, time: time <= ts <= time + one_second)
    )

    first_mentions_df = mentions_df.withColumnRenamed("posted_at", "first_posted_at")
    returns_df = returns.returns_from_post_time(first_mentions_df, feed)
    next_candles = find_nearest(min, lambda ts, time: ts >= time)
    assert_same_rows(
        returns_df.select("first_posted_at", "entry_ts", "entry_price", "last_close"),
        [(*row, prices[max(prices)]) for row in next_candles if row[1]],
    )


def test_recency_ranks_are_consecutive_across_seconds_and_days(feed, prices):
    ranked_df = rank_by_recency(deduplicate_candles(feed)).select("place", "ts")
    assert_same_rows(ranked_df, list(enumerate(reversed(prices), 1)))
