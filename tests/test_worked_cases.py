"""Query tests on small synthetic datasets with hand-computed results, including boundary cases."""

import math
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    make_page,
    post,
    table,
    write_dataset,
)
from tickertrail import schemas
from tickertrail.plans.backtest import backtest_copy_trading
from tickertrail.queries import get_all_queries

QUERIES = get_all_queries()


def jan(day: int) -> date:
    return date(2021, 1, day)


def noon(day: int):
    return at(f"{jan(day)} 12:00")


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    """Write a two-ticker market dataset and return its directory.

    ``A`` doubles on its base day, doubles again, halves, and regains its peak after a weekend.
    ``B`` is first mentioned on a day without a bar, and also has no bars on the Friday and the
    Monday. The index's daily returns are 0, 1, 0.25, 0, -0.5, 1 and 0.1.
    """
    closes = {
        "A": {4: 5, 5: 10, 6: 20, 8: 10, 11: 20},
        "B": {4: 8, 6: 4, 7: 4, 12: 4.4},
    }
    candles = [
        make_candle(ticker, noon(day), close, close, close + 1, close - 1)
        for ticker, close_by_day in closes.items()
        for day, close in close_by_day.items()
    ]
    posts = [post(1, noon(5), ["A", "B"], "x"), post(2, noon(9), ["A"], "y")]
    return write_dataset(
        tmp_path_factory.mktemp("market"), posts=posts, candles=candles
    )


ANNUALIZATION_FACTOR = math.sqrt(252)
EXPECTED_ROWS = {
    "peak_and_drawdown": [
        ("x", "A", 1.1, jan(6), -0.1, 0.5),
        ("x", "B", 0.35, jan(12), -0.25, 0.0),
        ("y", "A", 0.05, jan(11), -0.05, 0.0),
    ],
    "pick_risk_profile": [
        (
            "x",
            "A",
            3,
            None,
            math.sqrt(0.75) * ANNUALIZATION_FACTOR,
            0.5 * ANNUALIZATION_FACTOR / math.sqrt(0.75),
        ),
        (
            "x",
            "B",
            2,
            None,
            math.sqrt(0.005) * ANNUALIZATION_FACTOR,
            0.05 * ANNUALIZATION_FACTOR / math.sqrt(0.005),
        ),
        ("y", "A", 0, math.sqrt(0.75) * ANNUALIZATION_FACTOR, None, None),
    ],
    "suspect_split_returns": [("x", "A", 3, jan(6), 2.0, 1.0)],
    "excess_returns": [
        ("x", "A", jan(5), jan(11), 1.0, 0.25, 0.75),
        ("x", "B", jan(6), jan(12), 0.1, 0.1, 0.0),
        ("y", "A", jan(11), jan(11), 0.0, 0.0, 0.0),
    ],
    "mention_event_study": [
        (-4, 1, -0.75, 0.0),
        (-3, 1, -0.5, 0.0),
        (-2, 1, 0.0, 0.0),
        (-1, 3, 0.0, 1 / 3),
        (0, 3, 0.0, 0.0),
        (1, 2, 0.5, 0.5),
        (2, 2, 0.05, 0.5),
        (3, 1, 1.0, 1.0),
    ],
    "account_portfolio_curve": [
        ("x", jan(5), 1, 1.0),
        ("x", jan(6), 2, 3.0),
        ("x", jan(7), 2, 3.0),
        ("x", jan(8), 2, 2.0),
        ("x", jan(11), 2, 3.0),
        ("x", jan(12), 2, 3.1),
        ("y", jan(11), 1, 1.0),
        ("y", jan(12), 1, 1.0),
    ],
    "candle_gaps": [
        ("A", jan(7), jan(7), 1),
        ("B", jan(5), jan(5), 1),
        ("B", jan(8), jan(11), 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_expected_rows(spark, market, name):
    assert_same_rows(QUERIES[name](spark, market), EXPECTED_ROWS[name])


def test_mention_spike_lookback_is_exactly_fourteen_days(spark, tmp_path):
    mention_counts = {
        "HELD": {1: 29, 15: 10},
        "JUST": {1: 28, 15: 10},
        "PAST": {1: 29, 16: 10},
        "SOON": {14: 10},
        "FEW": {20: 9},
    }
    posts = [
        post(n, noon(day) + timedelta(seconds=n), [ticker], f"user_{n % 3}")
        for ticker, count_by_day in mention_counts.items()
        for day, n_posts in count_by_day.items()
        for n in range(n_posts)
    ]
    candles = [make_candle("JUST", noon(14), 4.0), make_candle("JUST", noon(15), 5.0)]
    data_dir = write_dataset(tmp_path, posts=posts, candles=candles)
    expected = [("JUST", jan(15), 10, 3, 28, 0.25), ("PAST", jan(16), 10, 3, 0, None)]
    assert_same_rows(QUERIES["ticker_mention_spikes"](spark, data_dir), expected)


def test_paging_audit_reports_retried_malformed_and_incomplete_crawls(spark, tmp_path):
    crawls = {
        1: [
            (1, '[{"id":9},{"id":8}]'),
            (2, "["),
            (2, '[{"id":8},{},{"id":7}]'),
            (3, "[]"),
        ],
        2: [(1, '[{"id":9}]'), (2, "<html>"), (4, "[]")],
        3: [(1, '[{"id":9}]')],
    }
    fetches = [
        (crawl_id, *page)
        for crawl_id, crawl_pages in crawls.items()
        for page in crawl_pages
    ]
    pages = [
        make_page(n, body, "x", crawl_id, page_no)
        for n, (crawl_id, page_no, body) in enumerate(fetches)
    ]
    audit_df = QUERIES["timeline_paging_audit"](
        spark, write_dataset(tmp_path, timeline_pages=pages)
    )
    expected = [
        (1, 4, 1, 0, 3, 1, True),
        (2, 3, 1, 2, 1, 0, False),
        (3, 1, 0, 0, 1, 0, False),
    ]
    assert_same_rows(audit_df.drop("screen_name"), expected)


def test_reposts_match_latest_preceding_original(spark, tmp_path):
    originals = {
        1: "buy it",
        2: "buy it now",
        3: "buy it",
        4: "Buy it",
        5: None,
        20: "buy it",
    }
    reposts = {
        "whole": ("RT @src: buy it", 3),
        "unspaced": ("RT @src:buy it now", 2),
        "cut": ("RT @src: buy it n…", 2),
        "all_cut": ("RT @src: …", 4),
        "spaced": ("RT @src:  buy it", None),
        "shorter": ("RT @src: buy", None),
    }
    posts = [
        post(post_id, "unreadable", [], "src", text)
        for post_id, text in originals.items()
    ]
    posts += [
        post(20, noon(4), ["A"], account, text)
        for account, (text, _) in reposts.items()
    ]
    posts += [post(21, noon(4), ["A"], "src", "RT @src: buy it")]
    posts += [
        post(8, noon(3), ["A"], "own"),
        post(9, noon(4), ["A"], "own", "RT @src: buy it"),
    ]
    sources_df = QUERIES["borrowed_pick_sources"](
        spark, write_dataset(tmp_path, posts=posts * 2)
    )
    assert_same_rows(
        sources_df,
        [
            (account, "A", 20, "src", original_id)
            for account, (_, original_id) in reposts.items()
        ],
    )


def test_backtest_counts_track_record_only_from_day_after_maturity(spark):
    closes = {4: 10.0, 5: 20.0, 6: 10.0, 7: 15.0, 8: 12.0}
    returns = [None, 1.0, -0.5, 0.5, -0.2]
    daily_rows = [
        (jan(day), close, day_return)
        for (day, close), day_return in zip(closes.items(), returns)
    ]
    bars_schema = "ticker STRING, day DATE, close DOUBLE, day_return DOUBLE"
    bars_df = table(
        spark, bars_schema, [(ticker, *row) for ticker in "ABCD" for row in daily_rows]
    )
    picks_df = table(
        spark,
        schemas.PICK_SCHEMA,
        [("x", t, jan(day)) for day, t in enumerate("ABCD", 4)],
    )
    backtest_df = backtest_copy_trading(
        picks_df, bars_df, holding_bars=1, min_matured=1
    )
    assert_same_rows(
        backtest_df,
        [
            (jan(4), 0, 0, 0.0, 100.0, 100.0),
            (jan(5), 0, 0, 0.0, 100.0, 200.0),
            (jan(6), 0, 0, 0.0, 100.0, 100.0),
            (jan(7), 1, 1, 0.5, 150.0, 150.0),
            (jan(8), 0, 0, 0.0, 150.0, 120.0),
        ],
    )


def test_future_dated_candle_does_not_mark_other_tickers_stale(spark, tmp_path):
    candle_times = {
        "A": [noon(4), noon(8)],
        "B": [noon(4), noon(6)],
        "C": [noon(7), at("2031-01-01")],
    }
    candles = [
        make_candle(ticker, ts, 1.0)
        for ticker, timestamps in candle_times.items()
        for ts in timestamps
    ]
    data_dir = write_dataset(
        tmp_path, posts=[post(1, noon(4), ["A", "B"], "x")], candles=candles
    )
    assert_same_rows(
        QUERIES["stale_returns"](spark, data_dir), [("x", "B", jan(4), jan(6), 2)]
    )
    as_of_df = QUERIES["stale_returns"](spark, data_dir, as_of=jan(7))
    assert_same_rows(
        as_of_df, [("x", "A", jan(4), jan(4), 3), ("x", "B", jan(4), jan(6), 1)]
    )
