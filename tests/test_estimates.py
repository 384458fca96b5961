"""Test approximate and iterative queries against exact reference values computed locally."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, exp, floor, lit, pmod

from tests.support import assert_same_rows, at, to_sorted_rows, run_sql, table
from tickertrail import schemas
from tickertrail.plans import portfolios, sketches
from tickertrail.queries import accounts, tickers
from tickertrail.queries.picks import PICK_BARS_SQL
from tickertrail.queries.posts import CURRENT_POSTS_SQL, TICKER_MENTIONS_SQL


@pytest.fixture(params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_synthetic_posts(spark, n_posts, account_col, ticker_col):
    return spark.range(n_posts).select(
        account_col.cast("string").alias("screen_name"),
        lit(at("2021-01-31 23:00")).alias("posted_at"),
        array_repeat(ticker_col.cast("string"), 2).alias("symbols"),
    )


def test_reach_estimate_is_close_to_exact_distinct_count(spark, data_dir):
    exact_sql = f"""
        SELECT ticker, unnest([strftime(mention_date, '%Y-%m'), 'all']) AS period, screen_name
        FROM ({TICKER_MENTIONS_SQL})
    """
    counts = Counter(
        row[:2] for row in set(to_sorted_rows(run_sql(exact_sql, data_dir)))
    )
    estimates = to_sorted_rows(tickers.approx_ticker_reach(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(counts)
    assert all(
        abs(n - counts[t, period]) <= max(2, 0.05 * n) for t, period, n in estimates
    )


def test_reach_estimate_at_high_account_cardinality(spark):
    posts_df = make_synthetic_posts(spark, 400_000, col("id") % 200_000, lit("HOT"))
    estimates = to_sorted_rows(
        sketches.estimate_reach(sketches.build_reach_sketches(posts_df))
    )
    assert [row[1] for row in estimates] == ["2021-01", "all"]
    assert all(n == pytest.approx(200_000, rel=0.05) for _, _, n in estimates)


def test_trending_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    n_posts = 300_000
    long_tail_ticker = floor(exp(pmod(F.hash("id"), lit(1_300_000)) / 100_000))
    posts_df = make_synthetic_posts(spark, n_posts, col("id"), long_tail_ticker)
    counts = dict(to_sorted_rows(posts_df.groupBy(col("symbols")[0]).count()))
    estimates = {
        ticker: n
        for _, ticker, n in to_sorted_rows(sketches.find_trending_tickers(posts_df))
    }
    assert len(counts) > 50_000
    assert {ticker for ticker, n in counts.items() if n >= 0.002 * n_posts} <= set(
        estimates
    )
    for ticker, n in estimates.items():
        assert counts[ticker] >= 0.001 * n_posts >= abs(n - counts[ticker])


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    cohorts = defaultdict(list)
    for _, _, day, pick_return in to_sorted_rows(
        run_sql(accounts.SCORED_PICKS_SQL, data_dir)
    ):
        cohorts[f"{day:%Y-%m}"].append(pick_return)
        cohorts["all"].append(pick_return)
    rows = to_sorted_rows(accounts.approx_return_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        c: len(values) for c, values in cohorts.items()
    }
    for cohort, n_picks, *estimates in rows:
        for percentile, estimate in zip(sketches.PERCENTILES, estimates, strict=True):
            ranks = [
                n
                for n, value in enumerate(sorted(cohorts[cohort]), 1)
                if value == estimate
            ]
            assert (
                min(abs(n - percentile / 100 * n_picks) for n in ranks)
                <= 0.005 * n_picks + 1
            )


def test_confidence_intervals_exclude_about_five_percent_per_tail(spark, data_dir):
    returns = defaultdict(list)
    for account, _, _, pick_return in to_sorted_rows(
        run_sql(accounts.SCORED_PICKS_SQL, data_dir)
    ):
        returns[account].append(pick_return)
    rows = to_sorted_rows(accounts.account_return_confidence(spark, data_dir))
    assert rows and {row[0] for row in rows} == {
        a for a in returns if len(returns[a]) >= 10
    }
    for account, n_picks, mean, low, high in rows:
        means = (
            np.random.default_rng(0)
            .choice(returns[account], (40_000, n_picks))
            .mean(axis=1)
        )
        bounds = np.percentile(means, [2, 8, 92, 98])
        assert mean == pytest.approx(np.mean(returns[account]))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_influence_matches_pagerank_of_repost_graph(spark, data_dir):
    texts = to_sorted_rows(
        run_sql(f"SELECT screen_name, text FROM ({CURRENT_POSTS_SQL})", data_dir)
    )
    matches = [
        (account, re.match(r"RT @(\w+):", text or "", re.ASCII))
        for account, text in texts
    ]
    reposts = [
        (account, match[1])
        for account, match in matches
        if match and match[1] != account
    ]
    names = sorted({name for pair in reposts for name in pair})
    n_nodes = len(names)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target in reposts:
        adjacency[names.index(source), names.index(target)] += 1
    transition = np.array(
        [
            row / row.sum() if row.any() else np.full(n_nodes, 1 / n_nodes)
            for row in adjacency
        ]
    )
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    expected = zip(names, adjacency.sum(axis=0).astype(int).tolist(), scores.tolist())
    assert_same_rows(
        accounts.account_influence_rank(spark, data_dir), expected, tolerance=1e-7
    )


def test_growth_rate_reproduces_final_value(spark, data_dir):
    holdings_sql = f"""
        SELECT screen_name, list(days), sum(growth) FROM (
            SELECT screen_name, max(day - base_day) AS days, arg_max(gain + 1, day) AS growth
            FROM ({PICK_BARS_SQL}) WHERE step > 0 GROUP BY screen_name, ticker
        ) GROUP BY screen_name
    """
    expected = to_sorted_rows(run_sql(holdings_sql, data_dir))
    rows = to_sorted_rows(accounts.account_money_weighted_return(spark, data_dir))
    for (*summary, growth), (account, holding_days, value) in zip(
        rows, expected, strict=True
    ):
        assert summary == [account, len(holding_days), pytest.approx(value)]
        assert sum(growth**days for days in holding_days) == pytest.approx(
            value, rel=1e-11
        )


@pytest.mark.parametrize("last_close", [1e-200, 1e-3, 1.0, 1.5, 1e200])
def test_growth_rate_converges_for_extreme_values_and_holding_periods(
    spark, last_close
):
    start = date(1990, 1, 1)
    holding_days = [1] * 500 + [2, 30, 10_000]
    bars = [(str(n), start, 1.0) for n in range(len(holding_days))]
    bars += [
        (str(n), start + timedelta(days), last_close)
        for n, days in enumerate(holding_days)
    ]
    picks_df = table(
        spark,
        schemas.PICK_SCHEMA,
        [("a", str(n), start) for n in range(len(holding_days))],
    )
    bars_df = table(spark, "ticker STRING, day DATE, close DOUBLE", bars)
    [(_, _, value, growth)] = to_sorted_rows(
        portfolios.compute_money_weighted_return(picks_df, bars_df)
    )
    assert sum(growth**days for days in holding_days) == pytest.approx(
        value, rel=1e-9, abs=0
    )
