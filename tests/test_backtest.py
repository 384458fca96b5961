"""Test the copy-trading backtest on synthetic series for correctness and join replication cost."""

import random
from datetime import date, timedelta
from statistics import fmean
from unittest import mock

import pytest

from tests.support import assert_same_rows, table
from tickertrail import schemas
from tickertrail.plans import backtest

BARS_SCHEMA = "ticker STRING, day DATE, close DOUBLE, day_return DOUBLE"
DAYS = [date(1969, 10, 1) + timedelta(days=n) for n in range(200)]


@pytest.mark.parametrize("holding_bars", [3, 70])
def test_overlapping_picks_are_held_only_on_own_ticker_bars(spark, holding_bars):
    rng = random.Random(3)
    series = {
        f"T{n}": {day: rng.uniform(-0.1, 0.1) for day in DAYS if rng.random() < n / 12}
        for n in range(1, 13)
    }
    series["T1"][date(2031, 1, 1)] = 0.5
    picks = [
        (account, ticker, rng.choice(DAYS[::15]))
        for account in "abcdef"
        for ticker in series
    ]
    pick_days = [
        (account, t, [day for day in series[t] if day >= start])
        for account, t, start in picks
    ]

    positions_by_day = {day: [] for days in series.values() for day in days}
    for account, ticker, bar_days in pick_days:
        matured = [
            days
            for other, _, days in pick_days
            if other == account and len(days) > holding_bars
        ]
        if bar_days and any(days[holding_bars] < bar_days[0] for days in matured):
            for day in bar_days[1 : holding_bars + 1]:
                positions_by_day[day].append((account, series[ticker][day]))
    expected = [
        (
            day,
            len(rows),
            len(dict(rows)),
            fmean([day_return for _, day_return in rows] or [0.0]),
        )
        for day, rows in positions_by_day.items()
    ]
    assert any(
        n_positions > n_accounts > 1 for _, n_positions, n_accounts, _ in expected
    )

    bars = [
        (t, day, 1.0, day_return)
        for t, days in series.items()
        for day, day_return in days.items()
    ]
    inputs = table(spark, schemas.PICK_SCHEMA, picks), table(spark, BARS_SCHEMA, bars)
    result_df = backtest.backtest_copy_trading(
        *inputs, holding_bars, min_matured=1, min_win_percent=0
    )
    assert_same_rows(result_df.drop("strategy_level", "index_level"), expected)


def test_untraded_bars_are_not_replicated_in_salted_joins(spark):
    picks_df = table(
        spark, schemas.PICK_SCHEMA, [("x", "T0", DAYS[0]), ("x", "T1", DAYS[30])]
    )
    rising_bars = [(day, 1.0 + n, 0.1) for n, day in enumerate(DAYS)]

    def measure_replicated_bytes(n_tickers):
        bars = [(f"T{n}", *bar) for n in range(n_tickers) for bar in rising_bars]
        with mock.patch.object(
            backtest, "salted_join", wraps=backtest.salted_join
        ) as join_spy:
            result_df = backtest.backtest_copy_trading(
                picks_df, table(spark, BARS_SCHEMA, bars), min_matured=1
            )
        assert (
            result_df.filter("n_positions = 1 AND n_accounts = 1").count()
            == backtest.HOLDING_BARS
        )
        return sum(call.args[1].toArrow().nbytes for call in join_spy.call_args_list)

    assert measure_replicated_bytes(50) < 2 * measure_replicated_bytes(2)
