"""Test that the price store matches a full recompute and drains ingest each response once."""

import random
import re
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    get_executed_plan,
    make_input_df,
    append_input_file,
    make_response,
    to_sorted_rows,
    fail_after_writes,
    table,
    unreadable,
)
from tickertrail import cli, schemas
from tickertrail.plans.candles import day_ends
from tickertrail.plans.returns import compute_returns_since_mention
from tickertrail.sources.tables import AppendLog, VersionedTable
from tickertrail.streaming.price_book import PriceStore

NOON = at("2021-01-04 12:00")


def make_daily_candles(ticker: str, days) -> list[dict]:
    return [make_candle(ticker, NOON + timedelta(day), 1.0 + day) for day in days]


def entry(account: str, ticker: str) -> dict:
    pick = {"screen_name": account, "ticker": ticker, "mention_date": NOON.date()}
    return pick | {"status": "ready"}


def run_drain_command(spark, data_dir) -> tuple[list[tuple], list[tuple]]:
    """Drain the queue through the CLI and return the close price deltas and the skipped rows."""
    cli.main(
        ["stream", "queue", "--data", str(data_dir), "--output", f"{data_dir}/out"]
    )
    results_df = AppendLog(
        spark, f"{data_dir}/out/results", schemas.RESULTS_SCHEMA
    ).read()
    skipped_df = AppendLog(spark, f"{data_dir}/out/skipped", schemas.PICK_SCHEMA).read()
    key_columns = schemas.PICK_KEY
    return to_sorted_rows(
        results_df.select(*key_columns, "close_delta")
    ), to_sorted_rows(skipped_df.select(*key_columns))


def test_price_lookup_reads_only_the_matching_month_partition(spark, tmp_path):
    days_by_ticker = {
        "DAILY": range(330),
        "HALTED": [0, 1, 25, 53, 82, 200, 201],
        "LATE": [300, 301],
    }
    candles = make_input_df(
        spark,
        "candles",
        [row for item in days_by_ticker.items() for row in make_daily_candles(*item)],
    )
    store = PriceStore(spark, str(tmp_path))
    store.add(candles)
    data_files = list(tmp_path.glob("days/*/*/*.parquet"))
    for year, month in [
        (2020, 6),
        (2021, 1),
        (2021, 2),
        (2021, 5),
        (2021, 11),
        (2022, 1),
    ]:
        dates = [date(year, month, 1) + timedelta(day) for day in range(31)]
        pick_rows = [
            ("a", ticker, day)
            for ticker in days_by_ticker
            for day in dates
            if day.month == month
        ]
        picks = table(spark, schemas.PICK_SCHEMA, pick_rows)
        day_ends_df, partition = store.ends_for(picks), f"month={year}-{month:02d}"
        with unreadable(path for path in data_files if path.parent.name != partition):
            assert re.search(
                r"PartitionFilters: \[[^\]]*Subquery", get_executed_plan(day_ends_df)
            )
            actual = to_sorted_rows(compute_returns_since_mention(picks, day_ends_df))
        assert_same_rows(
            actual, compute_returns_since_mention(picks, day_ends(candles))
        )


def test_out_of_order_batches_with_corrections_match_full_recompute(spark, tmp_path):
    rng = random.Random(0)
    # One ticker per gap length and per way that the gap can span a month boundary.
    days_by_ticker = {
        f"T{gap}_{start}": range(start, 70, gap)
        for gap in (1, 7, 8, 9, 10, 40)
        for start in range(min(gap, 10))
    }
    rows = [
        make_candle(
            ticker,
            NOON + timedelta(day, hours=hour),
            rng.uniform(1, 9),
            fetched_at=fetched_at,
        )
        for ticker, days in days_by_ticker.items()
        for day in days
        for hour in (0, 1)
        for fetched_at in (at("2021-05-01"), at("2021-06-01"))
    ]
    rng.shuffle(rows)
    store = PriceStore(spark, str(tmp_path))
    for batch in (rows[:100], [], rows[100:-100], rows[:100], rows[-100:]):
        store.add(make_input_df(spark, "candles", batch))

    day_ends_df = day_ends(make_input_df(spark, "candles", rows))
    dates = [date(2020, 12, 1) + timedelta(day) for day in range(121)]
    for month in (12, 1, 2, 3):
        pick_rows = [
            ("a", ticker, day)
            for ticker in days_by_ticker
            for day in dates
            if day.month == month
        ]
        picks = table(
            spark,
            schemas.PICK_SCHEMA,
            [*pick_rows, ("a", None, dates[0]), ("a", "T1_0", None)],
        )
        assert_same_rows(
            compute_returns_since_mention(picks, store.ends_for(picks)),
            compute_returns_since_mention(picks, day_ends_df),
        )


def test_incremental_add_reads_no_history_and_keeps_only_boundary_days(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    store.add(
        make_input_df(
            spark,
            "candles",
            make_daily_candles("A", range(100)) + make_daily_candles("B", range(100)),
        )
    )
    for day in (100, 103, 104):
        with unreadable(tmp_path.glob("days/*/*/*.parquet")):
            store.add(
                make_input_df(
                    spark,
                    "candles",
                    make_daily_candles("A", [day]) + make_daily_candles("B", [day]),
                )
            )
    boundary_days_df = VersionedTable(
        spark, f"{tmp_path}/landmarks", "ticker STRING, day DATE"
    ).read()
    assert_same_rows(
        boundary_days_df,
        [(t, NOON.date() + timedelta(n)) for t in "AB" for n in (0, 104)],
    )


def test_rerun_parses_only_new_responses_and_uses_full_price_history(spark, tmp_path):
    append_input_file(
        tmp_path,
        "quote_responses",
        [make_response(1, "A", make_daily_candles("A", [0, 1]))],
    )
    append_input_file(tmp_path, "ticker_queue", [entry("early", "A")])
    assert run_drain_command(spark, tmp_path) == ([("early", "A", 1.0)], [])

    with unreadable(tmp_path.glob("quote_responses.parquet/*")):
        append_input_file(
            tmp_path,
            "quote_responses",
            [make_response(2, "A", make_daily_candles("A", [2]))],
        )
        with unreadable(tmp_path.glob("quote_responses.parquet/*")):
            assert run_drain_command(spark, tmp_path) == ([("early", "A", 1.0)], [])
        append_input_file(tmp_path, "ticker_queue", [entry("late", "A")])
        assert run_drain_command(spark, tmp_path) == (
            [("early", "A", 1.0), ("late", "A", 2.0)],
            [],
        )


@pytest.mark.parametrize(
    "n_writes, expected",
    [
        (1, ([("a", "A", 1.0), ("a", "B", 2.0)], [])),
        (2, ([("a", "A", 1.0), ("a", "B", 2.0)], [])),
        (3, ([("a", "A", 1.0)], [("a", "B")])),
        (4, ([("a", "A", 1.0)], [("a", "B")])),
    ],
)
def test_no_entry_is_lost_when_prices_arrive_between_failure_and_restart(
    spark, tmp_path, n_writes, expected
):
    append_input_file(
        tmp_path,
        "quote_responses",
        [make_response(1, "A", make_daily_candles("A", [0, 1]))],
    )
    append_input_file(tmp_path, "ticker_queue", [entry("a", "A"), entry("a", "B")])
    with fail_after_writes(n_writes):
        run_drain_command(spark, tmp_path)
    append_input_file(
        tmp_path,
        "quote_responses",
        [make_response(2, "B", make_daily_candles("B", [0, 2]))],
    )
    assert run_drain_command(spark, tmp_path) == expected
