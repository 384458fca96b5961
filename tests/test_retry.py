"""Test that queue rows skipped by a drain are priced exactly once after their prices arrive."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    append_input_file,
    make_response,
    fail_after_writes,
    unreadable,
)
from tickertrail import cli
from tickertrail.streaming.drain import DrainTables

JANUARY = date(2021, 1, 11)
MARCH = date(2021, 3, 15)


def entry(account, ticker, day) -> dict:
    return {
        "screen_name": account,
        "ticker": ticker,
        "mention_date": day,
        "status": "ready",
    }


def history(response_id: int, ticker: str, closes: dict[str, float]) -> dict:
    return make_response(
        response_id,
        ticker,
        [make_candle(ticker, at(day), c) for day, c in closes.items()],
    )


def run(data_dir, *command: str) -> None:
    cli.main([*command, "--data", str(data_dir), "--output", f"{data_dir}/out"])


def outcomes(spark, data_dir):
    df = DrainTables(spark, f"{data_dir}/out").outcomes()
    return df.select("screen_name", "ticker", "close_delta", "outcome")


def test_retry_recovers_skipped_rows_once_and_reads_no_prices_for_unpriceable_rows(
    spark, tmp_path
):
    initial_responses = [
        history(1, "A", {"2021-01-11": 1, "2021-03-20": 2}),
        make_response(2, "LATE", b"<html>"),
    ]
    append_input_file(
        tmp_path,
        "quote_responses",
        [*initial_responses, history(3, "OLD", {"2021-03-12": 1})],
    )
    recoverable = [entry("a", "LATE", JANUARY)] * 2 + [entry(None, "LATE", JANUARY)]
    unpriceable = [entry("a", "OLD", MARCH), entry("a", "GONE", MARCH)]
    incomplete = [entry("a", None, MARCH), entry("b", "A", None)]
    append_input_file(
        tmp_path,
        "ticker_queue",
        [entry("a", "A", JANUARY), *recoverable, *unpriceable, *incomplete],
    )
    run(tmp_path, "stream", "queue")

    append_input_file(
        tmp_path,
        "quote_responses",
        [history(4, "LATE", {"2021-01-12": 1, "2021-01-13": 4})],
    )
    with unreadable(tmp_path.glob("out/price_book/days/*/month=2021-03/*.parquet")):
        run(tmp_path, "retry")
        run(tmp_path, "retry")
    expected = [
        ("a", "A", 1.0, "priced"),
        *[(row["screen_name"], "LATE", 3.0, "recovered") for row in recoverable],
        ("a", "OLD", None, "no_candle_in_range"),
        ("a", "GONE", None, "unquoted_ticker"),
        ("a", None, None, "incomplete_entry"),
        ("b", "A", None, "incomplete_entry"),
    ]
    assert_same_rows(outcomes(spark, tmp_path), expected)


def test_interrupted_drains_and_retries_can_interleave(spark, tmp_path):
    append_input_file(tmp_path, "quote_responses", [])
    append_input_file(tmp_path, "ticker_queue", [entry("a", "LATE", JANUARY)])
    run(tmp_path, "stream", "queue")
    # Enqueue a duplicate row and fail the drain before it records the row as skipped.
    append_input_file(tmp_path, "ticker_queue", [entry("a", "LATE", JANUARY)])
    with fail_after_writes(1):
        run(tmp_path, "stream", "queue")

    append_input_file(
        tmp_path,
        "quote_responses",
        [history(1, "LATE", {"2021-01-12": 1, "2021-01-13": 4})],
    )
    for n_writes in (1, 2):
        with fail_after_writes(n_writes):
            run(tmp_path, "retry")
    run(tmp_path, "stream", "queue")
    recovered_row = ("a", "LATE", 3.0, "recovered")
    pending_row = ("a", "LATE", None, "awaiting_retry")
    assert_same_rows(outcomes(spark, tmp_path), [recovered_row, pending_row])
    run(tmp_path, "retry")
    assert_same_rows(outcomes(spark, tmp_path), [recovered_row] * 2)


def test_retry_raises_without_prior_drain(spark, tmp_path):
    append_input_file(tmp_path, "quote_responses", [])
    with pytest.raises(ValueError, match="no queue has been drained"):
        run(tmp_path, "retry")
