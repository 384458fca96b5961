"""Test the daily report on a synthetic dataset with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    get_executed_plan,
    make_page,
    post,
    make_response,
    to_sorted_rows,
    write_dataset,
)
from tickertrail.cli import main
from tickertrail.dataset import Dataset
from tickertrail.queries.audits import run_stage_counts
from tickertrail.queries.legacy import legacy_returns_report
from tickertrail.sources import responses as response_source
from tickertrail.sources.catalog import temporary_namespace
from tickertrail.sources.files import exists
from tickertrail.sources.report import read_report
from tickertrail.sources.scratch import materialize
from tickertrail.sources.tables import VersionedTable

POSTS = [
    post(109, at("2021-01-12 15:00"), ["LATE"]),
    post(108, at("2021-01-11 15:00"), ["ONE"]),
    post(107, at("2021-01-09 12:00"), ["WKND"]),
    post(106, at("2021-01-08 15:00"), ["AAA"]),
    post(105, at("2021-01-07 15:00"), ["NOQ", "BAD", "GONE"]),
    post(104, at("2021-01-06 23:59:59"), ["ZERO"]),
    post(103, at("2021-01-06 10:00"), []),
    post(102, at("2021-01-05 15:00"), [" bbb ", "BBB"]),
    post(101, at("2021-01-04 15:00"), ["aaa"]),
]
# Per ticker: (day of January 2021, open, close, high, low).
PRICE_SERIES = {
    "AAA": [(4, 100, 100, 125, 80), (8, 125, 125, 160, 100), (11, 150, 180, 200, 140)],
    "BBB": [(4, 99, 99, 99, 99), (5, 50, 40, 50, 40), (11, 25, 30, 40, None)],
    "LATE": [(11, 3, 3, 3, 3)],
    "ONE": [(11, 7, 8, 9, 6)],
    "WKND": [(8, 5, 5, 5, 5), (11, 10, 10, 10, 10), (12, 11, 12, 13, 9)],
    "ZERO": [(6, 1, 2, 4, 0), (11, 2, 3, 5, 1)],
}
EXPECTED_RESULTS = [
    ("author_a", "AAA", date(2021, 1, 4), 0.6, 0.75, 0.8, 0.5),
    ("author_a", "BBB", date(2021, 1, 5), -0.2, None, -0.25, -0.5),
    ("author_a", "ONE", date(2021, 1, 11), 0.0, 0.0, 0.0, 0.0),
    ("author_a", "WKND", date(2021, 1, 9), 0.3, -0.1, 0.2, 0.1),
    ("author_a", "ZERO", date(2021, 1, 6), 0.25, None, 0.5, 1.0),
]
EXPECTED_REJECTS = {
    "BAD": "malformed_response",
    "GONE": "no_response",
    "LATE": "no_candle_in_range",
    "NOQ": "empty_response",
}


def make_dataset(spark, data_dir, posts) -> Dataset:
    series = {
        ticker: [
            make_candle(ticker, at(f"2021-01-{day:02d}"), *prices)
            for day, *prices in days
        ]
        for ticker, days in PRICE_SERIES.items()
    }
    bodies = {**series, "NOQ": [], "BAD": b"<html>"}
    inputs = {
        "posts": posts,
        "candles": [row for rows in series.values() for row in rows],
        "timeline_pages": [
            make_page(1, posts[:6]),
            make_page(2, posts[4:]),
            make_page(3, "[{"),
        ],
        "quote_responses": [
            make_response(i, *response) for i, response in enumerate(bodies.items())
        ],
    }
    return Dataset(spark, write_dataset(data_dir, **inputs))


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    return make_dataset(spark, tmp_path_factory.mktemp("case"), POSTS)


def test_filtering_responses_does_not_shuffle_bodies(case):
    tickers_df = materialize(case.picks.select("ticker").distinct())
    filtered_df = response_source.filter_by_tickers(
        case.read("quote_responses"), tickers_df
    )
    plan = get_executed_plan(response_source.decode_responses(filtered_df))
    assert plan.index("from_json") < plan.index("BroadcastHashJoin")
    assert "hashpartitioning" not in plan


def test_legacy_report_selects_friday_over_earlier_monday(spark, case):
    friday_row = ("author_a", "AAA", date(2021, 1, 8), 0.25, 0.4, 0.44, 0.2)
    assert_same_rows(
        legacy_returns_report(spark, case.data_dir), [friday_row, *EXPECTED_RESULTS[1:]]
    )


def test_stage_counts(spark, case):
    counts = dict(to_sorted_rows(run_stage_counts(spark, case.data_dir)))
    stages = ["posts_with_symbols", "mentions", "first_mentions", "results", "rejects"]
    assert [counts[stage] for stage in stages] == [8, 10, 9, 5, 4]
