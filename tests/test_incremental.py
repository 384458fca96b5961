"""Test that an update scans stored picks once and merges only the history changed picks need."""

from datetime import date
from unittest import mock

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    with_row_counter,
    get_executed_plan,
    make_input_df,
    post,
    to_sorted_rows,
)
from tickertrail.jobs import incremental
from tickertrail.plans.posts import parse_posts
from tickertrail.plans.returns import LIVE_RESULTS_SCHEMA, repriced
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.tables import VersionedTable

DAYS = {day: at(f"2021-01-{day:02d}") for day in (4, 5, 6, 7)}
CANDLES = [
    make_candle(ticker, DAYS[day], 2.0**day) for ticker in "AB" for day in (4, 5, 6)
]
ENDS = ["earliest", "latest"]


def update(spark, output_dir, mentions, candles):
    """Ingest candles and (account, ticker, day of month) mentions, and return the change report."""
    posts = [
        post(day, DAYS[day], [ticker], account) for account, ticker, day in mentions
    ]
    changes_df = incremental.IncrementalResults(spark, str(output_dir)).update(
        parse_posts(make_input_df(spark, "posts", posts)),
        make_input_df(spark, "candles", candles),
    )
    columns = [
        "screen_name",
        "ticker",
        "day(first_mention_date)",
        "close_delta",
        "action",
    ]
    return changes_df.selectExpr(*columns)


def test_stored_picks_are_read_once(spark, tmp_path):
    update(spark, tmp_path, [("a", "A", 4), ("a", "B", 6)], CANDLES)
    picks_counter = spark.sparkContext.accumulator(0)
    original_read = VersionedTable.read

    def read_and_count_picks(versioned_table, *args):
        df = original_read(versioned_table, *args)
        return (
            with_row_counter(df, picks_counter)
            if versioned_table.path.endswith("/picks")
            else df
        )

    with mock.patch.object(VersionedTable, "read", read_and_count_picks):
        changes_df = update(
            spark, tmp_path, [("a", "B", 5)], [make_candle("A", DAYS[7], 128.0)]
        )
    assert_same_rows(
        changes_df, [("a", "A", 4, 7.0, "repriced"), ("a", "B", 5, 1.0, "redated")]
    )
    assert picks_counter.value == 2


def test_stored_results_are_merged_in_one_pass_without_join(spark, tmp_path):
    update(spark, tmp_path, [("a", "A", 4), ("a", "B", 6)], CANDLES)
    results = VersionedTable(
        spark, f"{tmp_path}/results", LIVE_RESULTS_SCHEMA, PICK_KEY
    )
    updates_df = (
        results.read()
        .filter("ticker = 'A'")
        .select(*PICK_KEY, "first_mention_date", *ENDS)
    )
    assert "Join" not in get_executed_plan(repriced(results.read(), updates_df))

    with mock.patch.object(
        VersionedTable, "read", autospec=True, side_effect=VersionedTable.read
    ) as read_spy:
        changes_df = update(
            spark, tmp_path, [("b", "B", 5)], [make_candle("A", DAYS[7], 128.0)]
        )
    expected = [("a", "A", 4, 7.0, "repriced"), ("a", "B", 6, 0.0, "kept")]
    assert_same_rows(changes_df, [*expected, ("b", "B", 5, 1.0, "inserted")])
    # Two of these reads load the table versions that the change report compares.
    assert [call.args[0].path for call in read_spy.call_args_list].count(
        results.path
    ) == 3


def test_stored_results_with_null_account_are_not_deduplicated(spark, tmp_path):
    for n_updates in (1, 2, 3):
        changes_df = update(spark, tmp_path, [(None, "A", 4)], CANDLES)
        assert_same_rows(changes_df, [(None, "A", 4, 3.0, "inserted")] * n_updates)


def test_history_is_merged_from_earliest_pick_per_ticker(spark, tmp_path):
    merge_spy = mock.Mock(wraps=incremental.merge_day_ends)
    with mock.patch.object(incremental, "merge_day_ends", merge_spy):
        assert update(spark, tmp_path, [], CANDLES).isEmpty()
        merge_spy.assert_not_called()
        changes_df = update(spark, tmp_path, [("a", "A", 4), ("a", "B", 6)], [])
    assert_same_rows(
        changes_df, [("a", "A", 4, 3.0, "inserted"), ("a", "B", 6, 0.0, "inserted")]
    )
    [history_df] = merge_spy.call_args.args
    expected = [("A", date(2021, 1, day)) for day in (4, 5, 6)] + [
        ("B", date(2021, 1, 6))
    ]
    assert to_sorted_rows(history_df.select("ticker", "day")) == expected


def test_duplicates_are_ignored_and_null_account_never_matches_stored_pick(
    spark, tmp_path
):
    update(spark, tmp_path, [("a", "A", 5), ("a", "A", 5), (None, "A", 4)], CANDLES * 2)
    null_key_candles = [make_candle(None, DAYS[7], 1.0), make_candle("A", None, 1.0)]
    changes_df = update(
        spark,
        tmp_path,
        [("a", "A", 5), ("a", "A", 6), (None, "A", 5)],
        null_key_candles,
    )
    null_account_rows = [
        (None, "A", 4, 3.0, "inserted"),
        (None, "A", 5, 1.0, "inserted"),
    ]
    assert_same_rows(changes_df, [("a", "A", 5, 1.0, "kept"), *null_account_rows])
    assert_same_rows(update(spark, tmp_path, [], []), changes_df)
