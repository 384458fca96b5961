"""Test that batch jobs are idempotent and produce the same tables when interrupted and rerun."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    append_input_file,
    post,
    to_sorted_rows,
    run_sql,
    fail_after_writes,
    table,
)
from tickertrail.dataset import Dataset
from tickertrail.jobs.backfill import ReportHistory
from tickertrail.jobs.incremental import IncrementalResults
from tickertrail.jobs.merges import NEWER_CANDLE, MergedTable
from tickertrail.plans.candles import deduplicate_candles
from tickertrail.plans.posts import parse_posts
from tickertrail.queries import reports, upserts
from tickertrail.sources.responses import explode_candles
from tickertrail.sources.tables import VersionedTable


@pytest.fixture
def data(spark, awkward_data):
    return Dataset(spark, awkward_data)


def test_merge_is_idempotent(data, tmp_path):
    target = MergedTable(data.spark, str(tmp_path), NEWER_CANDLE)
    target.load(deduplicate_candles(data.candles))
    updates_df = deduplicate_candles(explode_candles(data.responses))
    first_df = target.merge(updates_df)
    second_df = target.merge(updates_df)
    assert {row[-1] for row in to_sorted_rows(first_df)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_rows(second_df, first_df.withColumn("action", lit("kept")))
    assert_same_rows(target.read(), first_df.drop("action"))


def run_incremental_update(spark, data_dir):
    """Ingest new files in ``data_dir`` using a fresh job instance, as after a process restart."""
    dataset = Dataset(spark, str(data_dir))
    results = IncrementalResults(spark, f"{data_dir}/output")
    return results.update(
        parse_posts(dataset.stream("posts")), dataset.stream("candles")
    )


@pytest.mark.parametrize("n_writes", [1, 3])
def test_interrupted_update_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, n_writes
):
    def append_batch(start, end):
        for name in ("posts", "candles"):
            rows = awkward.generate_tables()[name]
            append_input_file(
                tmp_path,
                name,
                [row for row in rows if start <= row["fetched_at"] < end],
            )

    append_batch(at("2000-01-01"), upserts.LAST_REPORT_TIME)
    run_incremental_update(spark, tmp_path)
    append_batch(upserts.LAST_REPORT_TIME, at("2021-03-20"))
    with fail_after_writes(n_writes):
        run_incremental_update(spark, tmp_path)
    append_batch(at("2021-03-20"), at("2030-01-01"))
    expected = run_sql(upserts.RESULTS_INCREMENTAL_UPSERT_SQL, awkward_data)
    assert_same_rows(run_incremental_update(spark, tmp_path), expected)
    assert {
        row[-1] for row in to_sorted_rows(run_incremental_update(spark, tmp_path))
    } == {"kept"}


def test_late_arriving_candles_are_not_dropped(spark, tmp_path):
    append_input_file(
        tmp_path,
        "posts",
        [post(1, at("2021-01-04"), ["A"], fetched_at=at("2021-01-10"))],
    )
    append_input_file(
        tmp_path,
        "candles",
        [make_candle("A", at("2021-01-04"), 1.0, fetched_at=at("2021-01-09"))],
    )
    run_incremental_update(spark, tmp_path)
    append_input_file(
        tmp_path,
        "candles",
        [make_candle("A", at("2021-01-06"), 2.0, fetched_at=at("2021-01-07"))],
    )
    changes_df = run_incremental_update(spark, tmp_path).select(
        "previous_close_delta", "close_delta", "action"
    )
    assert to_sorted_rows(changes_df) == [(0.0, 1.0, "repriced")]


def test_backfill_skips_completed_dates_and_reprocesses_only_requested_date(
    data, tmp_path
):
    history = ReportHistory(data.spark, str(tmp_path))
    dates = list(reports.MONTH_ENDS)
    with fail_after_writes(3):
        history.backfill(data.picks, data.candles, dates)
    assert history.backfill(data.picks, data.candles, dates) == dates[3:]
    assert history.backfill(data.picks, data.candles, dates) == []

    hot_picks_df = data.picks.filter(col("ticker") == "HOT")
    assert (
        history.backfill(hot_picks_df, data.candles, dates[4:5], redo=True)
        == dates[4:5]
    )
    full_history = to_sorted_rows(
        run_sql(reports.REPORT_HISTORY_BACKFILL_SQL, data.data_dir)
    )
    assert_same_rows(
        history.read(), [r for r in full_history if r[0] != dates[4] or r[2] == "HOT"]
    )
