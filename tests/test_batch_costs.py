"""Test that batches prune historical partitions and iterative operators clean up scratch data."""

from contextlib import nullcontext
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    append_input_file,
    post,
    unreadable,
)
from tickertrail.dataset import Dataset
from tickertrail.jobs.incremental import IncrementalResults
from tickertrail.operators.components import connected_components
from tickertrail.operators.pagerank import pagerank
from tickertrail.plans.posts import parse_posts
from tickertrail.sources import scratch
from tickertrail.streaming import posts

START_TIME = at("2021-01-04 12:00")
N_TICKERS, N_DAYS = 200, 30


def update_results(new_posts, new_candles, output_dir):
    results = IncrementalResults(new_posts.sparkSession, output_dir)
    return results.update(new_posts, new_candles).drop("previous_close_delta", "action")


def get_partition_day(path) -> int | None:
    """Return the zero-based day of a file's partition, or None if it is not time-partitioned."""
    column, _, value = path.parent.name.partition("=")
    if column == "utc_day":
        return (date.fromisoformat(value) - START_TIME.date()).days
    return int(value) if column == "id_range" else None


@pytest.mark.parametrize(
    "job, inputs",
    [
        (posts.ingest_posts, ["posts"]),
        (posts.count_mentions, ["posts"]),
        (posts.track_campaigns, ["posts"]),
        (update_results, ["posts", "candles"]),
    ],
)
def test_late_row_or_new_day_reads_only_relevant_partitions(
    spark, tmp_path, job, inputs
):
    def append_batch(ticker_days):
        events = [
            (f"T{n}", START_TIME + timedelta(days=day), day) for n, day in ticker_days
        ]
        append_input_file(
            tmp_path,
            "candles",
            [make_candle(t, ts, 1.0 + day) for t, ts, day in events],
        )
        rows = [
            post(int(day * 2**51), ts, [t], t, fetched_at=ts) for t, ts, day in events
        ]
        append_input_file(tmp_path, "posts", rows)

    def run_job(output_name="output"):
        dataset = Dataset(spark, str(tmp_path))
        streams = {
            "posts": parse_posts(dataset.stream("posts")),
            "candles": dataset.stream("candles"),
        }
        return job(
            *[streams.get(name, dataset.picks) for name in inputs],
            f"{tmp_path}/{output_name}",
        )

    def run_with_readable_days(days):
        output_files = list(tmp_path.glob("output/*/*=*/**/*.parquet"))
        # Tables not partitioned by time are summaries, with a row or two per ticker and no history.
        summary_dirs = {
            path.parent for path in output_files if get_partition_day(path) is None
        }
        assert all(
            spark.read.parquet(str(folder)).count() <= N_TICKERS
            for folder in summary_dirs
        )
        history_files = [
            path
            for path in output_files
            if get_partition_day(path) not in (None, *days)
        ]
        with unreadable(history_files) if history_files else nullcontext():
            return run_job()

    append_batch([(n, day) for n in range(N_TICKERS) for day in range(N_DAYS)])
    run_job()
    append_batch([(7, 0.01)])
    run_with_readable_days([0, N_DAYS - 1] if job is posts.track_campaigns else [-1, 0])
    append_batch([(n, N_DAYS) for n in range(N_TICKERS)])
    assert_same_rows(
        run_with_readable_days([N_DAYS - 1, N_DAYS]), run_job("in_one_batch")
    )


@pytest.mark.parametrize(
    "iterate", [pagerank, lambda edges: connected_components(edges, "source", "target")]
)
def test_iterative_operator_retains_only_last_checkpoint(spark, tmp_path, iterate):
    chain_df = (
        spark.range(60)
        .select("id", col("id") + 1, lit(1))
        .toDF("source", "target", "weight")
    )
    with mock.patch.object(scratch, "shared_folder", return_value=str(tmp_path)):
        assert iterate(chain_df).count() == 61
    assert len(list(tmp_path.iterdir())) == 1
