"""Check executed physical plans for column pruning, redundant scans and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, size, when, xxhash64

from tests.support import get_executed_plan
from tickertrail.operators.asof import join_next_day, join_remaining_days
from tickertrail.operators.joins import salted_join
from tickertrail.queries import get_all_queries

# Make AQE treat a partition of a few thousand rows as skewed, and disable broadcast joins.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": 256,
}


@pytest.mark.parametrize(
    "name, n_scans",
    [
        ("returns_since_mention", 2),
        ("legacy_returns_report", 2),
        ("returns_from_post_time", 2),
        ("price_at_mention", 2),
        ("horizon_returns", 2),
        ("mention_event_study", 2),
        ("best_and_worst_picks", 2),
        ("mention_sequence", 1),
        ("timeline_paging_audit", 1),
    ],
)
def test_scans_each_input_once_without_python_udfs_or_nested_loops(
    spark, small_data, name, n_scans
):
    plan = get_executed_plan(get_all_queries()[name](spark, small_data))
    assert len(set(re.findall(r"FileScan parquet \[[^\]]*\]", plan))) == n_scans
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_returns_report_prunes_post_text_column(spark, small_data):
    plan = get_executed_plan(
        get_all_queries()["returns_since_mention"](spark, small_data)
    )
    [columns] = set(re.findall(r"FileScan parquet \[([^\]]*entities[^\]]*)\]", plan))
    assert re.sub(r"#\w+", "", columns) == "screen_name,created_at,entities"


def test_post_limit_is_applied_before_shuffle_by_account(spark, small_data):
    plan = get_executed_plan(get_all_queries()["oldest_posts_cap"](spark, small_data))
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)


@pytest.mark.parametrize(
    "name", ["quote_response_validation", "price_source_comparison"]
)
def test_response_json_is_parsed_once(spark, small_data, name):
    assert (
        get_executed_plan(get_all_queries()[name](spark, small_data)).count(
            "from_json("
        )
        == 1
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one ticker and date."""
    configure(TINY_CLUSTER_CONF)
    ticker = (
        when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string").alias("ticker")
    )
    df = spark.range(150_000, numPartitions=8)
    day = date_add(lit(date(2021, 1, 4)), (col("id") % 3).cast("int"))
    return df.select(xxhash64("id").alias("n"), ticker, day.alias("date"))


def test_aqe_splits_skewed_partitions_in_salted_join(hot_rows):
    counts_df = hot_rows.groupBy("ticker").count()
    assert "skew=true" in get_executed_plan(
        salted_join(hot_rows, counts_df, ["ticker"], ["n"])
    )


def test_aqe_splits_skewed_partitions_in_daily_as_of_joins(hot_rows):
    daily_df = hot_rows.select("ticker", col("date").alias("day")).distinct()
    assert "skew=true" in get_executed_plan(join_next_day(hot_rows, "date", daily_df))
    remaining_df = join_remaining_days(hot_rows, "date", daily_df, n_days=size)
    assert "skew=true" in get_executed_plan(remaining_df)
