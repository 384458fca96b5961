"""Account performance: pick returns aggregated by account, cohort and like count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lit,
    when,
)

from tickertrail.functions.times import month_label
from tickertrail.operators.bootstrap import bootstrap_mean
from tickertrail.operators.joins import salted_join
from tickertrail.operators.median import exact_median
from tickertrail.operators.running import (
    with_running_aggregates,
    running_sum,
    top_n_per_group,
)
from tickertrail.plans.mentions import first_posts
from tickertrail.plans.posts import get_latest_posts
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import materialize

MIN_PICKS_TO_RANK = 5
MIN_PICKS_TO_RESAMPLE = 10
ALL = "all"


def scored_picks(results: DataFrame) -> DataFrame:
    """Return picks with a non-null ``close_delta``, the return metric used in this module."""
    scored = results.filter(col("close_delta").isNotNull())
    return scored.select(*PICK_KEY, "first_mention_date", "close_delta")


def build_scorecard(picks: DataFrame, min_picks: int = MIN_PICKS_TO_RANK) -> DataFrame:
    """Compute each account's win stats, mean and exact median return, and leaderboard rank."""
    picks = materialize(picks.select(*PICK_KEY, "close_delta"))
    win_stats = compute_win_stats(picks)
    medians = exact_median(picks, ["screen_name"], "close_delta")
    return (
        with_leaderboard_rank(win_stats, min_picks)
        .join(medians, "screen_name")
        .select(*win_stats.columns, col("median").alias("median_return"), "place")
    )


def compute_win_stats(picks: DataFrame) -> DataFrame:
    """Compute each account's pick count, win count, win rate and mean return."""
    return picks.groupBy("screen_name").agg(
        _n_picks(), _n_wins(), _win_rate(), _mean_return()
    )


def with_leaderboard_rank(
    win_stats: DataFrame, min_picks: int = MIN_PICKS_TO_RANK
) -> DataFrame:
    """Rank accounts by win rate, then pick count. ``place`` is null below ``min_picks``.

    Only distinct (wins, picks) pairs are ranked, bucketed by win rate, then joined back to accounts.
    """
    join_key = ["n_wins", "n_picks"]
    tie_counts = (
        win_stats.filter(col("n_picks") >= min_picks)
        .groupBy(*join_key, "win_rate")
        .count()
    )
    running_counts = with_running_aggregates(
        tie_counts,
        group=[],
        bucket=-floor(col("win_rate") * 1_000),
        order=[desc("win_rate"), desc("n_picks")],
        n_ahead=running_sum(col("count")),
    )
    ranks = running_counts.select(*join_key, (col("n_ahead") + 1).alias("place"))
    ranked = salted_join(
        win_stats, ranks, join_key, spread_by=["screen_name"], how="left"
    )
    return ranked.select(*win_stats.columns, "place")


def best_and_worst(picks: DataFrame, n_picks: int = 3) -> DataFrame:
    """Return each account's best and worst picks, breaking ties in both by ascending ticker."""
    picks_by_side = picks.withColumn("side", explode(array(lit("best"), lit("worst"))))
    sign = when(col("side") == "best", -1).otherwise(1)
    top = top_n_per_group(
        picks_by_side,
        ["screen_name", "side"],
        [sign * col("close_delta"), "ticker"],
        n_picks,
    )
    return top.select(
        "screen_name", "side", "place", "ticker", "first_mention_date", "close_delta"
    )


def returns_by_cohort(picks: DataFrame) -> DataFrame:
    """Aggregate returns by account and first-mention month, with subtotals and a grand total."""
    grains = lit(["account_month", "account", "month", "total"])
    metrics = [
        _n_picks(),
        _n_wins(),
        _mean_return(),
        F.min("close_delta").alias("min_return"),
        F.max("close_delta").alias("max_return"),
    ]
    cube = (
        picks.withColumn("cohort", month_label("first_mention_date"))
        .cube("screen_name", "cohort")
        .agg(*metrics, get(grains, grouping_id().cast("int")).alias("grain"))
        .fillna(ALL, ["screen_name", "cohort"])
    )
    return cube.select("grain", *cube.columns[:-1])


def returns_by_likes(picks: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate returns, bucketed by the latest like count of each pick's first post."""
    likes = col("fav_count")
    likes_band = (
        when(likes >= 100, "100+")
        .when(likes >= 10, "10-99")
        .when(likes >= 1, "1-9")
        .when(likes == 0, "0")
        .otherwise("unknown")
    )
    picks_with_likes = picks.join(
        first_posts(get_latest_posts(posts), "fav_count"), PICK_KEY, "left"
    )
    return picks_with_likes.groupBy(likes_band.alias("likes_band")).agg(
        _n_picks(), _win_rate(), _mean_return()
    )


def return_confidence_intervals(
    picks: DataFrame, min_picks: int = MIN_PICKS_TO_RESAMPLE
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each account's mean return."""
    returns = picks.select(*PICK_KEY, "close_delta")
    intervals = bootstrap_mean(returns, "screen_name", "close_delta", min_picks)
    return intervals.withColumnsRenamed({"size": "n_picks", "mean": "mean_return"})


def _n_picks() -> Column:
    return count("*").alias("n_picks")


def _n_wins() -> Column:
    return count_if(col("close_delta") > 0).alias("n_wins")


def _win_rate() -> Column:
    return (_n_wins() / _n_picks()).alias("win_rate")


def _mean_return() -> Column:
    return avg("close_delta").alias("mean_return")
