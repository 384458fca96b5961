"""Row counts for each pipeline stage, from the raw inputs to the report."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    max_by,
    zeroifnull,
)

from tickertrail.functions.times import utc_day
from tickertrail.operators.joins import salted_join
from tickertrail.plans.mentions import ticker_mentions
from tickertrail.schemas import PICK_KEY, POST_KEY
from tickertrail.sources.scratch import materialize


def compute_stage_counts(posts: DataFrame, candles: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each ``stage``. Stages that share an input are counted in one pass."""
    post_stats = posts.groupBy(*POST_KEY).agg(
        F.count("*").alias("n_fetches"),
        max_by(array_max("symbols").isNotNull(), "fetched_at").alias("has_symbols"),
    )
    pick_stats = (
        ticker_mentions(posts)
        .groupBy(*PICK_KEY)
        .agg(F.count("*").alias("n_mentions"), F.min("mention_date").alias("first_day"))
    )
    ticker_stats = materialize(
        candles.groupBy("ticker").agg(
            F.count("*").alias("n_rows"),
            count_distinct("ts").alias("n_times"),
            utc_day(F.max("ts")).alias("last_day"),
        )
    )
    has_result = coalesce(col("last_day") >= col("first_day"), lit(False))
    stage_counts = [
        _count_by_stage(
            post_stats,
            post_rows=F.sum("n_fetches"),
            distinct_posts=F.count("*"),
            posts_with_symbols=count_if("has_symbols"),
        ),
        _count_by_stage(
            ticker_stats, candle_rows=F.sum("n_rows"), distinct_candles=F.sum("n_times")
        ),
        _count_by_stage(
            salted_join(
                pick_stats,
                ticker_stats,
                ["ticker"],
                spread_by=["screen_name"],
                how="left",
            ),
            mentions=F.sum("n_mentions"),
            first_mentions=F.count("*"),
            results=count_if(has_result),
            rejects=count_if(~has_result),
        ),
    ]
    return reduce(DataFrame.unionByName, stage_counts)


def _count_by_stage(df: DataFrame, **stage_aggs: Column) -> DataFrame:
    totals = df.agg(
        *[zeroifnull(count).alias(stage) for stage, count in stage_aggs.items()]
    )
    return totals.unpivot([], list(stage_aggs), "stage", "n_rows")
