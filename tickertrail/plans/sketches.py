"""Approximate aggregations using sketches whose size is independent of the data volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from tickertrail.functions.symbols import distinct_tickers
from tickertrail.functions.times import month_label, utc_day
from tickertrail.plans.accounts import ALL
from tickertrail.plans.mentions import explode_tickers

PERCENTILES = (5, 25, 50, 75, 95)
# 2^14 registers give a standard error of 0.8%; low cardinalities are nearly exact.
_HLL_PRECISION = 14
# Maximum rank error of an approximate percentile, as a fraction of the row count.
_RANK_ERROR = 1 / 2_000


def build_reach_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the accounts that mention each ticker, per UTC month."""
    period = month_label(utc_day("posted_at")).alias("period")
    # Hash first so that empty names are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("screen_name"), _HLL_PRECISION)
    return explode_tickers(posts).groupBy("ticker", period).agg(sketch.alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per ticker, by month and overall, from monthly sketches."""
    approx_accounts = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "approx_accounts"
    )
    grouped = sketches.groupingSets(
        [["ticker", "period"], ["ticker"]], "ticker", "period"
    )
    return grouped.agg(approx_accounts).fillna(ALL, ["period"])


def estimate_return_quantiles(picks: DataFrame) -> DataFrame:
    """Estimate percentiles of ``close_delta`` by month of first mention and overall."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("close_delta", fractions, round(1 / _RANK_ERROR))
    quantile_columns = [
        quantiles[i].alias(f"p{percent:02d}") for i, percent in enumerate(PERCENTILES)
    ]
    cohorts = picks.withColumn("cohort", month_label("first_mention_date")).rollup(
        "cohort"
    )
    return cohorts.agg(count("*").alias("n_picks"), *quantile_columns).fillna(
        ALL, ["cohort"]
    )


def find_trending_tickers(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tickers with at least ``min_share`` of a month's raw mentions, in a single pass.

    All such tickers are reported, and none with less than half that share. A frequent-items
    sketch with ``20 / min_share`` counters overcounts by less than a quarter of the share, so a
    threshold at three quarters of it satisfies both guarantees.
    """
    tickers = when(col("posted_at").isNotNull(), distinct_tickers("symbols"))
    mentions = posts.select(
        trunc(utc_day("posted_at"), "month").alias("month"),
        explode(tickers).alias("ticker"),
    )
    top_k = lit(round(2 / min_share))
    n_counters = lit(round(20 / min_share))
    monthly_top_k = mentions.groupBy("month").agg(
        count("*").alias("total"),
        call_function("approx_top_k", col("ticker"), top_k, n_counters).alias("top"),
    )
    return (
        monthly_top_k.select("month", "total", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(month_label("month"), "item", "count")
        .toDF("period", "ticker", "approx_count")
    )
