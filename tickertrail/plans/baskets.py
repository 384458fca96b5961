"""Ticker co-occurrence analysis: co-mentioned pairs, frequent itemsets and theme clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from tickertrail.functions.statistics import correlation
from tickertrail.functions.symbols import distinct_tickers
from tickertrail.functions.wording import is_repost
from tickertrail.operators.components import connected_components
from tickertrail.operators.itemsets import frequent_itemsets, itemsets_of_sizes
from tickertrail.operators.joins import salted_join
from tickertrail.plans.candles import ticker_day_window
from tickertrail.plans.market import MIN_DAYS, join_by_day, market_calendar
from tickertrail.plans.posts import get_latest_posts
from tickertrail.sources.scratch import materialize

PAIR_KEY = ["ticker_a", "ticker_b"]


def co_mentions(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Return ticker pairs that co-occur in at least ``min_posts`` posts, with their lift."""
    baskets = _count_baskets(get_latest_posts(posts))
    n_posts = baskets.agg(F.sum("weight")).scalar()
    singletons, pairs = frequent_itemsets(baskets, min_posts, max_size=2)

    itemset = col("itemset")
    pairs = pairs.select(itemset[0], itemset[1], "support").toDF(*PAIR_KEY, "n_both")
    pair_counts = _join_both_tickers(
        pairs, singletons.select(itemset[0], "support"), "n"
    )
    lift = (
        col("n_both").cast("double")
        * n_posts
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pair_counts.select(*PAIR_KEY, "n_both", "n_a", "n_b", lift.alias("lift"))


def frequent_baskets(
    posts: DataFrame, min_posts: int = 5, sizes: range = range(3, 6)
) -> DataFrame:
    """Return ticker sets that appear in at least ``min_posts`` posts, excluding reposts."""
    baskets = _count_baskets(get_latest_posts(posts).filter(~is_repost("text")))
    return itemsets_of_sizes(baskets, min_posts, sizes).select(
        col("itemset").alias("tickers"),
        size("itemset").alias("n_tickers"),
        col("support").alias("n_posts"),
    )


def cluster_themes(pairs: DataFrame, inverse_min_jaccard: int = 20) -> DataFrame:
    """Find connected components over pairs with a Jaccard index >= ``1 / inverse_min_jaccard``."""
    n_both = col("n_both")
    is_strong = inverse_min_jaccard * n_both >= col("n_a") + col("n_b") - n_both
    edges = materialize(pairs.filter(is_strong).select(*PAIR_KEY))
    members = connected_components(edges, *PAIR_KEY).toDF("ticker", "theme")
    theme_sizes = members.groupBy("theme").agg(count("*").alias("theme_size"))
    degrees = (
        edges.select(explode(array(*PAIR_KEY)).alias("ticker"))
        .groupBy("ticker")
        .agg(count("*").alias("n_links"))
    )
    themes = salted_join(
        members.join(degrees, "ticker"), theme_sizes, ["theme"], spread_by=["ticker"]
    )
    return themes.select("ticker", "theme", "theme_size", "n_links")


def return_correlation(
    pairs: DataFrame, bars: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute the correlation of each pair's daily returns over days where both are non-null.

    Each series is shuffled as a single array rather than one row per pair and day.
    """
    pair_series = _join_both_tickers(
        pairs, materialize(_returns_by_market_day(bars)), "returns"
    )
    daily_returns = pair_series.select(
        *PAIR_KEY, "n_both", inline(arrays_zip("returns_a", "returns_b"))
    )
    return (
        daily_returns.filter(
            col("returns_a").isNotNull() & col("returns_b").isNotNull()
        )
        .groupBy(*PAIR_KEY, "n_both")
        .agg(
            count("*").alias("n_days"),
            correlation("returns_a", "returns_b").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def _count_baskets(posts: DataFrame) -> DataFrame:
    """Count the posts for each distinct, non-empty set of mentioned tickers."""
    tickers = sort_array(distinct_tickers("symbols")).alias("items")
    basket_counts = posts.groupBy(tickers).agg(count("*").alias("weight"))
    baskets = materialize(
        basket_counts.withColumn("basket", monotonically_increasing_id())
    )
    return baskets.filter(size("items") > 0)


def _join_both_tickers(
    pairs: DataFrame, ticker_values: DataFrame, prefix: str
) -> DataFrame:
    """Join a per-ticker value to both sides of each pair, as ``{prefix}_a`` and ``{prefix}_b``."""
    for side in "ab":
        lookup = ticker_values.toDF(f"ticker_{side}", f"{prefix}_{side}")
        pairs = salted_join(pairs, lookup, [f"ticker_{side}"], spread_by=PAIR_KEY)
    return pairs


def _returns_by_market_day(bars: DataFrame) -> DataFrame:
    """Collect each ticker's returns into an array indexed by market day, padding gaps with null."""
    bars = materialize(bars.select("ticker", "day", "day_return"))
    n_missing_days = col("day_no") - lag("day_no", 1, -1).over(ticker_day_window()) - 1
    padding = array_repeat(lit(None).cast("double"), n_missing_days)
    segment = struct("day", concat(padding, array("day_return")).alias("values"))
    segments = join_by_day(bars, market_calendar(bars)).select(
        "ticker", segment.alias("piece")
    )
    sorted_segments = sort_array(collect_list("piece"))
    return segments.groupBy("ticker").agg(
        flatten(sorted_segments["values"]).alias("returns")
    )
