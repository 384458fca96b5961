"""Queries for ticker mention volume, trends and co-mentions."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs import loads
from tickertrail.plans import baskets, buzz, sketches
from tickertrail.queries.posts import (
    POSTS_NORMALIZE_SQL,
    TICKER_MENTIONS_SQL,
    build_tickers_sql,
)
from tickertrail.queries.prices import DAILY_BARS_SQL, build_correlation_sql
from tickertrail.sources.scratch import make_scratch_folder

_DAILY_BUZZ_SQL = f"""
    SELECT ticker, mention_date AS day, count(*) AS n_mentions,
           count(DISTINCT screen_name) AS n_accounts
    FROM ({TICKER_MENTIONS_SQL}) GROUP BY ticker, day
"""
POST_TICKERS_SQL = f"""
    SELECT DISTINCT screen_name, id, ticker, coalesce(starts_with(text, 'RT @'), false) AS is_repost
    FROM ({build_tickers_sql(POSTS_NORMALIZE_SQL)})
"""


def ticker_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker's mentions reach 5x their trailing average, with the daily return."""
    dataset = Dataset(spark, data_dir)
    return buzz.mention_spikes(dataset.mentions, dataset.bars)


TICKER_MENTION_SPIKES_SQL = f"""
    WITH buzz AS ({_DAILY_BUZZ_SQL}), compared AS (
        SELECT *, (
            SELECT coalesce(sum(n_mentions), 0)::BIGINT FROM buzz past
            WHERE past.ticker = buzz.ticker AND buzz.day - past.day BETWEEN 1 AND 14
        ) AS prior_mentions
        FROM buzz WHERE n_mentions >= 10 AND day - (SELECT min(day) FROM buzz) >= 14
    )
    SELECT compared.*, day_return FROM compared LEFT JOIN ({DAILY_BARS_SQL}) USING (ticker, day)
    WHERE 14 * n_mentions >= 5 * prior_mentions
"""


def buzz_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily mention count with its previous, same and next-day returns."""
    dataset = Dataset(spark, data_dir)
    return buzz.buzz_return_correlation(dataset.mentions, dataset.bars)


BUZZ_RETURN_CORRELATION_SQL = f"""
    WITH days AS (
        SELECT ticker, coalesce(n_mentions, 0) AS buzz,
               [lag(day_return) OVER series, day_return, lead(day_return) OVER series] AS moves
        FROM ({DAILY_BARS_SQL}) LEFT JOIN ({_DAILY_BUZZ_SQL}) USING (ticker, day)
        WINDOW series AS (PARTITION BY ticker ORDER BY day)
    )
    SELECT ticker, bar_offset, count(*) AS n_days, {build_correlation_sql("buzz", "move")} AS correlation
    FROM (SELECT ticker, buzz, unnest([-1, 0, 1]) AS bar_offset, unnest(moves) AS move FROM days)
    WHERE move IS NOT NULL GROUP BY ticker, bar_offset HAVING n_days >= 20
"""


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker pairs that co-occur in at least three posts, with their lift."""
    return baskets.co_mentions(Dataset(spark, data_dir).posts)


TICKER_CO_MENTIONS_SQL = f"""
    WITH named AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM ({POST_TICKERS_SQL}))
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           count(*) * (SELECT count(DISTINCT (screen_name, id)) FROM named) / (a.n * b.n) AS lift
    FROM named a JOIN named b USING (screen_name, id) WHERE a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker, a.n, b.n HAVING n_both >= 3
"""


def co_mentioned_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of co-mentioned tickers to detect poorly diversified picks."""
    dataset = Dataset(spark, data_dir)
    return baskets.return_correlation(baskets.co_mentions(dataset.posts), dataset.bars)


CO_MENTIONED_RETURN_CORRELATION_SQL = f"""
    WITH moves AS (FROM ({DAILY_BARS_SQL}) WHERE day_return IS NOT NULL)
    SELECT ticker_a, ticker_b, n_both, count(*) AS n_days,
           {build_correlation_sql("a.day_return", "b.day_return")} AS correlation
    FROM ({TICKER_CO_MENTIONS_SQL}) JOIN moves a ON a.ticker = ticker_a
    JOIN moves b ON b.ticker = ticker_b AND b.day = a.day
    GROUP BY ticker_a, ticker_b, n_both HAVING n_days >= 20
"""


def ticker_theme_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into themes: the connected components of the graph of strong co-mentions."""
    return baskets.cluster_themes(baskets.co_mentions(Dataset(spark, data_dir).posts))


TICKER_THEME_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS other
        FROM ({TICKER_CO_MENTIONS_SQL}) WHERE 20 * n_both >= n_a + n_b - n_both
    ), reached AS (
        SELECT ticker, other FROM links UNION
        SELECT reached.ticker, links.other FROM reached JOIN links ON links.ticker = reached.other
    )
    SELECT ticker, min(other) AS theme, count(*) AS theme_size,
           (SELECT count(*) FROM links WHERE links.ticker = reached.ticker) AS n_links
    FROM reached GROUP BY ticker
"""


def frequent_ticker_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five tickers that appear in at least five posts."""
    return baskets.frequent_baskets(Dataset(spark, data_dir).posts)


FREQUENT_TICKER_BASKETS_SQL = f"""
    WITH RECURSIVE named AS MATERIALIZED (FROM ({POST_TICKERS_SQL}) WHERE NOT is_repost), found AS (
        SELECT screen_name, id, [ticker] AS tickers FROM named
        UNION ALL
        SELECT screen_name, id, list_append(tickers, ticker)
        FROM found JOIN named USING (screen_name, id)
        WHERE ticker > tickers[-1] AND len(tickers) < 5
        QUALIFY count(*) OVER (PARTITION BY tickers, ticker) >= 5
    )
    SELECT tickers, len(tickers)::INT AS n_tickers, count(*) AS n_posts
    FROM found WHERE len(tickers) >= 3 GROUP BY tickers
"""


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per ticker, monthly and overall, from stored sketches."""
    posts = Dataset(spark, data_dir).posts
    return sketches.estimate_reach(
        loads.load_reach_sketches(posts, make_scratch_folder(spark, "reach"))
    )


def approx_trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most mentioned tickers in the raw feed, with approximate counts."""
    return sketches.find_trending_tickers(Dataset(spark, data_dir).posts)
