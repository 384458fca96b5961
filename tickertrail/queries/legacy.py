"""Queries that reproduce the legacy report and compare it with the correct results."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.plans import legacy
from tickertrail.plans.candles import day_ends
from tickertrail.plans.returns import compute_returns_since_mention
from tickertrail.queries.posts import (
    PICKS_SQL,
    POSTS_NORMALIZE_SQL,
    TICKER_EXPR,
    TYPED_POSTS_SQL,
    build_text_order_picks_sql,
)
from tickertrail.queries.prices import CURRENT_CANDLES_SQL
from tickertrail.queries.reports import build_returns_sql


def oldest_posts_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 200 oldest posts with symbols, matching the legacy report's limit."""
    return legacy.oldest_posts(Dataset(spark, data_dir).posts)


OLDEST_POSTS_CAP_SQL = f"""
    SELECT screen_name, id,
           (row_number() OVER (PARTITION BY screen_name ORDER BY id))::INT AS place,
           created_at, posted_at, symbols
    FROM ({POSTS_NORMALIZE_SQL}) QUALIFY place <= 200
"""


def legacy_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns with legacy rules: 200 posts per account, timestamps compared as strings."""
    data = Dataset(spark, data_dir)
    return compute_returns_since_mention(
        legacy.legacy_first_mentions(data.posts), day_ends(data.candles)
    )


_LEGACY_PICKS_SQL = build_text_order_picks_sql(OLDEST_POSTS_CAP_SQL)
LEGACY_RETURNS_REPORT_SQL = build_returns_sql(_LEGACY_PICKS_SQL, CURRENT_CANDLES_SQL)


def legacy_first_mention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the legacy rules preserve, shift or drop each first mention, for migration."""
    return legacy.first_mention_audit(Dataset(spark, data_dir).posts)


LEGACY_FIRST_MENTION_AUDIT_SQL = f"""
    SELECT screen_name, ticker, by_time.first_mention_date,
           by_text.first_mention_date AS text_order_date, capped.first_mention_date AS legacy_date,
           CASE WHEN legacy_date IS NULL THEN 'lost'
                WHEN legacy_date = by_time.first_mention_date THEN 'same'
                ELSE 'moved' END AS verdict
    FROM ({PICKS_SQL}) by_time
    JOIN ({build_text_order_picks_sql(TYPED_POSTS_SQL)}) by_text USING (screen_name, ticker)
    LEFT JOIN ({_LEGACY_PICKS_SQL}) capped USING (screen_name, ticker)
"""


def symbol_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers produced by serializing symbol arrays to strings and splitting them."""
    return legacy.tickers_through_text(Dataset(spark, data_dir).read("posts"))


SYMBOL_TEXT_ROUNDTRIP_SQL = f"""
    WITH flattened AS (
        SELECT screen_name, created_at, translate(
            array_to_string([coalesce(s.text, 'None') FOR s IN entities.symbols], ', '), '[]''', ''
        ) AS symbols_text
        FROM posts
    )
    SELECT DISTINCT screen_name, created_at, symbols_text, {TICKER_EXPR} AS ticker
    FROM (SELECT *, unnest(string_split(symbols_text, ',')) AS symbol FROM flattened)
    WHERE symbols_text <> ''
"""
