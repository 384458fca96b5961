"""Queries for account performance and relationships between accounts."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.plans import accounts, backtest, network, portfolios, reposts, sketches
from tickertrail.queries.picks import PICK_BARS_SQL
from tickertrail.queries.posts import (
    CURRENT_POSTS_SQL,
    NAMED_TICKERS_SQL,
    PICKS_SQL,
    POSTS_NORMALIZE_SQL,
    build_tickers_sql,
)
from tickertrail.queries.prices import DAILY_BARS_SQL, MARKET_INDEX_SQL
from tickertrail.queries.reports import RETURNS_SINCE_MENTION_SQL

SCORED_PICKS_SQL = f"""
    SELECT screen_name, ticker, first_mention_date, close_delta
    FROM ({RETURNS_SINCE_MENTION_SQL}) WHERE close_delta IS NOT NULL
"""


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an account leaderboard with win rate and mean and median pick return."""
    return accounts.build_scorecard(Dataset(spark, data_dir).scored_picks)


ACCOUNT_SCORECARD_SQL = f"""
    SELECT *, CASE WHEN n_picks >= 5 THEN rank() OVER (
        PARTITION BY n_picks >= 5 ORDER BY win_rate DESC, n_picks DESC
    ) END AS place
    FROM (
        SELECT screen_name, count(*) AS n_picks, count(*) FILTER (close_delta > 0) AS n_wins,
               n_wins / n_picks AS win_rate, avg(close_delta) AS mean_return,
               median(close_delta) AS median_return
        FROM ({SCORED_PICKS_SQL}) GROUP BY screen_name
    )
"""


def best_and_worst_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three and bottom three picks by return."""
    return accounts.best_and_worst(Dataset(spark, data_dir).scored_picks)


BEST_AND_WORST_PICKS_SQL = " UNION ALL ".join(f"""
    SELECT screen_name, '{side}' AS side, (row_number() OVER ranking)::INT AS place,
           ticker, first_mention_date, close_delta
    FROM ({SCORED_PICKS_SQL})
    WINDOW ranking AS (PARTITION BY screen_name ORDER BY close_delta {direction}, ticker)
    QUALIFY place <= 3
    """ for side, direction in (("best", "DESC"), ("worst", "ASC")))


def returns_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns by account and first-mention month, with subtotals and a grand total."""
    return accounts.returns_by_cohort(Dataset(spark, data_dir).scored_picks)


RETURNS_BY_COHORT_SQL = f"""
    SELECT coalesce(nullif(concat_ws(
               '_', if(account IS NULL, NULL, 'account'), if(month IS NULL, NULL, 'month')
           ), ''), 'total') AS grain,
           coalesce(account, 'all') AS screen_name, coalesce(month, 'all') AS cohort,
           count(*) AS n_picks, count(*) FILTER (close_delta > 0) AS n_wins,
           avg(close_delta) AS mean_return, min(close_delta) AS min_return,
           max(close_delta) AS max_return
    FROM (
        SELECT screen_name AS account, strftime(first_mention_date, '%Y-%m') AS month, close_delta
        FROM ({SCORED_PICKS_SQL})
    )
    GROUP BY CUBE (account, month) HAVING count(*) > 0
"""


def engagement_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pick returns by the like-count bucket of the first-mention post."""
    data = Dataset(spark, data_dir)
    return accounts.returns_by_likes(data.scored_picks, data.posts)


ENGAGEMENT_VS_RETURN_SQL = f"""
    WITH first_posts AS (
        FROM ({build_tickers_sql(POSTS_NORMALIZE_SQL)}) WHERE posted_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY screen_name, ticker ORDER BY posted_at, id) = 1
    )
    SELECT CASE WHEN fav_count IS NULL OR fav_count < 0 THEN 'unknown' WHEN fav_count = 0 THEN '0'
                WHEN fav_count < 10 THEN '1-9' WHEN fav_count < 100 THEN '10-99'
                ELSE '100+' END AS likes_band,
           count(*) AS n_picks, avg((close_delta > 0)::INT) AS win_rate,
           avg(close_delta) AS mean_return
    FROM ({SCORED_PICKS_SQL}) LEFT JOIN first_posts USING (screen_name, ticker) GROUP BY likes_band
"""


def account_portfolio_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily portfolio value, assuming one unit invested per pick."""
    data = Dataset(spark, data_dir)
    return portfolios.portfolio_curve(data.picks, data.bars)


ACCOUNT_PORTFOLIO_CURVE_SQL = f"""
    WITH held AS (
        SELECT screen_name, close / base_close AS worth, day AS since,
               lead(day, 1, DATE '9999-12-31') OVER (PARTITION BY screen_name, ticker ORDER BY day)
                   AS until
        FROM ({PICK_BARS_SQL}) WHERE step >= 0
    )
    SELECT screen_name, day, count(*) AS n_picks, sum(worth) AS portfolio_value
    FROM held JOIN (SELECT DISTINCT day FROM ({DAILY_BARS_SQL})) ON since <= day AND day < until
    GROUP BY screen_name, day
"""


def account_money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's compound daily growth rate, adjusted for pick holding periods."""
    data = Dataset(spark, data_dir)
    return portfolios.compute_money_weighted_return(data.picks, data.bars)


def account_return_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for the mean return of accounts with 10+ picks."""
    return accounts.return_confidence_intervals(Dataset(spark, data_dir).scored_picks)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of pick returns by month, as a benchmark for individual picks."""
    return sketches.estimate_return_quantiles(Dataset(spark, data_dir).scored_picks)


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose ticker sets have a Jaccard similarity of at least 0.5."""
    return network.similar_accounts(Dataset(spark, data_dir).picks)


SIMILAR_ACCOUNTS_SQL = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY screen_name) AS size FROM ({PICKS_SQL})
        QUALIFY size >= 10
    )
    SELECT a.screen_name AS account_a, b.screen_name AS account_b, count(*) AS n_shared,
           n_shared / (a.size + b.size - n_shared) AS jaccard
    FROM sets a JOIN sets b ON a.ticker = b.ticker AND a.screen_name < b.screen_name
    GROUP BY account_a, account_b, a.size, b.size HAVING jaccard >= 0.5
"""


def account_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by reposts received, weighted by the reposting account's influence."""
    return network.influence(Dataset(spark, data_dir).posts)


def borrowed_pick_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute picks first mentioned in a repost to the original post and its author."""
    return reposts.find_reposted_picks(Dataset(spark, data_dir).posts)


BORROWED_PICK_SOURCES_SQL = f"""
    WITH texts AS ({CURRENT_POSTS_SQL}), firsts AS (
        SELECT screen_name, ticker, id FROM ({NAMED_TICKERS_SQL})
        QUALIFY row_number() OVER (PARTITION BY screen_name, ticker ORDER BY posted_at, id) = 1
    ), borrowed AS (
        SELECT screen_name, ticker, id AS first_post_id,
               regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1) AS source_account,
               regexp_replace(text, '^RT @[A-Za-z0-9_]+: ?', '') AS copied
        FROM firsts JOIN texts USING (screen_name, id) WHERE source_account NOT IN ('', screen_name)
    )
    SELECT * EXCLUDE (copied), (
        SELECT max(id) FROM texts WHERE texts.screen_name = source_account AND id < first_post_id
        AND (text = copied OR ends_with(copied, '…') AND starts_with(text, copied[:-2]))
    ) AS source_id
    FROM borrowed
"""


def follow_leaders_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily returns from copying only accounts with a strong prior win rate."""
    data = Dataset(spark, data_dir)
    return backtest.backtest_copy_trading(data.picks, data.bars)


FOLLOW_LEADERS_BACKTEST_SQL = f"""
    WITH paths AS ({PICK_BARS_SQL}), followed AS (
        SELECT new.screen_name, new.ticker FROM paths new JOIN paths old USING (screen_name)
        WHERE new.step = 0 AND old.step = 20 AND old.day < new.day GROUP BY ALL
        HAVING count(*) >= 5 AND 5 * count(*) FILTER (old.gain > 0) >= 3 * count(*)
    ), held AS (
        FROM paths JOIN followed USING (screen_name, ticker) WHERE step BETWEEN 1 AND 20
    )
    SELECT day, count(ticker) AS n_positions, count(DISTINCT screen_name) AS n_accounts,
           coalesce(avg(day_return), 0) AS strategy_return,
           100 * product(1 + strategy_return) OVER (ORDER BY day) AS strategy_level, index_level
    FROM ({MARKET_INDEX_SQL}) LEFT JOIN held USING (day) GROUP BY day, index_level
"""
