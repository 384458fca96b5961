"""Queries that upsert new batches into stored tables or purge rows from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertrail.dataset import Dataset
from tickertrail.jobs.incremental import IncrementalResults
from tickertrail.jobs.merges import NEWER_CANDLE, NEWER_POST, MergedTable
from tickertrail.jobs.purge import AccountStores
from tickertrail.jobs.work_queue import merge_first_mentions
from tickertrail.plans.candles import deduplicate_candles
from tickertrail.plans.posts import get_latest_posts, parse_posts
from tickertrail.queries.posts import (
    CURRENT_POSTS_SQL,
    PICKS_SQL,
    TIMELINE_PAGE_ASSEMBLY_SQL,
)
from tickertrail.queries.prices import CURRENT_CANDLES_SQL, QUOTE_HISTORY_INGEST_SQL
from tickertrail.queries.reports import RETURNS_SINCE_MENTION_SQL
from tickertrail.sources.pages import assemble_timelines, decode_pages
from tickertrail.sources.responses import explode_candles
from tickertrail.sources.scratch import make_scratch_folder

LAST_REPORT_TIME = datetime(2021, 3, 1, tzinfo=UTC)


def _build_merge_sql(
    key: str, values: str, best_first: str, stored_sql: str, incoming_sql: str
) -> str:
    """Build upsert SQL that keeps the top row per key by ``best_first``; stored rows win ties."""
    return f"""
        SELECT {key}, {values}, CASE WHEN NOT is_incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY {key}) = 2 THEN 'updated' ELSE 'inserted' END AS action
        FROM (
            SELECT {key}, {values}, false AS is_incoming FROM ({stored_sql})
            UNION ALL SELECT {key}, {values}, true FROM ({incoming_sql})
        )
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {best_first}, is_incoming) = 1
    """


def first_mention_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert first mentions into the queue, resetting entries to ready if the date is earlier."""
    dataset = Dataset(spark, data_dir)
    output_dir = make_scratch_folder(spark, "queue-merge")
    return merge_first_mentions(dataset.read("ticker_queue"), dataset.picks, output_dir)


FIRST_MENTION_UPSERT_SQL = _build_merge_sql(
    key="screen_name, ticker",
    values="first_mention_date, status",
    best_first="first_mention_date",
    stored_sql="""
        SELECT screen_name, ticker, min(mention_date) AS first_mention_date,
               if(bool_or(status = 'busy'), 'busy', 'ready') AS status
        FROM ticker_queue WHERE COLUMNS(* EXCLUDE (status)) IS NOT NULL GROUP BY screen_name, ticker
    """,
    incoming_sql=f"SELECT *, 'ready' AS status FROM ({PICKS_SQL})",
)


def post_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawled posts into the archive, adding missing posts and updating engagement counts."""
    dataset = Dataset(spark, data_dir)
    archive = MergedTable(spark, make_scratch_folder(spark, "post-archive"), NEWER_POST)
    archive.load(get_latest_posts(dataset.posts))
    return archive.merge(
        assemble_timelines(decode_pages(dataset.read("timeline_pages")))
    )


POST_ARCHIVE_UPSERT_SQL = _build_merge_sql(
    key="screen_name, id",
    values="text, rt_count, fav_count, fetched_at",
    best_first="fetched_at DESC",
    stored_sql=CURRENT_POSTS_SQL,
    incoming_sql=TIMELINE_PAGE_ASSEMBLY_SQL,
)


def candle_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched price history into the candle store, filling gaps and applying corrections."""
    dataset = Dataset(spark, data_dir)
    store = MergedTable(spark, make_scratch_folder(spark, "candle-store"), NEWER_CANDLE)
    store.load(deduplicate_candles(dataset.candles))
    return store.merge(deduplicate_candles(explode_candles(dataset.responses)))


CANDLE_STORE_UPSERT_SQL = _build_merge_sql(
    key="ticker, ts",
    values="open, close, high, low, fetched_at",
    best_first="fetched_at DESC",
    stored_sql=CURRENT_CANDLES_SQL,
    incoming_sql=QUOTE_HISTORY_INGEST_SQL,
)


def results_incremental_upsert(
    spark: SparkSession, data_dir: str, last_report: datetime = LAST_REPORT_TIME
) -> DataFrame:
    """Load results as of ``last_report``, upsert newer data, and return each row's merge action."""
    dataset = Dataset(spark, data_dir)
    results = IncrementalResults(spark, make_scratch_folder(spark, "incremental"))
    is_new = col("fetched_at") >= last_report
    results.update(dataset.posts.filter(~is_new), dataset.candles.filter(~is_new))
    posts, candles = (
        dataset.stream(name).filter(is_new) for name in ("posts", "candles")
    )
    return results.update(parse_posts(posts), candles)


RESULTS_INCREMENTAL_UPSERT_SQL = f"""
    WITH early_posts AS (FROM posts WHERE epoch(fetched_at) < {LAST_REPORT_TIME.timestamp()}),
    early_candles AS (FROM candles WHERE epoch(fetched_at) < {LAST_REPORT_TIME.timestamp()}),
    earlier AS (
        WITH posts AS (FROM early_posts), candles AS (FROM early_candles)
        {RETURNS_SINCE_MENTION_SQL}
    )
    SELECT later.*, earlier.close_delta AS previous_close_delta, CASE
        WHEN earlier.ticker IS NULL THEN 'inserted'
        WHEN earlier.first_mention_date <> later.first_mention_date THEN 'redated'
        WHEN earlier IS DISTINCT FROM later THEN 'repriced' ELSE 'kept' END AS action
    FROM ({RETURNS_SINCE_MENTION_SQL}) later LEFT JOIN earlier USING (screen_name, ticker)
"""


def untracked_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge untracked accounts and reposts of their posts; return the action for each result row."""
    dataset = Dataset(spark, data_dir)
    stores = AccountStores(spark, make_scratch_folder(spark, "purge"))
    stores.load(dataset.read("posts"), dataset.candles)
    return stores.purge(dataset.read("tracked_accounts"), dataset.candles).outcomes


REMAINING_POSTS_SQL = r"""
    SELECT * FROM posts WHERE screen_name IN (SELECT screen_name FROM tracked_accounts) AND (
        text IS NULL OR NOT regexp_matches(text, '^RT @\w+:')
        OR regexp_extract(text, '^RT @(\w+):', 1) IN (SELECT screen_name FROM tracked_accounts)
    )
"""
UNTRACKED_ACCOUNT_PURGE_SQL = f"""
    WITH remaining AS ({REMAINING_POSTS_SQL}),
    later AS (WITH posts AS (FROM remaining) {RETURNS_SINCE_MENTION_SQL})
    SELECT screen_name, ticker, later.* EXCLUDE (screen_name, ticker), CASE
        WHEN NOT EXISTS (FROM tracked_accounts t WHERE t.screen_name = earlier.screen_name)
            THEN 'erased'
        WHEN later.ticker IS NULL THEN 'withdrawn'
        WHEN later.first_mention_date <> earlier.first_mention_date THEN 'redated'
        ELSE 'kept' END AS action
    FROM ({RETURNS_SINCE_MENTION_SQL}) earlier LEFT JOIN later USING (screen_name, ticker)
"""
