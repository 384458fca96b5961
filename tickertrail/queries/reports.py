"""Returns-since-first-mention reports: computation, storage, publishing and historical backfill."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs import loads
from tickertrail.jobs.backfill import ReportHistory
from tickertrail.jobs.daily_report import RULES, run_daily_report
from tickertrail.plans.candles import day_ends
from tickertrail.plans.returns import compute_returns_since_mention
from tickertrail.queries.posts import (
    CRAWLED_POSTS_SQL,
    PICKS_SQL,
    build_text_order_picks_sql,
    build_tickers_sql,
)
from tickertrail.queries.prices import (
    CURRENT_CANDLES_SQL,
    DELTA_EXPRS,
    QUOTE_HISTORY_INGEST_SQL,
)
from tickertrail.sources.catalog import temporary_namespace
from tickertrail.sources.scratch import materialize, make_scratch_folder

CLIENT_ACCOUNT = "qz_tapescanner"
YEAR_END = date(2020, 12, 31)
MONTH_ENDS = (
    date(2020, 10, 31),
    date(2020, 11, 30),
    date(2020, 12, 31),
    date(2021, 1, 31),
    date(2021, 2, 28),
    date(2021, 3, 31),
)


def build_returns_sql(picks_sql: str, candles_sql: str) -> str:
    """Build SQL that computes price deltas from distinct picks and deduplicated candles."""
    return f"""
        SELECT screen_name, ticker, first_mention_date, {DELTA_EXPRS}
        FROM ({picks_sql}) JOIN ({candles_sql}) USING (ticker)
        WHERE ts >= first_mention_date GROUP BY screen_name, ticker, first_mention_date
    """


def returns_since_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high, low, close and open deltas since each account's first mention of a ticker."""
    return Dataset(spark, data_dir).results


RETURNS_SINCE_MENTION_SQL = build_returns_sql(PICKS_SQL, CURRENT_CANDLES_SQL)


def daily_returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end, from raw pages and responses to the published report."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("timeline_pages"), dataset.path("quote_responses")
    return run_daily_report(
        spark, *input_paths, make_scratch_folder(spark, "daily-report")
    )


_CRAWLED_PICKS_SQL = f"""
    SELECT screen_name, ticker, min(posted_at)::DATE AS first_mention_date
    FROM ({build_tickers_sql(CRAWLED_POSTS_SQL)}) GROUP BY screen_name, ticker
"""
DAILY_RETURNS_REPORT_SQL = build_returns_sql(
    _CRAWLED_PICKS_SQL, QUOTE_HISTORY_INGEST_SQL
)


def tracked_accounts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report for tracked accounts only, without decoding other accounts' pages."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("timeline_pages"), dataset.path("quote_responses")
    output_dir = make_scratch_folder(spark, "tracked-report")
    return run_daily_report(
        spark, *input_paths, output_dir, accounts=dataset.read("tracked_accounts")
    )


TRACKED_ACCOUNTS_REPORT_SQL = f"""
    SELECT * FROM ({DAILY_RETURNS_REPORT_SQL}) SEMI JOIN tracked_accounts USING (screen_name)
"""


def client_report_run(
    spark: SparkSession, data_dir: str, account: str = CLIENT_ACCOUNT
) -> DataFrame:
    """Run one account's daily report under the current and legacy rules and union both tables."""
    dataset = Dataset(spark, data_dir)
    input_paths = dataset.path("timeline_pages"), dataset.path("quote_responses")
    with temporary_namespace(spark) as namespace:
        statements = []
        for rules in RULES:
            table, output_dir = f"{namespace}.{rules}_results", make_scratch_folder(
                spark, "client"
            )
            run_daily_report(spark, *input_paths, output_dir, account, rules, table)
            statements.append(f"SELECT '{rules}' AS rules, * FROM {table}")
        return materialize(spark.sql(" UNION ALL ".join(statements)))


_OLDEST_CRAWLED_POSTS_SQL = f"""
    SELECT * FROM ({CRAWLED_POSTS_SQL}) WHERE len(symbols) > 0
    QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY id) <= 200
"""
_CRAWLED_LEGACY_PICKS_SQL = build_text_order_picks_sql(_OLDEST_CRAWLED_POSTS_SQL)
CLIENT_REPORT_RUN_SQL = f"""
    SELECT * FROM (
        SELECT 'current' AS rules, * FROM ({DAILY_RETURNS_REPORT_SQL}) UNION ALL
        SELECT 'legacy', * FROM ({build_returns_sql(_CRAWLED_LEGACY_PICKS_SQL, QUOTE_HISTORY_INGEST_SQL)})
    ) WHERE screen_name = '{CLIENT_ACCOUNT}'
"""


def results_full_refresh(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Load the results into a catalog table, then fully replace them with results at ``as_of``."""
    dataset = Dataset(spark, data_dir)
    picks = materialize(dataset.picks)
    day_ends_df = materialize(day_ends(dataset.candles))
    with temporary_namespace(spark) as namespace:
        target = f"{namespace}.results", make_scratch_folder(spark, "catalog")
        loads.refresh_catalog_results(
            compute_returns_since_mention(picks, day_ends_df), *target
        )
        refreshed_df = loads.refresh_catalog_results(
            compute_returns_since_mention(picks, day_ends_df, as_of), *target
        )
        return materialize(refreshed_df)


def _build_returns_as_of_sql(as_of: date) -> str:
    candles_as_of_sql = (
        f"SELECT * FROM ({CURRENT_CANDLES_SQL}) WHERE ts::DATE <= DATE '{as_of}'"
    )
    return build_returns_sql(PICKS_SQL, candles_as_of_sql)


RESULTS_FULL_REFRESH_SQL = _build_returns_as_of_sql(YEAR_END)


def report_history_backfill(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Backfill the history table with a report snapshot for each of ``dates`` and return it."""
    dataset = Dataset(spark, data_dir)
    history = ReportHistory(spark, make_scratch_folder(spark, "history"))
    history.backfill(dataset.picks, dataset.candles, dates)
    return history.read()


REPORT_HISTORY_BACKFILL_SQL = " UNION ALL ".join(
    f"SELECT DATE '{as_of}' AS as_of, * FROM ({_build_returns_as_of_sql(as_of)})"
    for as_of in MONTH_ENDS
)
