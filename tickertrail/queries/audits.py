"""Data quality checks on the inputs and their impact on the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs import loads
from tickertrail.plans import post_audits, price_audits
from tickertrail.plans.reconciliation import compute_stage_counts
from tickertrail.queries.posts import (
    CURRENT_POSTS_SQL,
    DECODED_PAGES_SQL,
    PICKS_SQL,
    POSTS_NORMALIZE_SQL,
    TICKER_MENTIONS_SQL,
    build_tickers_sql,
)
from tickertrail.queries.prices import (
    CURRENT_CANDLES_SQL,
    DECODED_RESPONSES_SQL,
    FINITE_CANDLES_SQL,
    TIME_IN_RANGE_EXPR,
    QUOTE_HISTORY_INGEST_SQL,
)
from tickertrail.queries.reports import RETURNS_SINCE_MENTION_SQL
from tickertrail.sources.pages import decode_pages
from tickertrail.sources.responses import explode_candles
from tickertrail.sources.scratch import make_scratch_folder

_QUOTED_DAYS_SQL = f"""
    SELECT DISTINCT ticker, ts::DATE AS day FROM ({FINITE_CANDLES_SQL}) WHERE ts IS NOT NULL
"""


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage to reconcile the inputs with the report."""
    data = Dataset(spark, data_dir)
    return compute_stage_counts(data.posts, data.candles)


_SQL_BY_STAGE = {
    "post_rows": "FROM posts",
    "distinct_posts": CURRENT_POSTS_SQL,
    "posts_with_symbols": POSTS_NORMALIZE_SQL,
    "mentions": TICKER_MENTIONS_SQL,
    "first_mentions": PICKS_SQL,
    "candle_rows": "FROM candles",
    "distinct_candles": CURRENT_CANDLES_SQL,
    "results": RETURNS_SINCE_MENTION_SQL,
    "rejects": f"""
        FROM ({PICKS_SQL}) ANTI JOIN ({RETURNS_SINCE_MENTION_SQL}) USING (screen_name, ticker)
    """,
}
RUN_STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows FROM ({sql})"
    for stage, sql in _SQL_BY_STAGE.items()
)


def quote_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every quote response as ok, empty or malformed, with the period it covers."""
    return price_audits.validate_responses(Dataset(spark, data_dir).responses)


QUOTE_RESPONSE_VALIDATION_SQL = f"""
    SELECT response_id, ticker,
           CASE WHEN times IS NULL THEN 'malformed_response'
                WHEN len(times) = 0 THEN 'empty_response' ELSE 'ok' END AS status,
           if(len(times) > 0, len(entries), 0) AS n_candles,
           list_min(times) AS first_ts, list_max(times) AS last_ts
    FROM (
        SELECT *, [
            epoch_ms((entry ->> 'datetime')::BIGINT) FOR entry IN entries IF {TIME_IN_RANGE_EXPR}
        ] AS times
        FROM ({DECODED_RESPONSES_SQL})
    )
"""


def rejected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write first mentions that cannot be priced from the responses, with a rejection reason."""
    data = Dataset(spark, data_dir)
    return loads.load_rejects(
        data.picks, data.responses, make_scratch_folder(spark, "rejects")
    )


REJECTED_TICKERS_SQL = f"""
    WITH history AS ({QUOTE_HISTORY_INGEST_SQL}), last_answers AS (
        SELECT ticker, status
        FROM quote_responses JOIN ({QUOTE_RESPONSE_VALIDATION_SQL}) USING (response_id, ticker)
        QUALIFY row_number() OVER (
            PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC
        ) = 1
    )
    SELECT picks.*, CASE WHEN status IS NULL THEN 'no_response'
        WHEN ticker IN (SELECT ticker FROM history) THEN 'no_candle_in_range'
        ELSE status END AS reason
    FROM ({PICKS_SQL}) picks LEFT JOIN last_answers USING (ticker)
    WHERE NOT EXISTS (FROM history WHERE history.ticker = picks.ticker AND ts >= first_mention_date)
"""


def ticker_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine picks whose ticker exceeds the database column width, and return all picks."""
    picks = Dataset(spark, data_dir).picks
    accepted, rejected = loads.load_width_checked(
        picks, make_scratch_folder(spark, "widths")
    )
    return accepted.unionByName(rejected)


TICKER_WIDTH_CHECK_SQL = f"""
    SELECT *, length(ticker)::INT AS width, CASE WHEN width <= 5 THEN 'ok'
        WHEN width <= 10 THEN 'too_wide_for_results' ELSE 'too_wide_for_queue' END AS verdict
    FROM ({PICKS_SQL})
"""


def timeline_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each crawl for missing pages, malformed pages, duplicate posts and completeness."""
    return post_audits.audit_pagination(
        decode_pages(Dataset(spark, data_dir).read("timeline_pages"))
    )


TIMELINE_PAGING_AUDIT_SQL = f"""
    WITH crawls AS (
        SELECT screen_name, crawl_id, count(*) AS n_pages, count(*) - count(entries) AS n_bad_pages,
               max(page_no) AS last_no, list(if(entries IS NULL, 0, page_no)) AS good_numbers,
               list(if(len(entries) = 0, page_no, NULL)) AS empty_numbers,
               flatten(list([(entry ->> 'id')::BIGINT FOR entry IN entries])) AS ids
        FROM ({DECODED_PAGES_SQL}) GROUP BY screen_name, crawl_id
    )
    SELECT screen_name, crawl_id, n_pages, n_bad_pages,
           len([n FOR n IN generate_series(1, last_no) IF NOT list_contains(good_numbers, n)])
               AS n_missing_pages,
           len(list_distinct(ids)) AS n_posts, list_count(ids) - n_posts AS n_repeats,
           n_missing_pages = 0 AND list_contains(empty_numbers, last_no) AS complete
    FROM crawls
"""


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw price feed that can distort returns, per ticker."""
    return price_audits.audit_candle_quality(Dataset(spark, data_dir).candles)


CANDLE_QUALITY_AUDIT_SQL = f"""
    SELECT ticker, count(*) AS n_rows, count(*) - count(ts) AS n_no_time,
           count(ts) - count(DISTINCT ts) AS n_surplus,
           count(DISTINCT ts) FILTER (n_versions > 1) AS n_conflicts,
           count(*) FILTER (open + close + high + low IS NULL) AS n_missing_price,
           count(*) FILTER (open <= 0 OR close <= 0 OR high <= 0 OR low <= 0) AS n_not_positive,
           count(*) FILTER (
               open > 0 AND close > 0 AND high > 0 AND low > 0
               AND (high < open OR high < close OR high < low OR low > open OR low > close)
           ) AS n_inconsistent
    FROM (
        SELECT *, count(DISTINCT [open, close, high, low]) OVER (PARTITION BY ticker, ts) n_versions
        FROM ({FINITE_CANDLES_SQL})
    )
    GROUP BY ticker
"""


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive trading days on which a ticker has no candle (halts or feed outages)."""
    return price_audits.candle_gaps(Dataset(spark, data_dir).candles)


CANDLE_GAPS_SQL = f"""
    WITH quoted AS ({_QUOTED_DAYS_SQL}), steps AS (
        SELECT ticker, day AS paused, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS resumed
        FROM quoted
    )
    SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
    FROM steps JOIN (SELECT DISTINCT day FROM quoted) ON paused < day AND day < resumed
    GROUP BY ticker, paused
"""


def quote_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history to backfill for each mentioned ticker, across all accounts."""
    data = Dataset(spark, data_dir)
    return price_audits.build_quote_request_plan(data.picks, data.candles)


QUOTE_REQUEST_PLAN_SQL = f"""
    WITH quoted AS ({_QUOTED_DAYS_SQL}), needs AS (
        SELECT ticker, count(*) AS n_accounts, min(first_mention_date) AS needed_from
        FROM ({PICKS_SQL}) GROUP BY ticker
    ), missing AS (
        SELECT ticker, day FROM needs JOIN (SELECT DISTINCT day FROM quoted) ON day >= needed_from
        EXCEPT SELECT ticker, day FROM quoted
    )
    SELECT ticker, n_accounts, needed_from, count(day) AS missing_days, min(day) AS fetch_from
    FROM needs LEFT JOIN missing USING (ticker) GROUP BY ticker, n_accounts, needed_from
"""


def cashtag_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashtags present in a post's text but not its symbols, which the report misses."""
    return post_audits.find_unlisted_cashtags(Dataset(spark, data_dir).posts)


CASHTAG_TEXT_AUDIT_SQL = rf"""
    SELECT screen_name, id, upper(unnest(
        regexp_extract_all(text, '(?:^|[^A-Za-z0-9])\$([A-Za-z]+(?:[._][A-Za-z]+)*)', 1)
    )) AS ticker
    FROM ({CURRENT_POSTS_SQL})
    EXCEPT SELECT screen_name, id, ticker FROM ({build_tickers_sql(CURRENT_POSTS_SQL)})
"""


def unquoted_ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each mentioned ticker without price data to the most likely quoted ticker."""
    data = Dataset(spark, data_dir)
    return post_audits.suggest_tickers(data.picks, data.candles)


UNQUOTED_TICKER_SUGGESTIONS_SQL = f"""
    WITH mentioned AS (SELECT ticker, count(*) AS n_accounts FROM ({PICKS_SQL}) GROUP BY ticker),
    quoted AS (
        SELECT ticker AS q, coalesce(n_accounts, 0) AS n_picks
        FROM (SELECT DISTINCT ticker FROM candles) LEFT JOIN mentioned USING (ticker)
    ), unquoted AS (FROM mentioned WHERE ticker NOT IN (SELECT q FROM quoted)),
    candidates AS (
        SELECT ticker, q, n_picks FROM unquoted JOIN quoted ON abs(length(ticker) - length(q)) <= 1
        WHERE list_bool_or([
            left(ticker, i - 1) = left(q, i - 1) AND (
                substr(ticker, i + 1) IN (substr(q, i), substr(q, i + 1))
                OR substr(ticker, i) = substr(q, i + 1)
            ) FOR i IN generate_series(1, length(ticker) + 1)
        ])
    )
    SELECT ticker, n_accounts, count(q) AS n_candidates,
           first(q ORDER BY n_picks DESC, q) AS suggestion
    FROM unquoted LEFT JOIN candidates USING (ticker) GROUP BY ticker, n_accounts
"""


def timeline_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page requests, with ``max_id`` cursors, needed to repair or finish each crawl."""
    return post_audits.build_page_requests(
        decode_pages(Dataset(spark, data_dir).read("timeline_pages"))
    )


TIMELINE_REQUEST_PLAN_SQL = f"""
    WITH decoded AS ({DECODED_PAGES_SQL}), needed AS (
        SELECT DISTINCT screen_name, crawl_id, 1 AS page_no, NULL::BIGINT AS max_id FROM decoded
        UNION ALL
        SELECT screen_name, crawl_id, page_no + 1, (entry ->> 'id')::BIGINT - 1
        FROM (SELECT *, unnest(entries) AS entry FROM decoded) WHERE (entry ->> 'id') IS NOT NULL
    )
    SELECT screen_name, crawl_id, page_no, min(max_id) AS max_id
    FROM needed ANTI JOIN (FROM decoded WHERE entries IS NOT NULL)
    USING (screen_name, crawl_id, page_no) GROUP BY screen_name, crawl_id, page_no
"""


def tracked_account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manually maintained account list for post coverage and case mismatches."""
    data = Dataset(spark, data_dir)
    return post_audits.audit_account_coverage(data.read("tracked_accounts"), data.posts)


TRACKED_ACCOUNT_COVERAGE_SQL = f"""
    WITH timelines AS (
        SELECT screen_name AS name, count(DISTINCT id) AS n, max(fetched_at) AS last_fetched_at
        FROM ({CURRENT_POSTS_SQL}) GROUP BY name
    ), listed AS (
        SELECT DISTINCT screen_name, (
            SELECT first(name ORDER BY n DESC, name) FROM timelines
            WHERE lower(name) = lower(screen_name)
        ) AS meant
        FROM tracked_accounts WHERE screen_name IS NOT NULL
    )
    SELECT screen_name, coalesce(n, 0) AS n_posts, last_fetched_at,
           if(n > 0, 'covered', if(meant IS NULL, 'unknown', 'wrong_case')) AS verdict,
           if(n > 0, NULL, meant) AS suggestion
    FROM listed LEFT JOIN timelines ON name = screen_name
"""


def stale_returns(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find report rows whose latest price is stale because the ticker's series has ended."""
    data = Dataset(spark, data_dir)
    return price_audits.find_stale_results(data.picks, data.candles, as_of)


STALE_RETURNS_SQL = f"""
    WITH quoted AS (
        SELECT ticker, ts::DATE AS day FROM ({FINITE_CANDLES_SQL}) WHERE day <= fetched_at::DATE
    )
    SELECT screen_name, ticker, first_mention_date, max(day) AS last_day,
           ((SELECT max(day) FROM quoted) - max(day))::INT AS days_stale
    FROM ({PICKS_SQL}) JOIN quoted USING (ticker) WHERE day >= first_mention_date
    GROUP BY screen_name, ticker, first_mention_date HAVING max(day) < (SELECT max(day) FROM quoted)
"""


def price_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the price feed with fetched history, counting overlap and mismatches per ticker."""
    data = Dataset(spark, data_dir)
    return price_audits.compare_sources(data.candles, explode_candles(data.responses))


PRICE_SOURCE_COMPARISON_SQL = f"""
    SELECT ticker, count(*) - count(b.ts) AS n_feed_only, count(*) - count(a.ts) AS n_fetched_only,
           count(*) FILTER (a.ts = b.ts) AS n_common,
           count(*) FILTER (a.ts = b.ts AND
               [a.open, a.close, a.high, a.low] IS DISTINCT FROM [b.open, b.close, b.high, b.low]
           ) AS n_different,
           max(abs((b.close - a.close) / nullif(a.close, 0))) AS max_close_gap
    FROM ({CURRENT_CANDLES_SQL}) a FULL JOIN ({QUOTE_HISTORY_INGEST_SQL}) b USING (ticker, ts)
    GROUP BY ticker
"""
