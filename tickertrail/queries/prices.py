"""Queries for price series, daily bars and the market index."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs import loads
from tickertrail.plans import candles, market
from tickertrail.sources.scratch import make_scratch_folder

# SQL aggregates for the relative change in each OHLC price from a group's first to last candle.
DELTA_EXPRS = ", ".join(
    f"""(arg_max_null({price_col}, ts) - arg_min_null({price_col}, ts))
        / nullif(arg_min_null({price_col}, ts), 0) AS {price_col}_delta"""
    for price_col in ("high", "low", "close", "open")
)
_LATEST_VERSION_CLAUSE = """
    QUALIFY row_number() OVER (
        PARTITION BY ticker, ts ORDER BY fetched_at DESC, open DESC NULLS LAST,
        close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
    ) = 1
"""

FINITE_CANDLES_SQL = """
    SELECT ticker, make_timestamp(epoch_us(ts)) AS ts,
           if(isfinite(open), open, NULL) AS open, if(isfinite(close), close, NULL) AS close,
           if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM candles
"""
CURRENT_CANDLES_SQL = f"""
    SELECT * FROM ({FINITE_CANDLES_SQL}) WHERE ts IS NOT NULL {_LATEST_VERSION_CLAUSE}
"""


def quote_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price history responses into a candles table, quarantining invalid responses."""
    responses = Dataset(spark, data_dir).read("quote_responses")
    return loads.load_quotes(responses, make_scratch_folder(spark, "quotes")).candles


# SQL predicate that checks the candle timestamp in column ``entry`` is within years 1 to 9999.
TIME_IN_RANGE_EXPR = (
    "(entry ->> 'datetime')::BIGINT BETWEEN -62135596800000 AND 253402300799999"
)
DECODED_RESPONSES_SQL = """
    WITH texts AS (SELECT *, try(decode(body)) AS text FROM quote_responses),
    documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts)
    SELECT response_id, ticker, make_timestamp(epoch_us(fetched_at)) AS fetched_at, CASE
        WHEN json_type(doc) = 'OBJECT'
         AND coalesce(json_type(doc, '$.candles'), 'NULL') IN ('ARRAY', 'NULL')
         AND list_has_all(['OBJECT'], json_type(doc, '$.candles[*]'))
         AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.candles[*].datetime'))
         AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
             json_type(doc, '$.candles[*].open') || json_type(doc, '$.candles[*].close')
             || json_type(doc, '$.candles[*].high') || json_type(doc, '$.candles[*].low'))
        THEN [c FOR c IN json_extract(doc, '$.candles[*]') IF (c ->> 'datetime') IS NOT NULL]
        END AS entries
    FROM documents
"""
QUOTE_HISTORY_INGEST_SQL = f"""
    WITH received AS (
        SELECT ticker, epoch_ms((entry ->> 'datetime')::BIGINT) AS ts,
               (entry ->> 'open')::DOUBLE AS open, (entry ->> 'close')::DOUBLE AS close,
               (entry ->> 'high')::DOUBLE AS high, (entry ->> 'low')::DOUBLE AS low, fetched_at
        FROM (SELECT ticker, fetched_at, unnest(entries) AS entry FROM ({DECODED_RESPONSES_SQL}))
        WHERE {TIME_IN_RANGE_EXPR}
    )
    SELECT * FROM received {_LATEST_VERSION_CLAUSE}
"""


def candles_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate candles to their latest version and rank them by recency per ticker."""
    return candles.rank_by_recency(
        candles.deduplicate_candles(Dataset(spark, data_dir).candles)
    )


CANDLES_NEWEST_FIRST_SQL = f"""
    SELECT * EXCLUDE (fetched_at), row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS place
    FROM ({CURRENT_CANDLES_SQL})
"""


def candle_series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last candle and the relative OHLC changes between them."""
    return candles.series_endpoints(Dataset(spark, data_dir).candles)


CANDLE_SERIES_ENDPOINTS_SQL = f"""
    SELECT ticker, count(*) AS n_candles, min(ts) AS first_ts, max(ts) AS last_ts,
           arg_min_null(close, ts) AS first_close, arg_max_null(close, ts) AS last_close, {DELTA_EXPRS}
    FROM ({CURRENT_CANDLES_SQL}) GROUP BY ticker
"""


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample valid candles of any interval to one bar per ticker and day, with daily returns."""
    return Dataset(spark, data_dir).bars


DAILY_BARS_SQL = f"""
    WITH days AS (
        SELECT ticker, ts::DATE AS day, arg_min(open, ts) AS open, arg_max(close, ts) AS close,
               max(high) AS high, min(low) AS low, count(*) AS n_candles
        FROM ({CURRENT_CANDLES_SQL}) WHERE open > 0 AND close > 0 AND high > 0 AND low > 0
        GROUP BY ticker, day
    )
    SELECT *, (close - lag(close) OVER series) / lag(close) OVER series AS day_return
    FROM days WINDOW series AS (PARTITION BY ticker ORDER BY day)
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight index of all quoted tickers as the benchmark for picks."""
    return market.market_index(Dataset(spark, data_dir).bars)


MARKET_INDEX_SQL = f"""
    SELECT *, 100 * product(1 + index_return) OVER (ORDER BY day) AS index_level
    FROM (
        SELECT day, count(day_return) AS n_tickers, coalesce(avg(day_return), 0) AS index_return
        FROM ({DAILY_BARS_SQL}) GROUP BY day
    )
"""


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's market beta, to separate outperformance from market exposure."""
    return market.market_beta(Dataset(spark, data_dir).bars)


def build_correlation_sql(x: str, y: str) -> str:
    """Build a SQL expression for the correlation of two columns, null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


TICKER_MARKET_BETA_SQL = f"""
    SELECT ticker, count(*) AS n_days,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
           pow({build_correlation_sql("x", "y")}, 2) AS r_squared
    FROM (
        SELECT ticker, index_return AS x, day_return AS y
        FROM ({DAILY_BARS_SQL}) JOIN ({MARKET_INDEX_SQL}) USING (day) WHERE day_return IS NOT NULL
    )
    GROUP BY ticker HAVING count(*) >= 20
"""
