"""Column expressions for price validation, returns and candle version precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

PRICE_COLUMNS = ["open", "close", "high", "low"]
# Maps each delta column to its source price column, in report order.
DELTA_COLUMNS = {
    "high_delta": "high",
    "low_delta": "low",
    "close_delta": "close",
    "open_delta": "open",
}

CANDLE_TYPE = """STRUCT<
    ts: TIMESTAMP, fetched_at: TIMESTAMP, open: DOUBLE, close: DOUBLE, high: DOUBLE, low: DOUBLE
>"""


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def all_prices_positive() -> Column:
    """Return whether all four OHLC prices are non-null and positive."""
    return least(*[coalesce(price_col, lit(0.0)) for price_col in PRICE_COLUMNS]) > 0


def relative_change(start: Column, end: Column) -> Column:
    """Return ``(end - start) / start``, or null if either is null or ``start`` is zero."""
    return try_divide(end - start, start)


def price_deltas(earliest: Column, latest: Column) -> list[Column]:
    """Return each price's relative change between two candles, aliased to its report column."""
    return [
        relative_change(earliest[price_col], latest[price_col]).alias(delta_col)
        for delta_col, price_col in DELTA_COLUMNS.items()
    ]


def candle_struct() -> Column:
    """Pack a candle into a sortable struct. For equal ``ts``, the greater one takes precedence."""
    return struct("ts", "fetched_at", *PRICE_COLUMNS)


def negate_candle_timestamp(candle: Column) -> Column:
    """Negate ``ts`` so that ``max`` selects the latest version of the earliest candle.

    Applying this twice restores the original candle.
    """
    return candle.withField("ts", timestamp_micros(-unix_micros(candle["ts"])))
