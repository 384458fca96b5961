"""Parse raw price-history responses: JSON objects containing an array of candles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode_outer,
    forall,
    isnotnull,
    timestamp_millis,
    try_validate_utf8,
    when,
)

from tickertrail.functions.prices import PRICE_COLUMNS, finite_or_null
from tickertrail.functions.strict_json import valid_document_or_null, parse_json
from tickertrail.operators.joins import salted_join

OK = "ok"
EMPTY = "empty_response"
MALFORMED = "malformed_response"
TIME_OUT_OF_RANGE = "candle_time_out_of_range"

RESPONSE_SCHEMA = """
    candles: ARRAY<STRUCT<datetime: BIGINT, open: DOUBLE, close: DOUBLE, high: DOUBLE, low: DOUBLE>>
"""

# The supported timestamp range, years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def filter_by_tickers(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter raw responses to the distinct ``tickers`` without parsing their bodies.

    Call this before decoding, which dominates the cost per response. If ``tickers`` is
    materialized, Spark knows its size and broadcasts it when possible, so no bodies are shuffled.
    """
    return salted_join(responses, tickers, ["ticker"], ["response_id"], "left_semi")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with parsed ``entries``, their time range and a ``status``.

    Malformed responses get null entries; partially parsed data is discarded. In valid responses,
    candles with out-of-range timestamps are dropped and the timestamps recorded in ``odd_times``.
    A response with no remaining candles is marked empty.
    """
    body_text = try_validate_utf8(col("body").cast("string"))
    parsed_df = responses.withColumn("body", parse_json(body_text, RESPONSE_SCHEMA))

    document = valid_document_or_null(col("body"))
    entries = coalesce(document["candles"], array())
    is_valid = document.isNotNull() & forall(entries, isnotnull)
    decoded_df = parsed_df.withColumn("entries", when(is_valid, entries)).drop("body")

    entries = col("entries")
    times = col("entries.datetime")
    has_invalid_time = _is_time_out_of_range(array_min(times)) | _is_time_out_of_range(
        array_max(times)
    )
    in_range_entries = F.filter(
        entries, lambda entry: ~_is_time_out_of_range(entry["datetime"])
    )
    validated_columns = {
        "odd_times": when(has_invalid_time, F.filter(times, _is_time_out_of_range)),
        "entries": when(has_invalid_time, in_range_entries).otherwise(entries),
    }
    status = when(entries.isNull(), MALFORMED).when(array_max(times).isNull(), EMPTY)
    summary_columns = {
        "status": status.otherwise(OK),
        "first_ts": timestamp_millis(array_min(times)),
        "last_ts": timestamp_millis(array_max(times)),
    }
    return decoded_df.withColumns(validated_columns).withColumns(summary_columns)


def extract_candle_fields(entry: Column) -> list[Column]:
    """Return the ``ts``, ``fetched_at`` and price columns for a decoded response entry."""
    prices = [finite_or_null(entry[price]).alias(price) for price in PRICE_COLUMNS]
    return [timestamp_millis(entry["datetime"]).alias("ts"), col("fetched_at"), *prices]


def explode_candles(decoded_responses: DataFrame) -> DataFrame:
    """Return one row per candle, keeping duplicates and corrections as in the raw price feed."""
    # An inner explode would make Spark add a filter that parses every body a second time.
    exploded_df = decoded_responses.withColumn("entry", explode_outer("entries"))
    timestamped_df = exploded_df.filter(col("entry.datetime").isNotNull())
    return timestamped_df.select("ticker", *extract_candle_fields(col("entry")))


def get_failed_responses(decoded_responses: DataFrame) -> DataFrame:
    """Return responses that are empty, malformed or had out-of-range candles, with a ``reason``."""
    is_ok = col("status") == OK
    reason = when(is_ok, TIME_OUT_OF_RANGE).otherwise(col("status")).alias("reason")
    failed_df = decoded_responses.filter(~is_ok | col("odd_times").isNotNull())
    return failed_df.select("response_id", "ticker", "fetched_at", reason, "odd_times")


def _is_time_out_of_range(time: Column) -> Column:
    return ~time.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)
