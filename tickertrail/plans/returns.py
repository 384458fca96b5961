"""Compute the pipeline's main result: price returns since a mention."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from tickertrail import schemas
from tickertrail.functions.prices import (
    CANDLE_TYPE,
    DELTA_COLUMNS,
    price_deltas,
    relative_change,
)
from tickertrail.functions.times import seconds_between, utc_day
from tickertrail.operators.asof import (
    join_following,
    join_next_day,
    join_previous,
    join_within,
)
from tickertrail.operators.joins import salted_join
from tickertrail.operators.versions import reduce_by_key
from tickertrail.plans.candles import endpoint_aggregates, endpoints_by_second
from tickertrail.schemas import CANDLE_KEY, MENTION_KEY, PICK_KEY
from tickertrail.sources.responses import OK

NO_RESPONSE = "no_response"
NO_CANDLE_IN_RANGE = "no_candle_in_range"

RESULT_COLUMNS = [*PICK_KEY, "first_mention_date", *DELTA_COLUMNS]
# A result plus the two candles it compares, so it can be repriced without rereading history.
LIVE_RESULTS_SCHEMA = (
    f"{schemas.RESULTS_SCHEMA}, earliest {CANDLE_TYPE}, latest {CANDLE_TYPE}"
)


def price_picks(
    picks: DataFrame, daily_endpoints: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``base_ts``, ``latest_ts`` and the four price deltas to each pick.

    Deltas compare the base candle, the ticker's earliest at or after UTC midnight of
    ``first_mention_date``, with its latest candle. With ``how="left"``, picks without a base candle
    are kept with nulls.
    """
    return with_end_candles(picks, daily_endpoints, how).select(
        *picks.columns,
        col("earliest.ts").alias("base_ts"),
        col("latest.ts").alias("latest_ts"),
        *price_deltas(col("earliest"), col("latest")),
    )


def with_end_candles(
    picks: DataFrame, daily_endpoints: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each pick's ``earliest`` and ``latest`` candle on or after its first mention date."""
    return join_next_day(
        picks, "first_mention_date", daily_endpoints, how, ["latest"]
    ).drop("day")


def repriced(stored: DataFrame, found: DataFrame) -> DataFrame:
    """Merge ``found``, the output of `with_end_candles`, into ``stored`` and recompute the deltas.

    The result follows `LIVE_RESULTS_SCHEMA`. The first mention date and base candle only move
    earlier, and the latest candle only later, so the merge is idempotent and batches may arrive in
    any order.
    """
    merged = reduce_by_key(
        stored.select(*found.columns).unionByName(found),
        PICK_KEY,
        F.min("first_mention_date").alias("first_mention_date"),
        *endpoint_aggregates(col("earliest"), col("latest")),
    )
    return merged.select("*", *price_deltas(col("earliest"), col("latest")))


def is_priced() -> Column:
    """Return whether `price_picks` found a base candle for the pick."""
    return col("base_ts").isNotNull()


def compute_returns_since_mention(
    picks: DataFrame, daily_endpoints: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build the report rows: each pick that has a candle, with its deltas through ``as_of``."""
    if as_of is not None:
        picks = picks.filter(col("first_mention_date") <= lit(as_of))
        daily_endpoints = daily_endpoints.filter(col("day") <= lit(as_of))
    return price_picks(picks, daily_endpoints).select(*RESULT_COLUMNS)


def returns_from_post_time(
    first_post_times: DataFrame, candles: DataFrame
) -> DataFrame:
    """Compute each pick's return from the first open after the post to the last close."""
    series = endpoints_by_second(candles).select(*CANDLE_KEY, "open", "close")
    with_endpoints = join_following(first_post_times, "first_posted_at", series)
    return with_endpoints.filter(col("earliest").isNotNull()).select(
        *PICK_KEY,
        "first_posted_at",
        col("earliest.ts").alias("entry_ts"),
        col("earliest.open").alias("entry_price"),
        col("latest.close").alias("last_close"),
        relative_change(col("earliest.open"), col("latest.close")).alias("pick_return"),
    )


def price_at_mention(mentions: DataFrame, candles: DataFrame) -> DataFrame:
    """As-of join each mention to the latest candle at or before it, returning its open and age."""
    series = endpoints_by_second(candles).select(*CANDLE_KEY, "open")
    return join_previous(mentions, "posted_at", series).select(
        *MENTION_KEY,
        col("previous.ts").alias("candle_ts"),
        col("previous.open").alias("price"),
        seconds_between("previous.ts", "posted_at").alias("age_seconds"),
    )


def get_price_after_mention(
    mentions: DataFrame, candles: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the open of the first candle within ``within_seconds`` after each mention, if any."""
    # The other prices only break ties between versions with equal opens, so they can be nulled.
    null_prices = {name: lit(None).cast("double") for name in ("close", "high", "low")}
    series = endpoints_by_second(candles.withColumns(null_prices)).select(
        *CANDLE_KEY, "open"
    )
    return join_within(mentions, "posted_at", series, within_seconds).select(
        *MENTION_KEY, col("next.ts").alias("candle_ts"), col("next.open").alias("price")
    )


def find_rejected_picks(picks: DataFrame, decoded_responses: DataFrame) -> DataFrame:
    """Find picks that cannot be priced from any response, with the rejection ``reason``."""
    coverage = decoded_responses.groupBy("ticker").agg(
        utc_day(F.max("last_ts")).alias("last_day"),
        bool_or(col("status") == OK).alias("has_candles"),
        max_by("status", struct("fetched_at", "response_id")).alias("last_status"),
    )
    with_coverage = salted_join(
        picks, coverage, ["ticker"], spread_by=["screen_name"], how="left"
    )
    last_day = col("last_day")
    reason = when(col("has_candles"), NO_CANDLE_IN_RANGE).otherwise(
        coalesce("last_status", lit(NO_RESPONSE))
    )
    rejected = with_coverage.filter(
        last_day.isNull() | (last_day < col("first_mention_date"))
    )
    return rejected.select(*PICK_KEY, "first_mention_date", reason.alias("reason"))
