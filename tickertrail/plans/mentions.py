"""Extract ticker mentions from posts and derive each account's picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size, struct, when

from tickertrail.functions.symbols import to_ticker
from tickertrail.functions.times import (
    SECONDS_PER_DAY,
    time_bucket,
    seconds_between,
    utc_day,
)
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import (
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tickertrail.schemas import MENTION_KEY, PICK_KEY, READY
from tickertrail.sources.scratch import materialize


def explode_tickers(posts: DataFrame) -> DataFrame:
    """Explode parsed posts with a valid timestamp to one row per ``ticker``, keeping duplicates."""
    # Check the timestamp inside the generator rather than in a filter so it is parsed only once.
    symbol = explode(when(col("posted_at").isNotNull(), col("symbols")))
    return (
        posts.filter(size("symbols") > 0)
        .withColumn("ticker", symbol)
        .withColumn("ticker", to_ticker("ticker"))
        .filter(col("ticker") != "")
    )


def ticker_mentions(posts: DataFrame) -> DataFrame:
    """Return distinct mentions by account, ticker and post timestamp, with their UTC date."""
    mentions = explode_tickers(posts).select(*MENTION_KEY).distinct()
    return mentions.withColumn("mention_date", utc_day("posted_at"))


def first_post_times(posts: DataFrame) -> DataFrame:
    """Return the earliest mention timestamp per account and ticker as ``first_posted_at``."""
    return (
        explode_tickers(posts)
        .groupBy(*PICK_KEY)
        .agg(F.min("posted_at").alias("first_posted_at"))
    )


def first_mentions(posts: DataFrame) -> DataFrame:
    """Return picks: one row per account and ticker, with the UTC date of the first mention."""
    first_mention_date = utc_day("first_posted_at").alias("first_mention_date")
    return first_post_times(posts).select(*PICK_KEY, first_mention_date)


def to_pending_entries(picks: DataFrame) -> DataFrame:
    """Convert picks to work table entries that are ready for pricing."""
    return picks.withColumn("status", lit(READY))


def first_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp, id and ``columns`` of each pick's first post; lowest id breaks ties."""
    first_post = F.min(struct("posted_at", "id", *columns)).alias("post")
    return (
        explode_tickers(posts)
        .groupBy(*PICK_KEY)
        .agg(first_post)
        .select(*PICK_KEY, "post.*")
    )


def mention_sequence(mentions: DataFrame) -> DataFrame:
    """Number mentions from 0 per account and ticker, adding the seconds since the previous one."""
    numbered = with_running_aggregates(
        mentions,
        group=PICK_KEY,
        bucket=time_bucket("posted_at", 7 * SECONDS_PER_DAY),
        order=["posted_at"],
        idx_cnt=running_count(),
        previous=running_max(col("posted_at")),
    )
    gap_seconds = seconds_between("previous", "posted_at").alias(
        "seconds_since_previous"
    )
    return numbered.select(*MENTION_KEY, "idx_cnt", gap_seconds)


def rank_first_movers(first_times: DataFrame) -> DataFrame:
    """Rank each ticker's accounts by first mention time, with their lag behind the first mover.

    Ties are aggregated before ranking, so each daily bucket has at most one row per second,
    regardless of the number of accounts.
    """
    picks = materialize(first_times)
    tie_counts = picks.groupBy("ticker", "first_posted_at").agg(
        count("*").alias("n_tied")
    )
    running_counts = with_running_aggregates(
        tie_counts,
        group=["ticker"],
        bucket=time_bucket("first_posted_at", SECONDS_PER_DAY),
        order=["first_posted_at"],
        n_ahead=running_sum(col("n_tied")),
    )
    first_movers = picks.groupBy("ticker").agg(
        count("*").alias("n_accounts"),
        F.min(struct("first_posted_at", "screen_name")).alias("leader"),
    )
    ranked = picks.join(running_counts, ["ticker", "first_posted_at"])
    return salted_join(
        ranked, first_movers, ["ticker"], spread_by=["screen_name"]
    ).select(
        *PICK_KEY,
        "first_posted_at",
        "n_accounts",
        (col("n_ahead") + 1).alias("place"),
        col("leader.screen_name").alias("first_mover"),
        seconds_between("leader.first_posted_at", "first_posted_at").alias(
            "seconds_behind"
        ),
    )
