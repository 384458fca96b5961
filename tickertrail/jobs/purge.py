"""Purge untracked accounts from the stored posts and results."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    size,
    when,
)

from tickertrail import schemas
from tickertrail.functions.times import utc_day
from tickertrail.functions.wording import is_repost, extract_reposted_account
from tickertrail.operators.joins import salted_join
from tickertrail.plans.candles import candles_since, day_ends
from tickertrail.plans.mentions import first_mentions, explode_tickers
from tickertrail.plans.posts import filter_by_accounts, parse_posts
from tickertrail.plans.returns import RESULT_COLUMNS, compute_returns_since_mention
from tickertrail.schemas import PICK_KEY, POST_KEY
from tickertrail.sources import files
from tickertrail.sources.scratch import materialize, release_materialized
from tickertrail.sources.tables import VersionedTable, partition_by_month

# Raw posts that match on these columns are duplicates.
_FETCH_KEY = [*POST_KEY, "fetched_at"]
# Salt columns for skew from heavily reposted accounts. Deriving picks needs these columns anyway.
_POST_SPREAD = ["screen_name", "posted_at"]


class PurgeResult(NamedTuple):
    """The outcome of a purge for each result, and the cleanup left to the stores' owner."""

    # Current state of each pre-purge result, with its ``action``: erased, withdrawn, redated, kept.
    outcomes: DataFrame
    # Superseded folders from other runs. They may contain purged rows and are safe to delete.
    folders_to_delete: list[str]


class AccountStores:
    """The tables in ``output_dir`` that hold every fetch of every post and the derived results."""

    def __init__(self, spark: SparkSession, output_dir: str):
        raw_schema = schemas.INPUT_SCHEMAS["posts"]
        monthly_partitioning = partition_by_month(utc_day("fetched_at"))
        self.posts = VersionedTable(
            spark,
            f"{output_dir}/post_store",
            raw_schema,
            _FETCH_KEY,
            monthly_partitioning,
        )
        self.results = VersionedTable(
            spark, f"{output_dir}/result_store", schemas.RESULTS_SCHEMA, PICK_KEY
        )

    def is_loaded(self) -> bool:
        """Return whether a `load` has completed."""
        return self.results.version() >= 0

    def load(self, raw_posts: DataFrame, candles: DataFrame) -> None:
        """Overwrite both tables with ``raw_posts`` and the results computed from them."""
        picks = first_mentions(parse_posts(self.posts.replace(raw_posts)))
        self.results.replace(compute_returns_since_mention(picks, day_ends(candles)))

    def purge(self, tracked: DataFrame, candles: DataFrame) -> PurgeResult:
        """Delete the posts and results of accounts not in ``tracked``, and reposts of those posts.

        If such a repost set the first mention date of a tracked account's result, the result is
        recomputed from the remaining posts, or withdrawn if they yield none. No other results are
        recomputed, and only the monthly partitions that contain a purged post are rewritten.

        Results are updated first, because the posts to be deleted identify which ones are stale.
        A rerun therefore completes an interrupted purge, and repeating a purge writes nothing.
        """
        allowlist = materialize(tracked.select("screen_name").dropna().distinct())
        raw_posts = self.posts.read()
        pick_dates = self.results.read().select(*PICK_KEY, "first_mention_date")
        before = materialize(
            _flag_listed_accounts(
                pick_dates, "screen_name", allowlist, "is_listed", ["ticker"]
            )
        )
        self._correct_results(
            _flag_listed_posts(parse_posts(raw_posts), allowlist), before, candles
        )
        erased_keys = materialize(_find_erased_keys(raw_posts, allowlist))
        if not erased_keys.isEmpty():
            self.posts.delete(erased_keys.distinct())
        outcomes = materialize(_classify_outcomes(before, self.results.read()))
        release_materialized(allowlist, before, erased_keys)
        return PurgeResult(outcomes, self._clear_superseded())

    def _correct_results(
        self, flagged_posts: DataFrame, before: DataFrame, candles: DataFrame
    ) -> None:
        listed_picks = before.filter("is_listed")
        unlisted_picks = before.filter(~col("is_listed"))
        stored_dates = listed_picks.withColumnRenamed(
            "first_mention_date", "erased_date"
        )
        affected_picks = _find_affected_picks(flagged_posts)
        stale_picks = materialize(
            affected_picks.join(stored_dates, [*PICK_KEY, "erased_date"], "left_semi")
        )
        keys_to_remove = unlisted_picks.select(*PICK_KEY).unionByName(
            stale_picks.select(*PICK_KEY)
        )
        if not keys_to_remove.isEmpty():
            picks = materialize(
                stale_picks.drop("erased_date").dropna(subset="first_mention_date")
            )
            corrected = materialize(
                compute_returns_since_mention(
                    picks, day_ends(candles_since(picks, candles))
                )
            )
            self.results.upsert(corrected, removed=keys_to_remove)
            release_materialized(picks, corrected)
        release_materialized(stale_picks)

    def _clear_superseded(self) -> list[str]:
        """Delete the superseded folders written by this run and return the remaining ones."""
        remaining_folders = []
        for folder in [
            *self.posts.superseded_folders(),
            *self.results.superseded_folders(),
        ]:
            if files.is_owned_folder(folder):
                files.remove_owned_folder(self.posts.spark, folder)
            else:
                remaining_folders.append(folder)
        return remaining_folders


def _flag_listed_posts(posts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the allowlisted accounts' posts that mention a symbol, with an ``is_erased`` flag."""
    with_source = posts.filter(size("symbols") > 0).withColumn(
        "source", _source_account()
    )
    projected = with_source.select(*_FETCH_KEY, "posted_at", "symbols", "source")
    return _with_erased_flag(filter_by_accounts(projected, allowlist), allowlist)


def _with_erased_flag(listed_posts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add ``is_erased``, which is true for posts whose ``source`` is not in ``allowlist``."""
    flagged = _flag_listed_accounts(
        listed_posts, "source", allowlist, "has_listed_source", _POST_SPREAD
    )
    return flagged.withColumn("is_erased", ~col("has_listed_source"))


def _source_account() -> Column:
    """Return a post's original author: the reposted account if any, otherwise the poster."""
    return coalesce(
        when(is_repost("text"), extract_reposted_account("text")), "screen_name"
    )


def _find_affected_picks(flagged_posts: DataFrame) -> DataFrame:
    """Return the picks mentioned in an erased post, with the earliest such date as ``erased_date``.

    ``first_mention_date`` is computed from the remaining posts, and is null if none mentions the
    pick.
    """
    is_erased = col("is_erased")
    posted_at = col("posted_at")
    picks = (
        explode_tickers(flagged_posts)
        .groupBy(*PICK_KEY)
        .agg(
            utc_day(F.min(when(is_erased, posted_at))).alias("erased_date"),
            utc_day(F.min(when(~is_erased, posted_at))).alias("first_mention_date"),
        )
    )
    return picks.filter(isnotnull("erased_date"))


def _find_erased_keys(raw_posts: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return the keys of posts whose poster or source is not allowlisted. Keys may repeat."""
    accounts = explode(array_distinct(array("screen_name", _source_account())))
    post_accounts = raw_posts.select(*_FETCH_KEY, accounts.alias("account"))
    allowed_accounts = allowlist.withColumnRenamed("screen_name", "account")
    return salted_join(
        post_accounts, allowed_accounts, ["account"], _FETCH_KEY, "left_anti"
    ).select(*_FETCH_KEY)


def _classify_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    old_date = col("old_date")
    new_date = col("first_mention_date")
    previous = before.withColumnRenamed("first_mention_date", "old_date")
    action = (
        when(~col("is_listed"), "erased")
        .when(new_date.isNull(), "withdrawn")
        .when(new_date != old_date, "redated")
        .otherwise("kept")
    )
    return previous.join(after, PICK_KEY, "left").select(
        *RESULT_COLUMNS, action.alias("action")
    )


def _flag_listed_accounts(
    df: DataFrame,
    account: str,
    allowlist: DataFrame,
    flag_col: str,
    spread_by: list[str],
) -> DataFrame:
    account_flags = allowlist.select(
        col("screen_name").alias(account), lit(True).alias(flag_col)
    )
    return salted_join(df, account_flags, [account], spread_by, "left").fillna(
        False, [flag_col]
    )
