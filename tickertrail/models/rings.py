"""Detect promotion rings: accounts that repeatedly mention the same tickers around price spikes.

A single shared spike can be coincidence, and an account that posts about everything matches every
spike. Two accounts are therefore linked only if they share several spikes and those make up most of
their combined spikes. A ring is a connected component of the resulting graph.

Accounts with near-identical posts, such as mirrors, share any spike they hit by chance. To avoid
these false positives, only accounts that post near spikes significantly more often than expected
are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    exp,
    explode,
    lit,
    log,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tickertrail.operators.components import connected_components
from tickertrail.operators.joins import salted_join
from tickertrail.operators.similar_sets import find_similar_sets
from tickertrail.plans.accounts import compute_win_stats, with_leaderboard_rank
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import materialize

SPIKE_RETURN = 0.08
DAYS_BEFORE = 3
DAYS_AFTER = 1
MIN_SHARED_TICKERS = 3
MIN_OVERLAP = 0.5
MAX_CHANCE = 0.05


def find_promotion_rings(
    mentions: DataFrame,
    bars: DataFrame,
    spike_return: float = SPIKE_RETURN,
    max_p_value: float = MAX_CHANCE,
) -> DataFrame:
    """Run `find_rings` on the accounts whose ``timing_chance`` is at most ``max_p_value``."""
    distinct_mentions = materialize(
        mentions.select(*PICK_KEY, "mention_date").distinct()
    )
    returns = materialize(bars.select("ticker", "day", "day_return"))
    p_values = compute_timing_p_values(distinct_mentions, returns, spike_return)
    suspects = materialize(p_values.filter(col("timing_chance") <= max_p_value))
    suspect_mentions = salted_join(
        distinct_mentions,
        suspects,
        ["screen_name"],
        spread_by=["ticker"],
        how="left_semi",
    )
    return find_rings(
        find_spike_mentions(suspect_mentions, returns, spike_return)
    ).join(suspects, "screen_name")


def compute_timing_p_values(
    mentions: DataFrame, bars: DataFrame, spike_return: float = SPIKE_RETURN
) -> DataFrame:
    """Compute ``timing_chance``, an upper bound on each account's p-value for posting near spikes.

    The null hypothesis draws a random day from the ticker's own history, so following a volatile
    stock is not suspicious in itself. Posts about one ticker in the same week count as a single
    trial, since campaigns last for days.
    """
    spike_calendar = (
        _explode_mention_window(bars.filter(col("day_return").isNotNull()))
        .groupBy("ticker", "mention_date")
        .agg(bool_or(col("day_return") >= spike_return).cast("double").alias("hit"))
        .withColumn("luck", avg("hit").over(Window.partitionBy("ticker")))
    )
    flagged_mentions = salted_join(
        mentions, spike_calendar, ["ticker", "mention_date"], spread_by=["screen_name"]
    )
    rate_aggs = avg("hit").alias("hit"), avg("luck").alias("luck")
    trials = flagged_mentions.groupBy(*PICK_KEY, trunc("mention_date", "week")).agg(
        *rate_aggs
    )
    account_rates = trials.groupBy("screen_name").agg(
        *rate_aggs, count("*").alias("n_draws")
    )
    p_value = _hoeffding_bound(col("hit"), col("luck"), col("n_draws"))
    return account_rates.select("screen_name", p_value.alias("timing_chance"))


def find_spike_mentions(
    mentions: DataFrame, bars: DataFrame, spike_return: float = SPIKE_RETURN
) -> DataFrame:
    """Return the distinct account, ticker and ``spike_day`` of each mention near a price spike."""
    spike_windows = _explode_mention_window(
        bars.filter(col("day_return") >= spike_return)
    )
    spikes = spike_windows.select(
        "ticker", "mention_date", col("day").alias("spike_day")
    )
    spike_mentions = salted_join(
        mentions, spikes, ["ticker", "mention_date"], spread_by=["screen_name"]
    )
    return spike_mentions.select(*PICK_KEY, "spike_day").distinct()


def find_rings(
    spike_mentions: DataFrame,
    min_tickers: int = MIN_SHARED_TICKERS,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Return each ring member with its ``ring`` (named after its first account) and ``ring_size``.

    Shared spikes must span at least ``min_tickers`` distinct tickers, so that regular followers of
    a single volatile stock are not flagged as a ring.
    """
    spike_mentions = materialize(spike_mentions)
    spike_key = concat_ws(" ", "spike_day", "ticker")
    elements = spike_mentions.select("screen_name", spike_key).toDF("owner", "item")
    members, links = find_similar_sets(elements, min_overlap, min_size=min_tickers)
    # Link accounts with identical spike sets to their group's leader instead of pairwise.
    pairs = members.select("owner", "leader").union(
        links.select("leader_a", "leader_b")
    )
    pairs = pairs.filter(col("owner") != col("leader"))
    owner_spikes, leader_spikes = (
        spike_mentions.withColumnRenamed("screen_name", name) for name in pairs.columns
    )
    shared_spikes = salted_join(
        salted_join(pairs, owner_spikes, ["owner"], spread_by=["leader"]),
        leader_spikes,
        leader_spikes.columns,
        spread_by=["owner"],
        how="left_semi",
    )
    ticker_counts = shared_spikes.groupBy(*pairs.columns).agg(
        count_distinct("ticker").alias("n_tickers")
    )
    edges = ticker_counts.filter(col("n_tickers") >= min_tickers)
    rings = connected_components(edges, "owner", "leader").toDF("screen_name", "ring")
    ring_sizes = rings.groupBy("ring").agg(count("*").alias("ring_size"))
    return salted_join(rings, ring_sizes, ["ring"], spread_by=["screen_name"])


def leaderboard_without_rings(picks: DataFrame, rings: DataFrame) -> DataFrame:
    """Return win stats and ring per account. Ring members are not ranked and get a null ``place``."""
    accounts = materialize(compute_win_stats(picks).join(rings, "screen_name", "full"))
    in_ring = col("ring").isNotNull()
    ranked = with_leaderboard_rank(accounts.filter(~in_ring))
    all_accounts = ranked.unionByName(
        accounts.filter(in_ring), allowMissingColumns=True
    )
    return all_accounts.select(
        "screen_name",
        "ring",
        "ring_size",
        "timing_chance",
        zeroifnull("n_picks").alias("n_picks"),
        "win_rate",
        "mean_return",
        "place",
    )


def _explode_mention_window(bars: DataFrame) -> DataFrame:
    """Explode each bar into one row per ``mention_date`` in the window around its day."""
    offsets = explode(sequence(lit(-DAYS_BEFORE), lit(DAYS_AFTER)))
    return bars.withColumn("offset", offsets).withColumn(
        "mention_date", date_add("day", col("offset"))
    )


def _hoeffding_bound(mean: Column, expected: Column, n_trials: Column) -> Column:
    """Upper-bound the probability that independent trials in [0, 1] reach ``mean`` (Hoeffding, 1963)."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log(try_divide(p, q))).otherwise(0.0)

    kl_divergence = kl_term(mean, expected) + kl_term(1 - mean, 1 - expected)
    return when(mean > expected, exp(-n_trials * kl_divergence)).otherwise(1.0)
