"""Recommend tickers that an account has not mentioned yet but is likely to.

A ticker's score combines its popularity (the share of accounts that picked it) with association
rules (how often it is co-mentioned with the account's own tickers). The top N is exact without
scoring every account-ticker pair, because a ticker that no rule suggests can only rank on
popularity.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import (
    with_running_aggregates,
    running_count,
    top_n_per_group,
)
from tickertrail.plans.baskets import co_mentions
from tickertrail.plans.mentions import first_mentions
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import materialize

N_SUGGESTIONS = 5
# Minimum support (number of shared posts) and confidence for an association rule.
_MIN_SUPPORT = 2
_MIN_CONFIDENCE = 0.02
# Pseudo-count added to the confidence denominator to down-weight rare tickers.
_PRIOR_POSTS = 10
_RANKS_PER_BLOCK = 64
_TIE_BUCKETS = 256


def recommend(
    posts: DataFrame, cutoff: datetime, n_suggestions: int = N_SUGGESTIONS
) -> DataFrame:
    """Return each account's top new tickers with ``place`` and ``score``, using pre-cutoff posts."""
    history = posts.filter(col("posted_at") < lit(cutoff))
    picks = materialize(first_mentions(history).select(*PICK_KEY))
    popularity = materialize(_compute_popularity(picks))

    matched_rules = salted_join(
        picks, _mine_association_rules(history), ["ticker"], spread_by=["screen_name"]
    )
    rule_candidates = matched_rules.select(
        "screen_name", col("suggested").alias("ticker"), "confidence"
    )
    popular_candidates = _most_popular_unpicked(picks, popularity, n_suggestions)
    candidates = (
        rule_candidates.unionByName(
            popular_candidates.withColumn("confidence", lit(0.0))
        )
        .groupBy(*PICK_KEY)
        .agg(F.sum("confidence").alias("confidence"))
        .join(picks, PICK_KEY, "left_anti")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = salted_join(
        candidates, popularity, ["ticker"], spread_by=["screen_name"]
    ).select(*PICK_KEY, F.round(col("confidence") + col("share"), 12).alias("score"))
    top_n = top_n_per_group(
        scored, ["screen_name"], [desc("score"), "ticker"], n_suggestions
    )
    return top_n.select("screen_name", "place", "ticker", "score")


def _compute_popularity(picks: DataFrame) -> DataFrame:
    """Compute each ticker's ``share`` of accounts and its zero-based ``rank`` by that share."""
    n_accounts = picks.agg(count_distinct("screen_name")).scalar()
    ranked = with_running_aggregates(
        picks.groupBy("ticker").count(),
        group=[],
        bucket=pmod(F.hash("ticker"), lit(_TIE_BUCKETS)) - col("count") * _TIE_BUCKETS,
        order=["ticker"],
        rank=running_count(),
    )
    return ranked.select("ticker", "rank", (col("count") / n_accounts).alias("share"))


def _mine_association_rules(posts: DataFrame) -> DataFrame:
    """Mine ``ticker`` -> ``suggested`` rules, with the smoothed co-mention rate as confidence."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        return struct(
            col(f"ticker_{antecedent}").alias("ticker"),
            col(f"ticker_{consequent}").alias("suggested"),
            (col("n_both") / (col(f"n_{antecedent}") + _PRIOR_POSTS)).alias(
                "confidence"
            ),
        )

    both_directions = inline(array(build_rule("a", "b"), build_rule("b", "a")))
    rules = co_mentions(posts, _MIN_SUPPORT).select(both_directions)
    return rules.filter(col("confidence") >= _MIN_CONFIDENCE)


def _most_popular_unpicked(
    picks: DataFrame, popularity: DataFrame, n_tickers: int
) -> DataFrame:
    """Return a small superset of each account's ``n_tickers`` most popular unpicked tickers.

    Ranks are scanned in blocks. The first block almost always has enough unpicked ranks; a later
    block is only needed when the previous one does not.
    """
    block_size = max(_RANKS_PER_BLOCK, n_tickers)
    block = col("block")
    picked_ranks = (
        salted_join(picks, popularity, ["ticker"], spread_by=["screen_name"])
        .groupBy("screen_name", floor(col("rank") / block_size).alias("block"))
        .agg(collect_list("rank").alias("taken"))
    )
    fallback_block = when(size("taken") > block_size - n_tickers, block + 1).otherwise(
        0
    )
    blocks_to_scan = explode(array(lit(0), fallback_block)).alias("block")
    block_ranks = sequence(block * block_size, (block + 1) * block_size - 1)
    unpicked_ranks = F.slice(
        array_except(block_ranks, coalesce("taken", array())), 1, n_tickers
    )
    candidate_ranks = (
        picked_ranks.select("screen_name", blocks_to_scan)
        .distinct()
        .join(picked_ranks, ["screen_name", "block"], "left")
        .select("screen_name", explode(unpicked_ranks).alias("rank"))
    )
    return salted_join(
        candidate_ranks, popularity, ["rank"], spread_by=["screen_name"]
    ).select(*PICK_KEY)
