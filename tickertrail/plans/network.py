"""Account network analysis: pick similarity and influence in the repost graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tickertrail.functions.wording import extract_reposted_account
from tickertrail.operators.pagerank import pagerank
from tickertrail.operators.similar_sets import find_similar_sets, expand_owner_pairs
from tickertrail.plans.posts import get_latest_posts
from tickertrail.schemas import PICK_KEY, POST_KEY
from tickertrail.sources.scratch import materialize


def similar_accounts(
    picks: DataFrame, min_jaccard: float = 0.5, min_picks: int = 10
) -> DataFrame:
    """Return account pairs whose ticker sets have a Jaccard index of at least ``min_jaccard``."""
    elements = picks.select(*PICK_KEY).toDF("owner", "item")
    pairs = expand_owner_pairs(find_similar_sets(elements, min_jaccard, min_picks))
    return pairs.withColumnsRenamed({"owner_a": "account_a", "owner_b": "account_b"})


def repost_counts(posts: DataFrame) -> DataFrame:
    """Count reposts of each ``target`` by each ``source`` as ``weight``, excluding self-reposts."""
    posts_with_target = posts.select(
        *POST_KEY, "fetched_at", extract_reposted_account("text").alias("target")
    )
    reposts = get_latest_posts(posts_with_target).filter(
        col("target") != col("screen_name")
    )
    return reposts.groupBy(col("screen_name").alias("source"), "target").agg(
        count("*").alias("weight")
    )


def influence(posts: DataFrame) -> DataFrame:
    """Compute the reposts received and PageRank score of each account in the repost graph."""
    edges = materialize(repost_counts(posts))
    reposts_received = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    return (
        pagerank(edges)
        .join(reposts_received, "node", "left")
        .select(
            col("node").alias("screen_name"),
            zeroifnull("received").alias("n_reposted"),
            col("score").alias("influence"),
        )
    )
