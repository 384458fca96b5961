"""Match picks whose first post is a repost to the original post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    left,
    length,
    lit,
    when,
    zeroifnull,
)

from tickertrail.functions.wording import (
    extract_reposted_text,
    extract_reposted_account,
)
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import with_running_aggregates, running_max
from tickertrail.plans.mentions import first_posts
from tickertrail.plans.posts import get_latest_posts
from tickertrail.schemas import PICK_KEY, POST_KEY
from tickertrail.sources.scratch import materialize

ELLIPSIS = "…"
# Key for matching a repost to its original: the author, the text, and whether it is truncated.
_REPOST_LOOKUP_KEY = ["source_account", "stem", "is_cut"]
_NUM_ID_RANGES = 4_096


def find_reposted_picks(posts: DataFrame) -> DataFrame:
    """Find picks whose first post reposts another account, with the original's ``source_id``.

    The original is the author's latest earlier post with the same text. Reposted text ending in an
    ellipsis is treated as truncated and matched by prefix. ``source_id`` is null if nothing matches.
    """
    post_texts = materialize(
        get_latest_posts(posts.select(*POST_KEY, "fetched_at", "text"))
    )
    reposted_text = col("copied")
    is_truncated = col("copied").endswith(ELLIPSIS)
    reposts = (
        post_texts.withColumn("source_account", extract_reposted_account("text"))
        .filter(col("source_account") != col("screen_name"))
        .withColumn("copied", extract_reposted_text("text"))
        .withColumn(
            "stem",
            left(reposted_text, length(reposted_text) - is_truncated.cast("int")),
        )
        .select(*POST_KEY, "source_account", "stem", is_truncated.alias("is_cut"))
    )
    reposted_picks = materialize(
        first_posts(posts).drop("posted_at").join(reposts, POST_KEY)
    )
    originals = _match_original_posts(
        reposted_picks.select(*_REPOST_LOOKUP_KEY, "id").distinct(), post_texts
    )
    return reposted_picks.join(originals, [*_REPOST_LOOKUP_KEY, "id"]).select(
        *PICK_KEY, col("id").alias("first_post_id"), "source_account", "source_id"
    )


def _match_original_posts(reposts: DataFrame, post_texts: DataFrame) -> DataFrame:
    """Add ``source_id`` to ``reposts``: the largest id of a matching post below the repost's id.

    Posts are truncated to the few prefix lengths seen in reposts of their author, which turns the
    prefix match into an equality match. Reposts and candidates are then unioned and scanned in id
    order per key, which avoids a many-to-many join when a text is posted and reposted many times.
    """
    prefix_lengths = collect_set(when(col("is_cut"), length("stem"))).alias("cuts")
    reposted_authors = reposts.groupBy("source_account").agg(prefix_lengths)
    source_posts = post_texts.select(
        col("screen_name").alias("source_account"), "id", "text"
    ).dropna()
    prefix_length = explode(
        array_append(F.filter("cuts", lambda n: n <= length("text")), lit(None))
    )
    candidates = (
        salted_join(
            source_posts, reposted_authors, ["source_account"], spread_by=["id"]
        )
        .withColumn("cut", prefix_length)
        .select(
            "source_account",
            coalesce(left("text", "cut"), "text").alias("stem"),
            col("cut").isNotNull().alias("is_cut"),
            "id",
            col("id").alias("own_id"),
        )
    )
    min_id, max_id = post_texts.agg(
        zeroifnull(F.min("id")), zeroifnull(F.max("id"))
    ).first()
    is_candidate = col("own_id").isNotNull()
    with_source_id = with_running_aggregates(
        candidates.unionByName(reposts, allowMissingColumns=True),
        group=_REPOST_LOOKUP_KEY,
        bucket=expr(f"id DIV {(max_id - min_id) // _NUM_ID_RANGES + 1}"),
        order=["id", is_candidate],
        source_id=running_max(col("own_id")),
    )
    return with_source_id.filter(~is_candidate).drop("own_id")
