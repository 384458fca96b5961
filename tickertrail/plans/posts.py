"""Parse, deduplicate and filter raw posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, size

from tickertrail.functions.times import parse_post_time
from tickertrail.operators.joins import salted_join
from tickertrail.operators.versions import keep_latest
from tickertrail.schemas import POST_KEY, READY


def parse_posts(raw_posts: DataFrame) -> DataFrame:
    """Flatten every fetched version of a post and parse its timestamp, leaving symbols as written."""
    return raw_posts.select(
        *POST_KEY,
        "created_at",
        parse_post_time("created_at").alias("posted_at"),
        "text",
        col("retweet_count").alias("rt_count"),
        col("favorite_count").alias("fav_count"),
        coalesce("entities.symbols.text", array()).alias("symbols"),
        "fetched_at",
    )


def drop_null_symbols(posts: DataFrame) -> DataFrame:
    """Remove nulls from each parsed post's ``symbols``, preserving order, case and whitespace."""
    return posts.withColumn("symbols", array_compact("symbols"))


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate parsed posts, keeping the most recently fetched version of each."""
    return keep_latest(posts, POST_KEY, ["fetched_at"])


def posts_with_symbols(posts: DataFrame) -> DataFrame:
    """Return the latest version of each parsed post, if it has symbols, with status ``READY``."""
    latest_posts = get_latest_posts(drop_null_symbols(posts))
    return latest_posts.filter(size("symbols") > 0).withColumn("status", lit(READY))


def filter_by_accounts(
    df: DataFrame, accounts: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Keep the fetched posts or pages whose ``screen_name`` exactly matches one in ``accounts``."""
    screen_names = accounts.select("screen_name").distinct()
    return salted_join(
        df, screen_names, ["screen_name"], [id_column, "fetched_at"], how="left_semi"
    )
