"""Data quality and completeness checks for posts and their tickers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    substr,
    try_subtract,
    when,
    zeroifnull,
)

from tickertrail.functions.symbols import extract_cashtags, distinct_tickers
from tickertrail.plans.posts import get_latest_posts
from tickertrail.schemas import POST_KEY, QUEUE_TICKER_WIDTH, RESULTS_TICKER_WIDTH
from tickertrail.sources.scratch import materialize

WIDTH_OK = "ok"

# Edit codes between a quoted and a mistyped ticker. Substitutions use their 1-based position.
_QUOTED_IS_LONGER = -1
_QUOTED_IS_SHORTER = -2


def audit_pagination(decoded_pages: DataFrame) -> DataFrame:
    """Count each crawl's invalid pages, missing pages and duplicate posts, and flag completion."""
    # A page explodes to one row per post, or one row if it has none. Count pages by their first row.
    page_posts = decoded_pages.select(
        "screen_name",
        "crawl_id",
        "page_no",
        array_size("posts").alias("page_size"),
        posexplode_outer("posts.id").alias("position", "id"),
    )
    is_first_row = zeroifnull("position") == 0
    is_valid = col("page_size").isNotNull()
    page_no = col("page_no")

    n_valid_pages = count_distinct(when(is_valid & (page_no >= 1), page_no))
    n_missing = greatest(F.max(page_no), lit(0)) - n_valid_pages
    is_last_page_empty = F.max(when(col("page_size") == 0, page_no)).eqNullSafe(
        F.max(page_no)
    )
    return page_posts.groupBy("screen_name", "crawl_id").agg(
        count_if(is_first_row).alias("n_pages"),
        count_if(is_first_row & ~is_valid).alias("n_bad_pages"),
        n_missing.alias("n_missing_pages"),
        count_distinct("id").alias("n_posts"),
        (count("id") - count_distinct("id")).alias("n_repeats"),
        ((n_missing == 0) & is_last_page_empty).alias("complete"),
    )


def build_page_requests(decoded_pages: DataFrame) -> DataFrame:
    """Build the requests needed to resume each crawl, as a ``page_no`` and a ``max_id`` cursor.

    A crawl requires page 1 and, after each non-empty page, a page that starts just below that
    page's oldest id. Only required pages that have no valid response yet are returned.
    """
    page_no = col("page_no")
    null_id = lit(None).cast("bigint")
    oldest_id = array_min("posts.id")

    def build_page_status(
        page_number: Column, is_needed: Column, is_received: Column, max_id: Column
    ) -> Column:
        return struct(
            page_number.alias("page_no"),
            is_needed.alias("is_needed"),
            is_received.alias("has_landed"),
            max_id.alias("max_id"),
        )

    page_statuses = array(
        build_page_status(lit(1), lit(True), lit(False), null_id),
        build_page_status(page_no, lit(False), col("posts").isNotNull(), null_id),
        build_page_status(
            page_no + 1,
            oldest_id.isNotNull(),
            lit(False),
            try_subtract(oldest_id, lit(1)),
        ),
    )
    is_missing = bool_or("is_needed") & ~bool_or("has_landed")
    return (
        decoded_pages.select("screen_name", "crawl_id", inline(page_statuses))
        .groupBy("screen_name", "crawl_id", "page_no")
        .agg(F.min("max_id").alias("max_id"), is_missing.alias("is_missing"))
        .filter("is_missing")
        .drop("is_missing")
    )


def audit_account_coverage(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Count each listed account's posts and label it ``covered``, ``wrong_case`` or ``unknown``.

    For ``wrong_case``, ``suggestion`` is the case-insensitive match with the most posts.
    """
    account_stats = materialize(
        posts.groupBy("screen_name").agg(
            count_distinct("id").alias("n_posts"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    most_active_name = min_by("screen_name", struct(-col("n_posts"), "screen_name"))
    lowercase_name = lower("screen_name").alias("folded")
    canonical_names = account_stats.groupBy(lowercase_name).agg(
        most_active_name.alias("meant")
    )
    suggestion = when(col("n_posts").isNull(), col("meant"))
    verdict = when(col("n_posts") > 0, "covered").when(
        suggestion.isNotNull(), "wrong_case"
    )
    return (
        accounts.select("screen_name", lowercase_name)
        .dropna()
        .distinct()
        .join(account_stats, "screen_name", "left")
        .join(canonical_names, "folded", "left")
        .select(
            "screen_name",
            zeroifnull("n_posts").alias("n_posts"),
            "last_fetched_at",
            verdict.otherwise("unknown").alias("verdict"),
            suggestion.alias("suggestion"),
        )
    )


def with_width_check(picks: DataFrame) -> DataFrame:
    """Add each ticker's ``width`` and a ``verdict`` on which table's limit it exceeds, if any."""
    width = length("ticker")
    verdict = (
        when(width <= RESULTS_TICKER_WIDTH, WIDTH_OK)
        .when(width <= QUEUE_TICKER_WIDTH, "too_wide_for_results")
        .otherwise("too_wide_for_queue")
    )
    return picks.withColumns({"width": width, "verdict": verdict})


def find_unlisted_cashtags(posts: DataFrame) -> DataFrame:
    """Find cashtags that appear in a post's latest text but are missing from its ``symbols``."""
    unlisted = array_except(extract_cashtags("text"), distinct_tickers("symbols"))
    post_versions = posts.select(*POST_KEY, "fetched_at", unlisted.alias("unlisted"))
    return get_latest_posts(post_versions).select(
        *POST_KEY, explode("unlisted").alias("ticker")
    )


def suggest_tickers(picks: DataFrame, candles: DataFrame) -> DataFrame:
    """For each mentioned ticker without candles, suggest the most picked quoted one an edit away.

    Two tickers are at edit distance 1 if they share exactly one deletion variant: either both drop
    the character at the same position, or the longer drops one and the shorter is unchanged. Quoted
    tickers are aggregated per variant before the join, which avoids generating ticker pairs.
    """
    mentioned = picks.groupBy("ticker").agg(count("*").alias("n_accounts"))
    quoted = candles.select("ticker", lit(True).alias("is_quoted")).distinct()
    tickers = materialize(
        mentioned.join(quoted, "ticker", "full").fillna(0, ["n_accounts"])
    )

    candidates = (
        _generate_edit_variants(
            tickers.filter("is_quoted"), _QUOTED_IS_LONGER, _QUOTED_IS_SHORTER
        )
        .groupBy("edit", "variant")
        .agg(
            count("*").alias("n_candidates"),
            F.min(struct(-col("n_accounts"), "ticker")).alias("best"),
        )
    )
    unquoted = tickers.filter(col("is_quoted").isNull())
    return (
        _generate_edit_variants(unquoted, _QUOTED_IS_SHORTER, _QUOTED_IS_LONGER)
        .join(candidates, ["edit", "variant"], "left")
        .groupBy("ticker", "n_accounts")
        .agg(
            zeroifnull(F.sum("n_candidates")).alias("n_candidates"),
            F.min("best")["ticker"].alias("suggestion"),
        )
    )


def _generate_edit_variants(
    tickers: DataFrame, longer_code: int, shorter_code: int
) -> DataFrame:
    """Generate each ticker's ``(edit, variant)`` join keys for matching at edit distance 1."""
    position = col("position")

    def char_at(index: Column) -> Column:
        return substr("ticker", index, lit(1))

    deletion_variant = concat(
        left("ticker", position - 1), substr("ticker", position + 1)
    )
    # Deleting any character in a run of repeats gives the same variant, so count only the last.
    is_run_end = char_at(position) != char_at(position + 1)
    edit_codes = (
        when(position == 0, array(lit(shorter_code)))
        .when(is_run_end, array(position, lit(longer_code)))
        .otherwise(array(position))
    )
    positions = tickers.withColumn(
        "position", explode(sequence(lit(0), length("ticker")))
    )
    return positions.select(
        "ticker",
        "n_accounts",
        deletion_variant.alias("variant"),
        explode(edit_codes).alias("edit"),
    )
