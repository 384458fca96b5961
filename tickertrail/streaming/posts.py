"""Incrementally update tables from a stream of typed posts. Each job returns its table on exit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from tickertrail.functions.times import SECONDS_PER_DAY, utc_day
from tickertrail.plans.mentions import explode_tickers
from tickertrail.schemas import MENTION_KEY, MENTIONS_SCHEMA, PICK_KEY, POST_KEY
from tickertrail.sources.scratch import cached
from tickertrail.sources.tables import (
    AppendLog,
    VersionedTable,
    partition_by_day,
    partition_by_id_range,
    partition_by_month,
)
from tickertrail.streaming.runner import append_new_records, run_stream

FETCHES_SCHEMA = """
    screen_name STRING, id BIGINT, fetched_at TIMESTAMP, posted_at TIMESTAMP, rt_count BIGINT,
    fav_count BIGINT
"""
INGESTED_POSTS_SCHEMA = """
    screen_name STRING, id BIGINT, posted_at TIMESTAMP, rt_count BIGINT, fav_count BIGINT,
    n_fetches BIGINT, first_fetched_at TIMESTAMP, last_fetched_at TIMESTAMP
"""
FIRST_POSTS_SCHEMA = """
    screen_name STRING, ticker STRING, first_posted_at TIMESTAMP, first_mention_date DATE,
    first_post_id BIGINT
"""
MENTION_FACTS_SCHEMA = f"{MENTIONS_SCHEMA}, fact STRING"
MENTION_COUNTS_SCHEMA = (
    "ticker STRING, period_start TIMESTAMP, n_mentions BIGINT, n_late BIGINT"
)
CAMPAIGNS_SCHEMA = """
    screen_name STRING, ticker STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_mentions BIGINT
"""
CAMPAIGN_KEY = [*PICK_KEY, "started_at"]


def ingest_posts(
    posts: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert one row per post with the counts from its latest fetch, and log all its fetches."""
    spark = posts.sparkSession
    log = AppendLog(
        spark,
        f"{output_dir}/fetch_log",
        FETCHES_SCHEMA,
        POST_KEY,
        partition_by_day("fetched_at"),
    )
    table = VersionedTable(
        spark,
        f"{output_dir}/posts",
        INGESTED_POSTS_SCHEMA,
        POST_KEY,
        partition_by_id_range(),
    )
    value_cols = ["posted_at", "rt_count", "fav_count"]

    def process_batch(fetches_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_records(
            fetches_df, batch_id, log, [*POST_KEY, "fetched_at"]
        ).select(
            *POST_KEY,
            *value_cols,
            lit(1).alias("n_fetches"),
            col("fetched_at").alias("first_fetched_at"),
            col("fetched_at").alias("last_fetched_at"),
        )
        existing_df = table.read_partitions_of(new_df, batch_id - 1).join(
            new_df, POST_KEY, "left_semi"
        )
        merged_df = (
            existing_df.unionByName(new_df)
            .groupBy(*POST_KEY)
            .agg(
                *[max_by(name, "last_fetched_at").alias(name) for name in value_cols],
                F.sum("n_fetches").alias("n_fetches"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
        )
        table.upsert(merged_df, batch_id)

    run_stream(
        posts.select(*POST_KEY, "fetched_at", *value_cols),
        process_batch,
        output_dir,
        every,
    )
    return table.read()


def track_first_mentions(
    posts: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Track the earliest post for each pick, updating it when an older post arrives.

    The streaming state identifies the picks that a batch inserted or updated, and the month
    partitions that may hold their existing rows. Mentions other than the earliest therefore touch
    no table partitions.
    """
    spark = posts.sparkSession
    partitioning = partition_by_month("first_mention_date")
    table = VersionedTable(
        spark,
        f"{output_dir}/first_mentions",
        FIRST_POSTS_SCHEMA,
        PICK_KEY,
        partitioning,
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        with cached(changes_df):
            deletes_df = changes_df.select(
                *PICK_KEY, explode("months").alias("first_mention_date")
            )
            table.upsert(changes_df, batch_id, removed=deletes_df)

    # In a streaming query this is the micro-batch timestamp, which is preserved on replay.
    batch_time = current_timestamp()
    picks_df = (
        explode_tickers(posts)
        .withColumn("seen_at", batch_time)
        .groupBy(*PICK_KEY)
        .agg(
            F.min(struct("posted_at", "id", "seen_at")).alias("post"),
            collect_set(trunc(utc_day("posted_at"), "month")).alias("months"),
        )
    )
    updates_df = picks_df.filter(col("post.seen_at") == batch_time).select(
        *PICK_KEY,
        col("post.posted_at").alias("first_posted_at"),
        utc_day("post.posted_at").alias("first_mention_date"),
        col("post.id").alias("first_post_id"),
        "months",
    )
    run_stream(updates_df, process_batch, output_dir, every)
    return table.read()


def count_mentions(
    posts: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Count total and late mentions per ticker in 24-hour windows that slide by six hours.

    A mention is late unless at least one copy was fetched within a day of posting. That copy may
    arrive last, so a "late" fact could need retracting, whereas "seen" and "on_time" never do. Both
    facts are deduplicated per mention, and the late count is the difference between their counts.
    """
    spark = posts.sparkSession
    key = ["ticker", "period_start"]
    log = AppendLog(
        spark,
        f"{output_dir}/fact_log",
        MENTION_FACTS_SCHEMA,
        MENTION_KEY,
        partition_by_day("posted_at"),
    )
    partitioning = partition_by_day("period_start")
    table = VersionedTable(
        spark, f"{output_dir}/mention_counts", MENTION_COUNTS_SCHEMA, key, partitioning
    )

    def process_batch(facts_df: DataFrame, batch_id: int) -> None:
        is_seen_fact = col("fact") == "seen"
        new_df = append_new_records(facts_df, batch_id, log, facts_df.columns).select(
            "ticker",
            window("posted_at", "24 hours", "6 hours")["start"].alias("period_start"),
            is_seen_fact.cast("bigint").alias("n_mentions"),
            when(is_seen_fact, 1).otherwise(-1).alias("n_late"),
        )
        affected_keys_df = new_df.select(key).distinct()
        existing_df = table.read_partitions_of(new_df, batch_id - 1).join(
            affected_keys_df, key, "left_semi"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_mentions", "n_late")]
        table.upsert(
            existing_df.unionByName(new_df).groupBy(*key).agg(*sum_exprs), batch_id
        )

    delay_micros = unix_micros("fetched_at") - unix_micros("posted_at")
    on_time_facts = when(
        delay_micros <= SECONDS_PER_DAY * 1_000_000, lit(["seen", "on_time"])
    )
    fact = explode(on_time_facts.otherwise(lit(["seen"]))).alias("fact")
    run_stream(
        explode_tickers(posts).select(*MENTION_KEY, fact),
        process_batch,
        output_dir,
        every,
    )
    return table.read()


def track_campaigns(
    posts: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Sessionize mentions into campaigns per account and ticker, splitting on gaps over a day.

    Campaigns are partitioned by end date, so today's mentions are joined only to open campaigns. If
    a late mention moves a campaign's start earlier or merges it with an earlier campaign, the old
    row is deleted in the same commit.
    """
    spark = posts.sparkSession
    log = AppendLog(
        spark,
        f"{output_dir}/mention_log",
        MENTIONS_SCHEMA,
        MENTION_KEY,
        partition_by_day("posted_at"),
    )
    table = VersionedTable(
        spark,
        f"{output_dir}/campaigns",
        CAMPAIGNS_SCHEMA,
        CAMPAIGN_KEY,
        partition_by_day("ended_at"),
    )

    def process_batch(mentions_df: DataFrame, batch_id: int) -> None:
        new_mentions_df = append_new_records(mentions_df, batch_id, log, MENTION_KEY)
        with (
            cached(_aggregate_daily_intervals(new_mentions_df).drop("day")) as new_df,
            cached(
                _find_adjacent_campaigns(new_df, table, batch_id - 1)
            ) as existing_df,
        ):
            table.upsert(
                _merge_intervals(existing_df.unionByName(new_df)),
                batch_id,
                removed=existing_df,
            )

    run_stream(
        explode_tickers(posts).select(*MENTION_KEY), process_batch, output_dir, every
    )
    return table.read()


def _find_adjacent_campaigns(
    intervals_df: DataFrame, table: VersionedTable, version: int
) -> DataFrame:
    """Return stored campaigns that overlap or are within a day of an interval for the same pick."""
    bounds_df = intervals_df.select(
        col("screen_name").alias("account"),
        col("ticker").alias("symbol"),
        timestamp_seconds(unix_seconds("started_at") - SECONDS_PER_DAY).alias("from"),
        timestamp_seconds(unix_seconds("ended_at") + SECONDS_PER_DAY).alias("until"),
    )
    candidates_df = table.read_partitions_from(
        bounds_df.withColumnRenamed("from", "ended_at"), version
    )
    same_pick = (col("screen_name") == col("account")) & (
        col("ticker") == col("symbol")
    )
    overlaps = (col("ended_at") >= col("from")) & (col("started_at") <= col("until"))
    return candidates_df.join(bounds_df, same_pick & overlaps, "left_semi")


def _aggregate_daily_intervals(mentions_df: DataFrame) -> DataFrame:
    """Aggregate to one interval per pick and day, as same-day mentions always share a campaign."""
    return mentions_df.groupBy(*PICK_KEY, utc_day("posted_at").alias("day")).agg(
        F.min("posted_at").alias("started_at"),
        F.max("posted_at").alias("ended_at"),
        count("*").alias("n_mentions"),
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that are at most a day apart. Each pick has at most two intervals per day."""
    pick_window = Window.partitionBy(*PICK_KEY).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        pick_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_gap = (
        unix_seconds("started_at") - unix_seconds(max_prior_end) > SECONDS_PER_DAY
    )
    return (
        intervals_df.withColumn("is_break", exceeds_max_gap)
        .withColumn("campaign_no", count_if("is_break").over(pick_window))
        .groupBy(*PICK_KEY, "campaign_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_mentions").alias("n_mentions"),
        )
    )
