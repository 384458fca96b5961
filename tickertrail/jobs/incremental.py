"""Update the results incrementally from new data, without reprocessing the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from tickertrail import schemas
from tickertrail.functions.prices import DELTA_COLUMNS
from tickertrail.plans.candles import (
    DAY_ENDPOINTS_SCHEMA,
    DAY_KEY,
    day_ends,
    merge_day_ends,
)
from tickertrail.plans.mentions import first_mentions
from tickertrail.plans.returns import (
    LIVE_RESULTS_SCHEMA,
    RESULT_COLUMNS,
    repriced,
    with_end_candles,
)
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import cached
from tickertrail.sources.tables import AppendLog, Partitioning, VersionedTable
from tickertrail.streaming.runner import run_stream


class IncrementalResults:
    """A results table that tolerates late, out-of-order and duplicate posts and candles.

    Each result stores the two candles it compares, so it can be repriced from new candles alone.
    Only new or backdated picks need history: the logged daily endpoints from the pick date onward.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        daily_partitioning = Partitioning("utc_day", "DATE", col("day"))
        self._ends = AppendLog(
            spark,
            f"{output_dir}/day_ends",
            DAY_ENDPOINTS_SCHEMA,
            DAY_KEY,
            daily_partitioning,
        )
        self._picks = VersionedTable(
            spark, f"{output_dir}/picks", schemas.PICK_SCHEMA, PICK_KEY
        )
        self._results = VersionedTable(
            spark, f"{output_dir}/results", LIVE_RESULTS_SCHEMA, PICK_KEY
        )
        self._reported = VersionedTable(
            spark, f"{output_dir}/reported", "results_version BIGINT"
        )

    def update(self, posts: DataFrame, candles: DataFrame) -> DataFrame:
        """Ingest parsed posts and candles, and return all results with an ``action`` column.

        Streaming inputs read only the files that no earlier update has checkpointed. Batch inputs
        are read in full, e.g. for an initial load or a repair. ``action`` describes the change
        since the last completed update.
        """
        last_reported = self._reported.read().first()
        if posts.isStreaming:
            post_symbols = posts.select("screen_name", "posted_at", "symbols")
            combined_stream = post_symbols.unionByName(
                candles, allowMissingColumns=True
            )
            run_stream(combined_stream, self._take_in_batch, self._output_dir)
        else:
            self._take_in(posts, candles)
        current_version = lit(self._results.version()).alias("results_version")
        self._reported.replace(
            self._spark.range(1, numPartitions=1).select(current_version)
        )
        previous = self._results.read(
            last_reported.results_version if last_reported else -1
        )
        return compare_results(previous, self._results.read())

    def _take_in_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            self._take_in(batch_df.drop("ticker"), batch_df)

    def _take_in(self, posts: DataFrame, candles: DataFrame) -> None:
        """Merge in new data. Picks are written last so that a failure leaves none unpriced."""
        with cached(_merge_picks(self._picks.read(), first_mentions(posts))) as picks:
            new_endpoints = self._ends.append(day_ends(candles))
            self._results.upsert(
                self._candles_for(picks, new_endpoints), merge=repriced
            )
            self._picks.replace(picks)

    def _candles_for(self, picks: DataFrame, new_endpoints: DataFrame) -> DataFrame:
        """Join endpoint candles from history for new or backdated picks, else ``new_endpoints``."""
        # The first batch is the entire history and already has one row per ticker and day.
        if self._ends.version() == 0:
            return with_end_candles(picks.drop("is_moved"), new_endpoints)
        changed_picks = picks.filter("is_moved").drop("is_moved")
        unchanged_picks = picks.filter(~col("is_moved")).drop("is_moved")
        changed_with_candles = with_end_candles(
            changed_picks, self._history_of(changed_picks)
        )
        return changed_with_candles.unionByName(
            with_end_candles(unchanged_picks, new_endpoints)
        )

    def _history_of(self, picks: DataFrame) -> DataFrame:
        """Read the daily endpoints of each picked ticker from its earliest pick date onward."""
        pick_days = picks.select("ticker", col("first_mention_date").alias("day"))
        start_dates = pick_days.groupBy(col("ticker").alias("picked")).agg(
            F.min("day").alias("start")
        )
        join_condition = (col("ticker") == col("picked")) & (col("day") >= col("start"))
        logged_endpoints = self._ends.read_partitions_from(pick_days)
        return merge_day_ends(
            logged_endpoints.join(start_dates, join_condition, "left_semi")
        )


def _merge_picks(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the earliest date for each pick, and flag new or backdated picks with ``is_moved``."""
    incoming_date = col("first_mention_date")
    stored_date = col("stored_date")
    joined = incoming.join(existing.toDF(*PICK_KEY, "stored_date"), PICK_KEY, "full")
    earliest_date = least(incoming_date, stored_date)
    is_moved = ~earliest_date.eqNullSafe(stored_date)
    return joined.select(
        *PICK_KEY, earliest_date.alias("first_mention_date"), is_moved.alias("is_moved")
    )


def compare_results(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current results with their previous close delta and change type (``action``)."""
    deltas = struct(*DELTA_COLUMNS)
    previous_values = previous.select(
        *PICK_KEY,
        col("first_mention_date").alias("old_date"),
        deltas.alias("old_deltas"),
    )
    action = (
        when(col("old_date").isNull(), "inserted")
        .when(col("old_date") != col("first_mention_date"), "redated")
        .when(col("old_deltas") != deltas, "repriced")
        .otherwise("kept")
    )
    return current.join(previous_values, PICK_KEY, "left").select(
        *RESULT_COLUMNS,
        col("old_deltas.close_delta").alias("previous_close_delta"),
        action.alias("action"),
    )
