"""An incrementally updated price store, partitioned so that small lookups scan little data.

Computing a return needs two days of ticker data: the first on or after the mention, and the latest.
The first is almost always within a week of the mention, so each day's endpoints (its earliest and
latest candles) are written to every month partition that overlaps the preceding week, and a lookup
reads only the mention's month. Boundary days, which a mention in any month may need, are stored in
the separate ``landmarks`` table: a ticker's first day, any day after a halt, and its last day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
)

from tickertrail.functions.times import month_label
from tickertrail.operators.versions import reduce_by_key
from tickertrail.plans.candles import (
    DAY_ENDPOINTS_SCHEMA,
    DAY_KEY,
    day_ends,
    merge_day_ends,
    endpoint_aggregates,
    ticker_day_window,
)
from tickertrail.sources.tables import AppendLog, Partitioning, VersionedTable
from tickertrail.streaming.runner import run_stream

_STORED_ENDPOINTS_SCHEMA = f"{DAY_ENDPOINTS_SCHEMA}, serves STRING"
_BOUNDARY_DAYS_SCHEMA = f"{DAY_ENDPOINTS_SCHEMA}, previous_day DATE"
_MAX_GAP_DAYS = 7


class PriceStore:
    """Daily endpoints of all ingested candles, persisted in ``folder`` across runs."""

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = Partitioning("month", "STRING", col("serves"))
        self._folder = folder
        self._days = AppendLog(
            spark, f"{folder}/days", _STORED_ENDPOINTS_SCHEMA, DAY_KEY, partitioning
        )
        self._landmarks = VersionedTable(
            spark, f"{folder}/landmarks", _BOUNDARY_DAYS_SCHEMA
        )

    def catch_up(self, candles_df: DataFrame) -> None:
        """Ingest the candles that have arrived on the stream since the last call."""
        run_stream(candles_df, self.add, self._folder)

    def add(self, candles_df: DataFrame, batch_id: int | None = None) -> None:
        """Ingest raw candles for any days, including corrections, without scanning the history.

        Batches may arrive out of order, and ingesting one twice does not change any price.
        """
        day = col("day")
        months = array_distinct(
            array(month_label(day - _MAX_GAP_DAYS), month_label(day))
        )
        endpoints_df = day_ends(candles_df).withColumn("serves", explode(months))
        appended_df = self._days.append(endpoints_df, batch_id)
        candidates_df = self._landmarks.read().unionByName(
            appended_df, allowMissingColumns=True
        )
        self._landmarks.replace(_find_boundary_days(candidates_df))

    def ends_for(self, picks_df: DataFrame) -> DataFrame:
        """Return daily endpoints that include each pick's base and its ticker's latest candle."""
        months_df = picks_df.select(month_label("first_mention_date").alias("serves"))
        endpoints_df = self._days.read_partitions_of(months_df)
        candidates_df = endpoints_df.unionByName(
            self._landmarks.read(), allowMissingColumns=True
        )
        tickers_df = picks_df.select("ticker").distinct()
        return merge_day_ends(candidates_df.join(tickers_df, "ticker", "left_semi"))

    def last_days(self) -> DataFrame:
        """Return each ticker's ``last_day`` with a candle, without scanning the history."""
        return (
            self._landmarks.read().groupBy("ticker").agg(F.max("day").alias("last_day"))
        )


def _find_boundary_days(endpoints_df: DataFrame) -> DataFrame:
    """Return each ticker's first day, last day and days after a gap longer than `_MAX_GAP_DAYS`.

    New candles can only narrow a gap, so a day that is filtered out is never needed again.
    """
    days_df = reduce_by_key(
        endpoints_df,
        DAY_KEY,
        *endpoint_aggregates(col("earliest"), col("latest")),
        F.max("previous_day").alias("previous_day"),
    )
    prev_day, next_day = (
        offset_fn("day").over(ticker_day_window()) for offset_fn in (lag, lead)
    )
    windowed_df = days_df.withColumns(
        {"previous_day": greatest("previous_day", prev_day), "next": next_day}
    )
    is_within_max_gap = datediff("day", col("previous_day") + 1) <= _MAX_GAP_DAYS
    return windowed_df.filter(
        isnull("previous_day") | isnull("next") | ~is_within_max_gap
    )
