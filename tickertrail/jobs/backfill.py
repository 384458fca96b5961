"""Backfill point-in-time snapshots of the report."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickertrail import schemas
from tickertrail.functions.prices import price_deltas
from tickertrail.operators.asof import join_next_day
from tickertrail.operators.joins import salted_join
from tickertrail.plans.candles import day_ends
from tickertrail.sources import files
from tickertrail.sources.scratch import materialize
from tickertrail.sources.tables import VersionedTable

HISTORY_SCHEMA = f"as_of DATE, {schemas.RESULTS_SCHEMA}"


class ReportHistory:
    """A history table with one partition per ``as_of`` date, each overwritten atomically."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = f"{output_dir}/report_history"

    def complete_dates(self) -> list[date]:
        """Return the dates that have a committed report, in ascending order."""
        partition_dates = map(
            date.fromisoformat, files.list_names(self._spark, self._folder)
        )
        return sorted(
            as_of for as_of in partition_dates if self._part(as_of).version() >= 0
        )

    def backfill(
        self,
        picks: DataFrame,
        candles: DataFrame,
        dates: Iterable[date],
        redo: bool = False,
    ) -> list[date]:
        """Write the report for each missing date in ``dates`` and return the dates written.

        If ``redo`` is set, existing reports for those dates are overwritten too. A pick's base
        candle does not depend on the report date, so it is looked up once and reused.
        """
        pending_dates = sorted(set(dates) - set([] if redo else self.complete_dates()))
        if not pending_dates:
            return []
        endpoints = materialize(day_ends(candles))
        picks_with_base = materialize(
            join_next_day(picks, "first_mention_date", endpoints.drop("latest"))
        )
        for as_of in pending_dates:
            self._part(as_of).replace(
                _build_report_as_of(as_of, picks_with_base, endpoints)
            )
        return pending_dates

    def read(self) -> DataFrame:
        """Return the union of all committed reports."""
        reports = [self._part(as_of).read() for as_of in self.complete_dates()]
        return reduce(
            DataFrame.unionByName,
            reports or [self._spark.createDataFrame([], HISTORY_SCHEMA)],
        )

    def _part(self, as_of: date) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{as_of}", HISTORY_SCHEMA)


def _build_report_as_of(
    as_of: date, picks_with_base: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Compute price deltas from each pick's base candle to its ticker's latest one at ``as_of``.

    Picks whose base candle is later than ``as_of`` are excluded.
    """
    within_cutoff = col("day") <= lit(as_of)
    latest_candles = (
        endpoints.filter(within_cutoff)
        .groupBy("ticker")
        .agg(F.max("latest").alias("latest"))
    )
    return salted_join(
        picks_with_base.filter(within_cutoff),
        latest_candles,
        ["ticker"],
        ["screen_name"],
    ).select(
        "*", lit(as_of).alias("as_of"), *price_deltas(col("earliest"), col("latest"))
    )
