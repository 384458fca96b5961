"""Process all pending entries in a queue stream and retry the ones that were skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tickertrail import schemas
from tickertrail.operators.joins import salted_join
from tickertrail.plans.queue import get_pending_entries
from tickertrail.plans.returns import NO_CANDLE_IN_RANGE, compute_returns_since_mention
from tickertrail.sources.scratch import cached, materialize, release_materialized
from tickertrail.sources.tables import AppendLog
from tickertrail.streaming.price_book import PriceStore
from tickertrail.streaming.runner import run_stream

# Reason codes for skipped entries, in addition to `NO_CANDLE_IN_RANGE`.
INCOMPLETE_ENTRY = "incomplete_entry"
UNQUOTED_TICKER = "unquoted_ticker"
AWAITING_RETRY = "awaiting_retry"

# Entries with the same values in these columns get the same prices.
_PRICE_LOOKUP_KEY = ["ticker", "first_mention_date"]


class DrainTables:
    """Tables that a drain writes to ``output_dir``. Logs are plain Parquet, partitioned by batch.

    Each pending row is written to either ``results`` or ``skipped``. Skipped rows that are priced
    on retry are also written to ``recovered``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.results = AppendLog(spark, f"{output_dir}/results", schemas.RESULTS_SCHEMA)
        self.skipped = AppendLog(spark, f"{output_dir}/skipped", schemas.PICK_SCHEMA)
        self.recovered = AppendLog(
            spark, f"{output_dir}/recovered", schemas.RESULTS_SCHEMA
        )
        self.book = PriceStore(spark, f"{output_dir}/price_book")

    def unpriced(self) -> DataFrame:
        """Return skipped rows that still have no result, including duplicates, with a ``reason``."""
        skipped_df = self.skipped.read()
        unpriced_df = skipped_df.exceptAll(
            self.recovered.read().select(*skipped_df.columns)
        )
        joined_df = salted_join(
            unpriced_df, self.book.last_days(), ["ticker"], ["screen_name"], "left"
        )
        reason = (
            when(isnull("ticker") | isnull("first_mention_date"), INCOMPLETE_ENTRY)
            .when(isnull("last_day"), UNQUOTED_TICKER)
            .when(col("last_day") < col("first_mention_date"), NO_CANDLE_IN_RANGE)
            .otherwise(AWAITING_RETRY)
        )
        return joined_df.select(*skipped_df.columns, reason.alias("reason"))

    def outcomes(self) -> DataFrame:
        """Return all processed rows with an ``outcome``: priced, recovered or a skip reason.

        Rows with a skip reason have null deltas.
        """
        priced_df = self.results.read().withColumn("outcome", lit("priced"))
        recovered_df = self.recovered.read().withColumn("outcome", lit("recovered"))
        unpriced_df = self.unpriced().withColumnRenamed("reason", "outcome")
        return priced_df.union(recovered_df).unionByName(
            unpriced_df, allowMissingColumns=True
        )


def drain_queue(
    queue: DataFrame, candles: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Price pending rows using the candles available at processing time; return the results table.

    Both inputs are streams. Candles are ingested into a `PriceStore` before each micro-batch, so
    each response is parsed by only one run, and a run with no new queue files parses none.

    Rows without a candle go to ``skipped`` (see `DrainTables`). The streaming checkpoint replaces
    marking rows as busy: each run reads only the data that arrived since the previous one.
    """
    tables = DrainTables(queue.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.book.catch_up(candles)
        with cached(batch_df) as entries_df:
            results_df = compute_returns_since_mention(
                entries_df, tables.book.ends_for(entries_df)
            )
            # A replay may see more candles than the original run, so use the committed results.
            priced_keys_df = (
                tables.results.append(results_df, batch_id)
                .select(*_PRICE_LOOKUP_KEY)
                .distinct()
            )
            skipped_df = salted_join(
                entries_df,
                priced_keys_df,
                _PRICE_LOOKUP_KEY,
                ["screen_name"],
                "left_anti",
            )
            tables.skipped.append(skipped_df, batch_id)

    run_stream(get_pending_entries(queue), process_batch, output_dir, every)
    return tables.results.read()


def retry_skipped(candles: DataFrame, output_dir: str) -> DataFrame:
    """Price skipped rows whose candles have since arrived, and return the new results.

    ``candles`` must be the stream passed to `drain_queue`, which must not be running. Price history
    is read only for rows that can now be priced. Their results are the only record of progress, so
    a retry can be interrupted or rerun without losing or duplicating rows.
    """
    tables = DrainTables(candles.sparkSession, output_dir)
    if tables.results.version() < 0:
        raise ValueError(f"no queue has been drained into {output_dir}")
    tables.book.catch_up(candles)
    retry_df = materialize(
        tables.unpriced().filter(col("reason") == AWAITING_RETRY).drop("reason")
    )
    recovered_df = tables.recovered.append(
        compute_returns_since_mention(retry_df, tables.book.ends_for(retry_df))
    )
    release_materialized(retry_df)
    return recovered_df
