"""Run streaming queries that write to tables in micro-batches.

None of these jobs sets a watermark, because posts can arrive months late and must still be counted.
Most keep no state outside their tables, and each batch reads only the affected partitions. The one
job with a streaming aggregation keeps a state entry per table key, on disk in RocksDB.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tickertrail.sources.scratch import cached
from tickertrail.sources.tables import AppendLog

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_STREAM_START_LOCK = Lock()


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch ID.

    By default the query stops after processing all available data. With a ``trigger_interval`` such
    as ``"1 minute"``, it keeps running. The checkpoint is stored in ``output_dir``, which must not
    be shared between jobs. After a restart, the last batch may be replayed with the same ID and
    rows.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, _apply_default_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_CONF
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_new_records(
    batch_df: DataFrame, batch_id: int, log: AppendLog, key: Sequence[str]
) -> DataFrame:
    """Append rows whose ``key`` is not in any earlier batch to ``log``, and return them.

    Rows with the same key must be exact duplicates. Map-side deduplication keeps large numbers of
    duplicates out of the shuffle.
    """
    with cached(batch_df.distinct()) as deduplicated_df:
        existing_df = log.read_partitions_of(deduplicated_df, batch_id - 1)
        return log.append(
            deduplicated_df.join(existing_df, list(key), "left_anti"), batch_id
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
