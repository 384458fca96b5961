"""Simulate the effect of executor loss on running jobs in a local Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, to_sorted_rows

# Number of jobs allowed to start uninterrupted after each simulated shuffle loss.
_JOBS_BETWEEN_SHUFFLE_LOSSES = 3


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query returns the same rows when all shuffle output is repeatedly lost.

    Each job is affected at most once, so none exhausts its retries.
    """
    expected = to_sorted_rows(query(spark, data_dir))
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    affected_ids = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: to_sorted_rows(query(spark, data_dir)))
        while wait([future], timeout=0.005).not_done:
            active_ids = status_tracker.getActiveJobsIds()
            if active_ids and (
                not affected_ids
                or min(active_ids) > max(affected_ids) + _JOBS_BETWEEN_SHUFFLE_LOSSES
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_ids = [*active_ids, *status_tracker.getActiveJobsIds()]
    assert affected_ids and expected
    assert_same_rows(future.result(), expected)
