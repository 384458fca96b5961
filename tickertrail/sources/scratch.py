"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickertrail.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Per-session stack of previous shuffle cleanup settings, one for each write in progress.
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_CHANGING_SETTING = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickertrail-"))
    return context.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs its tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared directory, kept until the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"tickertrail-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Like a checkpoint, this truncates the lineage, so upstream shuffle files are freed immediately.
    Parquet also enables column pruning in later steps and gives Spark accurate size statistics for
    choosing a join strategy.
    """
    spark = rows.sparkSession
    path = make_scratch_folder(spark, "step")
    with _shuffle_cleanup_enabled(spark):
        rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def release_materialized(*steps: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in steps:
        files.remove_owned_folder(df.sparkSession, _materialized_folders.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The last thread to exit restores the config."""
    with _CHANGING_SETTING:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _CHANGING_SETTING:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
