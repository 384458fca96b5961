"""Versioned Parquet tables with atomic writes.

Spark writes to a hidden staging directory, which is committed by renaming it to the next version
directory. Readers never see a partial write, and replaying a micro-batch is idempotent. Like
Spark's streaming checkpoints, this requires a file system with atomic rename. Only a single writer
is supported.

Partitioning is standard Spark: partitions are written with ``partitionBy``, found by partition
discovery and pruned by the scan's partition filters.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat,
    isnull,
    lit,
    shiftright,
    trunc,
)
from pyspark.sql.types import StructType

from tickertrail.functions.times import utc_day
from tickertrail.sources import files
from tickertrail.sources.scratch import cached

_STAGING_DIR = "_draft"
# Placeholder partition name for unpartitioned tables.
_UNPARTITIONED = ""


class Partitioning(NamedTuple):
    """A partition column. ``value`` must be non-null and of bounded cardinality, such as a date."""

    name: str
    type: str
    value: Column


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC day of ``timestamp_col``."""
    return Partitioning("utc_day", "DATE", utc_day(timestamp_col))


def partition_by_month(date_col: Column | str) -> Partitioning:
    """Partition by the month of ``date_col``."""
    return Partitioning("month", "DATE", trunc(date_col, "month"))


def partition_by_id_range(post_id: str = "id") -> Partitioning:
    """Partition by post ID range. IDs increase over time, so new posts go to the latest ranges."""
    return Partitioning("id_range", "BIGINT", shiftright(post_id, 51))


class _VersionedStore:
    """Base class for fixed-schema tables stored in ``<path>/<counter>=N``, with N starting at 0."""

    _COUNTER: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self._columns = StructType.fromDDL(schema)
        self._key = list(key)
        self._partitioning = partitioning
        self._scanned = f"{schema}, {self._COUNTER} BIGINT"
        if partitioning:
            self._scanned += f", {partitioning.name} {partitioning.type}"

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there is none."""
        return max(self._numbers(), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._scan(version).select(*self._columns.names)

    def read_partitions_of(
        self, df: DataFrame, version: int | None = None, also: Sequence[str] = ()
    ) -> DataFrame:
        """Like `read`, but pruned to the partitions that the rows of ``df`` belong to.

        ``also`` lists additional partitions to read, such as ``month=2021-01-01``.
        """
        name, _, value = self._partitioning
        predicate = array_contains(df.agg(collect_set(value)).scalar(), col(name))
        if also:
            predicate |= concat(lit(f"{name}="), col(name).cast("string")).isin(*also)
        return self._scan(version).filter(predicate).select(*self._columns.names)

    def read_partitions_from(
        self, df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Like `read`, but pruned to partitions at or after the lowest one for ``df``."""
        name, _, value = self._partitioning
        pruned_df = self._scan(version).filter(
            col(name) >= df.agg(F.min(value)).scalar()
        )
        return pruned_df.select(*self._columns.names)

    def _scan(self, version: int | None) -> DataFrame:
        raise NotImplementedError

    def _open(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._scanned).limit(0)
        return (
            self.spark.read.schema(self._scanned)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._COUNTER}={version}"

    def _numbers(self, max_version: int | None = None) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        versions = (
            int(value) for prefix, _, value in name_parts if prefix == self._COUNTER
        )
        return sorted(v for v in versions if max_version is None or v <= max_version)

    def _next_number(self, df: DataFrame, requested: int | None) -> int | None:
        """Return the version to commit ``df`` as, or None if it is a replay of the last commit."""
        current = self.version()
        if requested is None:
            return current + 1
        if requested < current:
            raise ValueError(f"{self.path} is at version {current}, beyond {requested}")
        if requested > current + 1:
            raise ValueError(
                f"{self.path} is at version {current} and lacks those before {requested}"
            )
        if requested > current:
            return requested
        # Streaming state only advances when the batch is evaluated, even if already committed.
        df.write.format("noop").mode("append").save()
        return None

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self._columns
            ]
        )

    def _commit(
        self, df: DataFrame, version: int, partitions: Iterable[str] = ()
    ) -> None:
        """Commit ``df`` as ``version``, creating the listed ``partitions`` even if empty."""
        writer = df.write
        if self._partitioning:
            name, _, value = self._partitioning
            rebalanced_df = df.withColumn(name, value).hint("rebalance", name)
            writer = rebalanced_df.sortWithinPartitions(
                name, *self._key
            ).write.partitionBy(name)
        staging_dir = files.make_temporary_folder(self.spark, self.path, _STAGING_DIR)
        writer.mode("append").parquet(staging_dir)
        for partition in partitions:
            files.make_folder(self.spark, f"{staging_dir}/{partition}")
        files.keep_as(self.spark, staging_dir, self._folder(version))


class AppendLog(_VersionedStore):
    """An append-only table in which each write adds a ``batch=N`` partition.

    Existing data is never rewritten, and any Parquet reader can load the whole log from ``path``.
    With a ``partitioning``, rows are sorted by ``key`` within each file.
    """

    _COUNTER = "batch"

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` unless ``batch_id`` has already been committed."""
        if (next_version := self._next_number(df, batch_id)) is not None:
            self._commit(self._typed(df), next_version)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Call `write` and read back the committed batch, which lists all its partitions."""
        self.write(df, batch_id)
        return self._open([self._folder(self.version())]).select(*self._columns.names)

    def _scan(self, version: int | None) -> DataFrame:
        batch_ids = self._numbers(version)
        df = self._open([self.path] if batch_ids else [])
        return df.filter(col("batch") <= max(batch_ids, default=-1))


class VersionedTable(_VersionedStore):
    """A copy-on-write table that is overwritten in full or by partition.

    Each commit rewrites the affected partitions in full, so the table consists of the latest
    version of every partition. Without a ``partitioning``, it is the latest ``version=N``.
    """

    _COUNTER = "version"

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the committed rows."""
        self._commit(self._typed(df), self.version() + 1, self._partitions())
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Delete the existing rows in ``removed`` and upsert ``df``, which has one row per ``key``.

        Keys must be non-null. If a row moves to another partition, its old version must also be in
        ``removed``. Streaming jobs pass their batch ID as ``version``.

        If new values depend on existing ones, ``merge(existing_df, df)`` must return a row for each
        key in either input. The table is then read once and fully rewritten, which suits large
        updates.
        """
        if not self._key:
            raise ValueError(f"{self.path} needs a key to take upserts")
        if merge and (removed is not None or self._partitioning):
            raise ValueError(
                f"a merge into {self.path} takes no removals and no partitions"
            )
        if (next_version := self._next_number(df, version)) is None:
            return
        if merge:
            self._commit(self._merged(df, merge), next_version)
            return
        if not self._numbers():
            self._commit(self._typed(df), next_version)
            return
        with cached(self._typed(df)) as updates_df:
            changes_df = (
                updates_df if removed is None else updates_df.unionByName(removed, True)
            )
            delete_partitions = self._partitions_of(removed)
            existing_df = (
                self.read_partitions_of(updates_df, also=delete_partitions)
                if self._partitioning
                else self.read()
            )
            merged_df = existing_df.join(
                changes_df, self._key, "left_anti"
            ).unionByName(updates_df)
            self._commit(self._typed(merged_df), next_version, delete_partitions)

    def delete(self, removed: DataFrame) -> None:
        """Delete the existing rows in ``removed`` and any other rows with the same keys."""
        self.upsert(self.read().limit(0), removed=removed)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories: older versions and orphaned staging directories."""
        names = files.list_names(self.spark, self.path)
        staging_dirs = [
            f"{self.path}/{name}" for name in names if name.startswith(_STAGING_DIR)
        ]
        current_paths = set(self._newest_copies(None).values())
        all_paths = (
            path for v in self._numbers() for path in self._copies_in(v).values()
        )
        return staging_dirs + [path for path in all_paths if path not in current_paths]

    def _merged(
        self, df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the merged table. As in a join, existing rows with a null key never match."""
        existing_df = self.read()
        # Parquet null-count statistics let the null-key scan skip row groups without nulls.
        has_null_key = reduce(or_, map(isnull, self._key))
        merged_df = self._typed(merge(existing_df.filter(~has_null_key), df))
        return merged_df.unionByName(existing_df.filter(has_null_key))

    def _scan(self, version: int | None) -> DataFrame:
        return self._open(list(self._newest_copies(version).values()))

    def _newest_copies(self, version: int | None) -> dict[str, str]:
        """Map each partition name to its latest path as of ``version``."""
        latest_paths = {}
        for commit_version in reversed(self._numbers(version)):
            if commit_version not in self._known_writes:
                self._known_writes[commit_version] = self._copies_in(commit_version)
            for name, path in self._known_writes[commit_version].items():
                latest_paths.setdefault(name, path)
            if _UNPARTITIONED in latest_paths:
                break
        return latest_paths

    @cached_property
    def _known_writes(self) -> dict[int, dict[str, str]]:
        """Partition listings by version. Commits never gain partitions, so each is listed once."""
        return {}

    def _copies_in(self, version: int) -> dict[str, str]:
        version_dir = self._folder(version)
        names = files.list_names(self.spark, version_dir)
        # An unpartitioned write produces a part file even for an empty DataFrame.
        if any(name.startswith("part-") for name in names):
            return {_UNPARTITIONED: version_dir}
        return {name: f"{version_dir}/{name}" for name in names if "=" in name}

    def _partitions(self) -> set[str]:
        return set(self._newest_copies(None)) - {_UNPARTITIONED}

    def _partitions_of(self, df: DataFrame | None) -> list[str]:
        """List partitions that deleting ``df`` may empty. Spark does not write empty partitions."""
        if df is None or not self._partitioning:
            return []
        name, _, value = self._partitioning
        partition_rows = df.select(value.cast("string")).distinct().collect()
        return [f"{name}={partition_value}" for (partition_value,) in partition_rows]
