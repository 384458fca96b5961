"""Upsert a new batch into a stored table, rewriting only the affected partitions."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickertrail import schemas
from tickertrail.functions.times import utc_day
from tickertrail.sources.tables import (
    Partitioning,
    VersionedTable,
    partition_by_id_range,
    partition_by_month,
)


class MergeRule(NamedTuple):
    """The schema, merge key, conflict resolution and partitioning of a table.

    An incoming row replaces the stored row with the same key if ``wins(incoming, stored)`` is true
    for their values in the ``deciding`` column.
    """

    schema: str
    key: list[str]
    deciding: str
    wins: Callable[[Column, Column], Column]
    partitioning: Callable[[], Partitioning | None] = lambda: None


_ARCHIVED_POSTS_SCHEMA = """
    screen_name STRING, id BIGINT, text STRING, rt_count BIGINT, fav_count BIGINT,
    fetched_at TIMESTAMP
"""

EARLIER_MENTION = MergeRule(
    schemas.FIRST_MENTIONS_SCHEMA, schemas.PICK_KEY, "first_mention_date", operator.lt
)
NEWER_POST = MergeRule(
    _ARCHIVED_POSTS_SCHEMA,
    schemas.POST_KEY,
    "fetched_at",
    operator.gt,
    partition_by_id_range,
)
NEWER_CANDLE = MergeRule(
    schemas.CANDLES_SCHEMA,
    schemas.CANDLE_KEY,
    "fetched_at",
    operator.gt,
    lambda: partition_by_month(utc_day("ts")),
)


class MergedTable:
    """A table with one row per key that upserts batches according to a `MergeRule`.

    Each merge is a single atomic write, so a failure leaves either the old or the new version.
    Merges are idempotent and never delete rows.
    """

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        self._rule = rule
        schema = f"{rule.schema}, action STRING, merge_no BIGINT"
        self._table = VersionedTable(spark, path, schema, rule.key, rule.partitioning())

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._table.replace(
            df.withColumns({"action": lit(None), "merge_no": lit(None)})
        )

    def read(self) -> DataFrame:
        """Return the stored rows without the merge metadata columns."""
        return self._table.read().drop("action", "merge_no")

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Upsert ``incoming`` (one row per key) and return the table with each row's ``action``."""
        _, key, ordering_col, should_replace, _ = self._rule
        merge_no = self._table.version() + 1
        stored = self._table.read().select(*key, col(ordering_col).alias("stored"))
        is_new = col("stored").isNull()
        changes = (
            incoming.join(stored, key, "left")
            .filter(is_new | should_replace(col(ordering_col), col("stored")))
            .withColumn("action", when(is_new, "inserted").otherwise("updated"))
            .withColumn("merge_no", lit(merge_no))
        )
        self._table.upsert(changes, merge_no)
        action = when(col("merge_no") == merge_no, col("action")).otherwise("kept")
        return self._table.read().withColumn("action", action).drop("merge_no")
