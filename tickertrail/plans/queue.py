"""Views of the raw work queue, which has no primary key and may contain nulls and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from tickertrail.schemas import BUSY, PICK_KEY, READY


def get_pending_entries(queue: DataFrame) -> DataFrame:
    """Return the ``READY`` rows, including duplicates, as picks dated by ``mention_date``."""
    pending = queue.filter(col("status") == READY)
    return pending.select(*PICK_KEY, col("mention_date").alias("first_mention_date"))


def deduplicate_queue(queue: DataFrame) -> DataFrame:
    """Return one row per account and ticker, with the earliest date and ``BUSY`` if any row is."""
    status = when(bool_or(col("status") == BUSY), BUSY).otherwise(READY)
    return (
        queue.filter(has_required_fields())
        .groupBy(*PICK_KEY)
        .agg(F.min("mention_date").alias("first_mention_date"), status.alias("status"))
    )


def has_required_fields() -> Column:
    """Return whether a queue row has a non-null account, ticker and date."""
    return isnotnull("screen_name") & isnotnull("ticker") & isnotnull("mention_date")
