"""Post timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    regexp_like,
    substr,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Post timestamps look like "Mon Jan 04 15:00:00 +0000 2021".
_POST_TIME_PATTERN = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
)
_FORMAT_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def parse_post_time(created_at: Column | str) -> Column:
    """Parse a post timestamp, returning null if it is invalid or in another format."""
    without_weekday = substr(created_at, lit(5))
    return when(
        regexp_like(created_at, lit(_POST_TIME_PATTERN)),
        try_to_timestamp(without_weekday, lit(_FORMAT_AFTER_WEEKDAY)),
    )


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing ``instant``."""
    return floor(unix_seconds(instant) / seconds)


def period_start(instant: Column | str, seconds: int) -> Column:
    """Truncate ``instant`` to the start of its bucket of width ``seconds``."""
    return timestamp_seconds(time_bucket(instant, seconds) * seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def month_label(day: Column | str) -> Column:
    """Format a date as its year and month, such as ``2021-01``."""
    return date_format(day, "yyyy-MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)
