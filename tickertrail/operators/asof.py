"""As-of joins: match each event with the nearest row of its ticker's series.

A range join would pair every mention of a ticker with every one of its candles. Instead, the
distinct event times are unioned with the series, sorted and matched once. The matches are then
equi-joined back to the events on ticker and time, which distributes a hot ticker across partitions.

Each task sorts an hour of a series at once, so downsample a dense series first, as
`candles.endpoints_by_second` does.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_first,
    element_at,
    explode,
    first,
    last,
    sequence,
    sort_array,
    struct,
    unix_micros,
)

from tickertrail.functions.times import SECONDS_PER_HOUR, time_bucket
from tickertrail.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    running_max,
    running_min,
)


def join_next_day(
    events: DataFrame,
    date_col: str,
    daily: DataFrame,
    how: str = "inner",
    last_day_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of the ticker's first ``daily`` row with ``day`` on or after ``date_col``.

    The columns in ``last_day_cols`` come from the ticker's last row instead. ``daily`` has one row
    per ticker and day, so the window holds at most two rows per calendar day. With ``how="left"``,
    unmatched events are kept with nulls.
    """
    event_dates = _distinct_event_times(events, date_col)
    values = struct(
        *[name for name in daily.columns if name not in ("ticker", *last_day_cols)]
    )
    candidates = daily.select(
        "ticker", col("day").alias(date_col), values.alias("_match"), *last_day_cols
    )

    desc_window = (
        Window.partitionBy("ticker")
        .orderBy(desc_nulls_first(date_col), col("_match").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = {
        name: first(name, ignorenulls=True).over(desc_window) for name in last_day_cols
    }
    matches = (
        candidates.unionByName(event_dates, allowMissingColumns=True)
        .withColumns(
            {"_next": last("_match", ignorenulls=True).over(desc_window), **latest}
        )
        .filter(col("_match").isNull() & col("_next").isNotNull())
        .select("ticker", date_col, "_next.*", *last_day_cols)
    )
    return _join_matches_to_events(events, matches, date_col, how)


def join_remaining_days(
    events: DataFrame,
    date_col: str,
    daily: DataFrame,
    **results: Callable[[Column], Column],
) -> DataFrame:
    """Add a column per keyword, computed from the ticker's ``daily`` rows on or after ``date_col``.

    Each function receives those rows as an array sorted by ``day``, whose size is bounded by the
    number of calendar days, and is evaluated once per ticker and date. Unmatched events are dropped.
    """
    row_struct = struct(
        "day", *[name for name in daily.columns if name not in ("ticker", "day")]
    )
    series = daily.groupBy("ticker").agg(
        sort_array(collect_list(row_struct)).alias("_rows")
    )
    matches = (
        _distinct_event_times(events, date_col)
        .join(series, "ticker")
        .filter(col(date_col) <= element_at("_rows", -1)["day"])
        .withColumn("_rows", F.filter("_rows", lambda row: row["day"] >= col(date_col)))
        .withColumns({name: func(col("_rows")) for name, func in results.items()})
    )
    return events.join(matches.drop("_rows"), ["ticker", date_col])


def join_previous(events: DataFrame, time_col: str, series: DataFrame) -> DataFrame:
    """Add ``previous``: the ticker's latest ``series`` row with ``ts`` at or before ``time_col``.

    ``series`` has one row per ticker and ``ts``. Unmatched events are kept with a null.
    """
    return _scan_series(
        events, time_col, series, 1, previous=running_max(col("_match"))
    )


def join_following(events: DataFrame, time_col: str, series: DataFrame) -> DataFrame:
    """Add the ticker's ``earliest`` and ``latest`` rows of ``series`` at or after ``time_col``.

    ``series`` has one row per ticker and ``ts``. Unmatched events are kept with nulls.
    """
    series_row = col("_match")
    endpoints = {"earliest": running_min(series_row), "latest": running_max(series_row)}
    return _scan_series(events, time_col, series, -1, **endpoints)


def join_within(
    events: DataFrame, time_col: str, series: DataFrame, seconds: int
) -> DataFrame:
    """Add ``next``: the ticker's earliest ``series`` row from ``time_col`` to ``seconds`` after it.

    Time is bucketed into periods of that length, so the match is in the event's period or the next
    and no state is carried across buckets. Unmatched events are kept with a null.
    """
    is_event = col("_match").isNull()
    current_period = time_bucket(time_col, seconds)
    periods = explode(sequence(current_period, current_period + is_event.cast("int")))
    desc_window = (
        Window.partitionBy("ticker", "_period")
        .orderBy(desc(time_col), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    delay_micros = unix_micros("next.ts") - unix_micros(time_col)
    matches = (
        _union_events_with_series(events, time_col, series)
        .withColumn("_period", periods)
        .withColumn("next", last("_match", ignorenulls=True).over(desc_window))
        .filter(is_event & (delay_micros <= seconds * 1_000_000))
        .groupBy("ticker", time_col)
        .agg(F.min("next").alias("next"))
    )
    return _join_matches_to_events(events, matches, time_col, "left")


def _union_events_with_series(
    events: DataFrame, time_col: str, series: DataFrame
) -> DataFrame:
    """Union the series rows, as ``_match`` structs, with the event times, where it is null."""
    values = struct(
        "ts", *[name for name in series.columns if name not in ("ticker", "ts")]
    )
    candidates = series.select(
        "ticker", col("ts").alias(time_col), values.alias("_match")
    )
    return candidates.unionByName(
        _distinct_event_times(events, time_col), allowMissingColumns=True
    )


def _scan_series(
    events: DataFrame,
    time_col: str,
    series: DataFrame,
    direction: int,
    **results: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to events, scanning hourly buckets forwards (1) or backwards (-1)."""
    scanned = with_running_aggregates(
        _union_events_with_series(events, time_col, series),
        group=["ticker"],
        bucket=direction * time_bucket(time_col, SECONDS_PER_HOUR),
        order=[direction * unix_micros(time_col), col("_match").isNull()],
        **results,
    )
    matches = scanned.filter(col("_match").isNull()).drop("_match")
    return _join_matches_to_events(events, matches, time_col, "left")


def _distinct_event_times(events: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct (ticker, time) pairs of the events.

    Uses a count because Spark would collapse a plain ``distinct`` into an upstream one that
    produced the events, and then scan the source a second time.
    """
    return (
        events.groupBy("ticker", time_col)
        .count()
        .filter(col("count") > 0)
        .drop("count")
    )


def _join_matches_to_events(
    events: DataFrame, matches: DataFrame, time_col: str, how: str
) -> DataFrame:
    """Join the matches, one per ticker and time, back to the events.

    The condition is null-safe only to stop Spark from inferring a null filter on one of the two
    uses of ``events``. This keeps their plans identical, so the events are computed once.
    """
    renamed = matches.withColumnsRenamed({"ticker": "_ticker", time_col: "_time"})
    condition = col("ticker").eqNullSafe(col("_ticker")) & col(time_col).eqNullSafe(
        col("_time")
    )
    return events.join(renamed, condition, how).drop("_ticker", "_time")
