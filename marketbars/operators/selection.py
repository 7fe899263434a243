"""Row filters. Time filters compare the ts column directly to allow predicate pushdown."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketbars.distributed.joins import can_broadcast
from marketbars.functions.dates import TimestampLike, Period, timestamp_literal


def filter_period(
    df: DataFrame, start: TimestampLike | None = None, end: TimestampLike | None = None
) -> DataFrame:
    """Return the rows between ``start`` and ``end``. Both bounds are inclusive and optional."""
    return df.where(Period(start, end).contains(col("ts")))


def filter_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Return the rows in the given calendar month."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    return df.where(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )


def bar_at(bars: DataFrame, timestamp: TimestampLike) -> DataFrame:
    """Return each symbol's bar at exactly the given timestamp."""
    return bars.where(col("ts") == timestamp_literal(timestamp))


def prefilter_symbols(
    df: DataFrame, symbols: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Drop rows not in ``symbols`` with a broadcast semi-join, ahead of a downstream join.

    If ``symbols`` is too large to broadcast, filtering is left to the downstream join, since the
    semi-join would add a shuffle and remove few rows.
    """
    if not can_broadcast(symbols, size_bytes):
        return df
    return df.join(broadcast(symbols.select("symbol")), "symbol", "left_semi")
