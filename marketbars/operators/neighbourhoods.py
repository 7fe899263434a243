"""Prefilter raw rows to those near a set of target bars, before any shuffle.

"Within n bars" is not a fixed time range, so a cheap first pass counts each symbol's bars per
calendar period and prunes only the periods that are provably out of range. The result is a
superset that contains every version of the required bars.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    dayofmonth,
    desc,
    lit,
    pmod,
    when,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import can_broadcast
from marketbars.functions.dates import period_start, time_of_day
from marketbars.operators.cleaning import drop_null_keys

_PERIOD_KEY = ("symbol", "_period")


def filter_near_series_ends(
    df: DataFrame, n_bars: int, unit: str, both_ends: bool = False
) -> DataFrame:
    """Keep rows covering each symbol's last ``n_bars`` bars, and its first too if ``both_ends``."""
    df = _with_period(df, unit)
    periods = df.groupBy(*_PERIOD_KEY).agg(_min_distinct_bars())
    is_near = lit(False)
    for direction in (desc, asc) if both_ends else (desc,):
        is_near |= (
            F.sum("n_bars").over(_period_window(direction)) - col("n_bars") < n_bars
        )
    return _filter_periods(df, periods, is_near)


def filter_near_updates(
    df: DataFrame, updates: DataFrame, n_bars: int, unit: str
) -> DataFrame:
    """Keep rows covering the ``n_bars`` bars before and after each update to their symbol."""
    df = _with_period(df, unit)
    updates = _with_period(updates, unit)
    periods = (
        df.select(*_PERIOD_KEY, "ts", lit(False).alias("is_update"))
        .union(updates.select(*_PERIOD_KEY, "ts", lit(True)))
        .groupBy(*_PERIOD_KEY)
        .agg(_min_distinct_bars(), F.max("is_update").alias("is_updated"))
    )
    return _filter_periods(df, periods, is_near_update(n_bars))


def is_near_update(n_bars: int, period_col: str = "_period") -> Column:
    """Return whether a period may be within ``n_bars`` bars of an update.

    Expects rows of ``(symbol, <period_col>, n_bars, is_updated)``.
    """
    is_near = lit(False)
    for window in (_period_window(asc, period_col), _period_window(desc, period_col)):
        running_count = F.sum("n_bars").over(window)
        count_at_last_update = F.max(when(col("is_updated"), running_count)).over(
            window
        )
        is_near |= running_count - col("n_bars") - count_at_last_update < n_bars
    return is_near


def _with_period(df: DataFrame, unit: str) -> DataFrame:
    return drop_null_keys(df).withColumn("_period", period_start(col("ts"), unit))


def _min_distinct_bars() -> Column:
    """Return a lower bound on the distinct ts count, avoiding the row shuffle of an exact count.

    Each ts sets one bit of a 64-bit mask. Dates in the same month never collide when they have the
    same time of day.
    """
    bit = pmod(dayofmonth("ts") + F.hash(time_of_day(col("ts"))) % 64, lit(64))
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    return bit_count(mask).alias("n_bars")


def _period_window(
    direction: Callable[[str], Column], period_col: str = "_period"
) -> WindowSpec:
    """Return a per-symbol window ordered by period. The calendar bounds its partition size."""
    return Window.partitionBy("symbol").orderBy(direction(period_col))


def _filter_periods(df: DataFrame, periods: DataFrame, is_near: Column) -> DataFrame:
    near_periods = checkpoint(
        periods.withColumn("is_near", is_near).where("is_near").select(*_PERIOD_KEY)
    )
    if not can_broadcast(near_periods):
        # To avoid a shuffle, keep every period that any symbol needs. The calendar bounds that list.
        near_periods = near_periods.select("_period").distinct()
    filtered = df.join(broadcast(near_periods), near_periods.columns, "left_semi")
    return filtered.select(*df.columns).drop("_period")
