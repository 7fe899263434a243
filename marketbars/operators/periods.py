"""Averages, returns and volatility over periods.

``periods`` is either a single `Period` or a DataFrame of possibly overlapping periods with columns
``period_id``, ``start_ts`` and ``end_ts``. Results for a DataFrame include ``period_id``. Bounds
are inclusive, and a null bound leaves that side unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    width_bucket,
)

from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.series import Series
from marketbars.functions import aggregates
from marketbars.functions.dates import (
    Period,
    date_of,
    timestamp_literal,
    is_within_bounds,
)
from marketbars.functions.indicators import lagged
from marketbars.functions.values import relative_change
from marketbars.operators.calendar import mean_price_aggs
from marketbars.operators.indicators import Bars, add_indicators
from marketbars.schema import SYMBOL_KEY

Periods = Period | DataFrame

_BOUND_COLUMNS = ("start_ts", "end_ts")
# Maximum number of bounds to collect to the driver for an IN filter.
_MAX_LISTED_BOUNDS = 500
# Number of time buckets in a range join, and the estimated size of one (period, bucket) row.
_NUM_TIME_BUCKETS = 64
_PERIOD_BUCKET_BYTES = 32


def period_average(
    bars: DataFrame, periods: Periods, *columns: str, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Average ``columns`` (open and close by default) per period and symbol with a bar in it."""
    return _group_by_period(bars, periods, by).agg(*mean_price_aggs(*columns))


def period_return(
    bars: DataFrame, periods: Periods, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute the simple return from the open at a period's start to the close at its end.

    Every symbol with a bar in the period gets a row. The return is null unless there are bars
    exactly at both bounds.
    """
    start, end = col("start_ts"), col("end_ts")
    endpoints = _group_by_period(bars, periods, by).agg(
        aggregates.value_at("open", start).alias("start_open"),
        aggregates.value_at("close", end).alias("end_close"),
    )
    return endpoints.withColumn(
        "period_return", relative_change(col("start_open"), col("end_close"))
    )


def non_null_period_returns(
    bars: DataFrame, periods: Periods, by: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Compute the non-null results of `period_return`, using only the bars at period bounds."""
    returns = period_return(_filter_bars_at_bounds(bars, periods), periods, by)
    return returns.where(col("period_return").isNotNull()).drop(
        "start_open", "end_close"
    )


def period_volatility(bars: Bars, periods: Periods = Period(), n: int = 5) -> DataFrame:
    """The sample standard deviation of the ``n``-bar moving average of the close in each period.

    Bars before a period never enter its averages. Each bar fetches its predecessors once, and each
    period masks those before its start, so overlapping periods do not multiply the shuffle.
    """
    series = Series.of(bars)
    lags = {
        f"{name}_{k}": lagged(name, k) for name in ("ts", "close") for k in range(n)
    }
    closes = [
        when(_in_period(col(f"ts_{k}")), col(f"close_{k}")) for k in reversed(range(n))
    ]
    moving_average = try_divide(
        sum(coalesce(close, lit(0.0)) for close in closes),
        sum(close.isNotNull().cast("int") for close in closes),
    )
    joined = _range_join_periods(add_indicators(series, **lags), periods)
    return (
        joined.withColumn("moving_average", moving_average)
        .groupBy(*period_key(periods), *series.by)
        .agg(
            count("*").alias("n_bars"),
            aggregates.sample_stddev(col("moving_average")).alias("volatility"),
        )
    )


def period_key(periods: Periods) -> list[str]:
    """Return the key columns that identify a period in results."""
    return [] if isinstance(periods, Period) else ["period_id"]


def _in_period(ts: Column) -> Column:
    return is_within_bounds(ts, col("start_ts"), col("end_ts"))


def _filter_bars_at_bounds(bars: DataFrame, periods: Periods) -> DataFrame:
    """Keep bars at period bounds, using a pushed-down filter for few bounds or else a semi join."""
    if isinstance(periods, Period):
        return bars.where(col("ts").isin(*periods.bounds()))
    bounds = periods.select(explode(array(*_BOUND_COLUMNS)).alias("ts"))
    collected_bounds = bounds.take(_MAX_LISTED_BOUNDS + 1)
    if len(collected_bounds) > _MAX_LISTED_BOUNDS:
        return skew_aware_join(bars, bounds.distinct(), ["ts"], "left_semi")
    return bars.where(
        col("ts").isin([timestamp_literal(bound.ts) for bound in set(collected_bounds)])
    )


def _group_by_period(
    bars: DataFrame, periods: Periods, by: Sequence[str]
) -> GroupedData:
    return _range_join_periods(bars, periods).groupBy(*period_key(periods), *by)


def _range_join_periods(bars: DataFrame, periods: Periods) -> DataFrame:
    """Join each bar to every period that contains it, adding that period's bounds.

    The range between the outermost bounds is divided into time buckets, plus an overflow bucket at
    each end. Using the bucket as the join key turns the range join into a hash join.
    """
    if isinstance(periods, Period):
        bounds = dict(zip(_BOUND_COLUMNS, periods.bounds()))
        return bars.withColumns(bounds).where(_in_period(col("ts")))

    day, start, end = (
        unix_date(date_of(col(name))) for name in ("ts", *_BOUND_COLUMNS)
    )
    first_day, last_day, n_periods = periods.agg(
        F.min(least(start, end)), F.max(greatest(start, end)), count("*")
    ).first()

    def to_bucket(epoch_day: Column) -> Column:
        return width_bucket(
            epoch_day, lit(first_day or 0), lit((last_day or 0) + 1), _NUM_TIME_BUCKETS
        )

    first_bucket = coalesce(to_bucket(start), lit(0))
    last_bucket = coalesce(to_bucket(end), lit(_NUM_TIME_BUCKETS + 1))
    buckets = explode(sequence(first_bucket, last_bucket)).alias("_cell")
    bucketed_periods = periods.where(first_bucket <= last_bucket).select(
        "period_id", *_BOUND_COLUMNS, buckets
    )
    max_bytes = n_periods * (_NUM_TIME_BUCKETS + 2) * _PERIOD_BUCKET_BYTES
    bucketed_bars = bars.withColumn("_cell", to_bucket(day))
    joined = skew_aware_join(
        bucketed_bars, bucketed_periods, ["_cell"], right_bytes=max_bytes
    )
    return joined.where(_in_period(col("ts"))).drop("_cell")
