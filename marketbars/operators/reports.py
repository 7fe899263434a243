"""Summary reports that compute multiple metrics in a few passes over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, try_divide, when

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import broadcast_if_small
from marketbars.distributed.series import Series
from marketbars.functions import aggregates, prices
from marketbars.functions.dates import REVIEW_PERIOD, Period
from marketbars.functions.indicators import moving_average_within
from marketbars.functions.values import count_missing
from marketbars.operators import bar_figures
from marketbars.operators.baskets import (
    Baskets,
    aggregate_advancement,
    best_return_by_basket,
)
from marketbars.operators.indicators import Bars, add_indicators, standard_indicators

REPORT_INDICATORS = ("daily_return", "moving_average", "imi", "mfi")


def with_report_indicators(bars: Bars, period: Period) -> DataFrame:
    """Add the `REPORT_INDICATORS`, and the moving average that the period's volatility needs."""
    indicators = standard_indicators("moving_average", "imi", "mfi")
    df = add_indicators(
        bars, **indicators, period_average=moving_average_within(period)
    )
    return bar_figures.daily_return(df)


def summarise_series(
    indicators_df: DataFrame, period: Period, by: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `with_report_indicators` to one row per series."""
    in_period = period.contains(col("ts"))
    return indicators_df.groupBy(*by).agg(
        count("*").alias("n_bars"),
        F.sum(count_missing()).alias("n_missing"),
        aggregates.mean_gap_days().alias("mean_gap_days"),
        aggregates.pearson(col("high"), col("low")).alias("high_low_corr"),
        avg(when(in_period, col("open"))).alias("avg_open"),
        avg(when(in_period, col("close"))).alias("avg_close"),
        aggregates.sample_stddev(col("period_average")).alias("period_volatility"),
        aggregates.return_between(*period.bounds()).alias("period_return"),
        F.max("ts").alias("last_ts"),
        *(max_by(name, "ts").alias(name) for name in REPORT_INDICATORS),
    )


def symbol_report(bars: Bars, period: Period = REVIEW_PERIOD) -> DataFrame:
    """Report each symbol's bar count, frequency, period metrics and latest indicator values."""
    series = Series.of(bars)
    return summarise_series(with_report_indicators(series, period), period, series.by)


def compare_members(
    member_bars: DataFrame, groups: DataFrame, group_col: str, *label_cols: str
) -> DataFrame:
    """Compute the ``best`` return, its labels and the upside/downside ratio per group and ts.

    ``groups`` has one row per group, including ``n_members``, and is joined to the result.
    ``is_shared`` is true if every member has a bar, and ``signed_ratio`` is null unless every
    member has a complete bar.
    """
    best = aggregates.argmax(prices.daily_return(), *label_cols).alias("best")
    daily_stats = aggregate_advancement(member_bars, [group_col], best)
    return daily_stats.join(
        broadcast_if_small(checkpoint(groups)), group_col
    ).withColumns(
        {
            "is_shared": _covers_all_members("n_present"),
            "signed_ratio": when(
                _covers_all_members("n_complete"), try_divide("upside", "downside")
            ),
        }
    )


def basket_report(
    bars: DataFrame, baskets: Baskets, period: Period = REVIEW_PERIOD
) -> DataFrame:
    """Report the daily and period top performers and upside/downside ratio per basket and ts."""
    basket_stats = baskets.sizes.join(
        best_return_by_basket(bars, baskets, period), "basket_id", "left"
    )
    return compare_members(
        baskets.expand(bars), basket_stats, "basket_id", "symbol"
    ).select(
        "basket_id",
        "ts",
        col("best.symbol").alias("best_symbol"),
        col("best.score").alias("best_return"),
        "signed_ratio",
        col("symbol").alias("period_symbol"),
        "period_return",
    )


def _covers_all_members(count_col: str) -> Column:
    return col(count_col) == col("n_members")
