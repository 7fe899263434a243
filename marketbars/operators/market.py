"""Cross-sectional comparisons of all symbols: top performers, rankings and market breadth.

Ties are broken by symbol in ascending order, and bars with a null return are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, month, struct, try_divide, year

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.series import Series, running_sum, series_sum, single_series
from marketbars.functions import aggregates, prices
from marketbars.functions.values import relative_change
from marketbars.operators.candles import resample_bars
from marketbars.operators.periods import Periods, non_null_period_returns, period_key
from marketbars.operators.profiling import first_rows


def best_daily_return(bars: DataFrame) -> DataFrame:
    """Return the top ``symbol``, its return and ``n_competitors`` for each ts with a return."""
    daily_return = col("daily_return")
    valid_returns = bars.withColumn("daily_return", prices.daily_return()).where(
        daily_return.isNotNull()
    )
    best_by_ts = valid_returns.groupBy("ts").agg(
        aggregates.argmax(daily_return, "symbol").alias("best"),
        count("*").alias("n_competitors"),
    )
    return best_by_ts.select(
        "ts", "best.symbol", col("best.score").alias("daily_return"), "n_competitors"
    )


def best_period_return(bars: DataFrame, periods: Periods) -> DataFrame:
    """Return the ``symbol`` with the highest ``period_return`` in each period that has a return."""
    return top_performer_by_group(
        non_null_period_returns(bars, periods), *period_key(periods)
    )


def top_performer_by_group(
    returns: DataFrame, *by: str, id_col: str = "symbol"
) -> DataFrame:
    """Return the highest ``period_return`` in each group and its ``id_col`` value."""
    best = aggregates.argmax(col("period_return"), id_col).alias("best")
    top_performers = returns.groupBy(*by).agg(best).where(col("best").isNotNull())
    return top_performers.select(
        *by, f"best.{id_col}", col("best.score").alias("period_return")
    )


def monthly_leaders(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` symbols per month, ranked by return from first open to last close."""
    monthly_bars = resample_bars(bars, "month").select(
        year("period_start").alias("year"),
        month("period_start").alias("month"),
        "symbol",
        col("open").alias("first_open"),
        col("close").alias("last_close"),
        relative_change(col("open"), col("close")).alias("month_return"),
        "n_bars",
    )
    valid_returns = monthly_bars.where(col("month_return").isNotNull())
    sort_key = struct(-col("month_return"), "symbol")
    return first_rows(valid_returns, n, sort_key, by=["year", "month"]).select(
        "year", "month", col("position").alias("place"), *monthly_bars.columns[2:]
    )


def period_leaderboard(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Rank all symbols by return in each period, with their excess return over the period mean.

    Equal returns share a rank. They are aggregated before ranking, so even a very large tie takes
    only one row in the running sum.
    """
    returns = checkpoint(non_null_period_returns(bars, periods))
    period_return = col("period_return")
    n_tied = col("n_tied")
    return_counts = returns.groupBy("period_id", "period_return").agg(
        count("*").alias("n_tied")
    )
    ranked = (
        Series(
            return_counts.withColumn("best_first", -period_return),
            ["period_id"],
            "best_first",
        )
        .slices()
        .accumulate(
            n_as_good=running_sum(n_tied),
            n_ranked=series_sum(n_tied),
            total=series_sum(period_return * n_tied),
        )
    )
    # AQE can split a partition skewed by a large tie, since nothing relies on this partitioning.
    return returns.join(checkpoint(ranked), ["period_id", "period_return"]).select(
        "period_id",
        "symbol",
        "period_return",
        (col("n_as_good") - n_tied + 1).alias("place"),
        "n_ranked",
        (period_return - col("total") / col("n_ranked")).alias("excess_return"),
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute advance/decline counts, volume-weighted moves and cumulative net advances per ts."""
    breadth = (
        bars.where(prices.advancement().isNotNull())
        .groupBy("ts")
        .agg(
            count_if(prices.candle_body() > 0).alias("n_rising"),
            count_if(prices.candle_body() < 0).alias("n_falling"),
            count_if(prices.candle_body() == 0).alias("n_flat"),
            aggregates.total_upside().alias("upside"),
            aggregates.total_downside().alias("downside"),
        )
        .withColumn("signed_ratio", try_divide("upside", "downside"))
    )
    advance_decline_line = running_sum(col("n_rising") - col("n_falling"))
    slices = single_series(checkpoint(breadth), "ts").slices()
    return slices.accumulate(net_rising_total=advance_decline_line).select(
        *breadth.columns, "net_rising_total"
    )
