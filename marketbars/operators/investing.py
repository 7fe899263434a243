"""Investment analytics for symbols and baskets: adjusted prices, risk, portfolios and backtests."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    covar_pop,
    exp,
    expm1,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    struct,
    try_divide,
    var_pop,
    when,
)

from marketbars.distributed.checkpoints import checkpoint, checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.series import (
    Series,
    Slices,
    Total,
    running_max,
    running_sum,
    series_max,
    series_min,
    series_sum,
)
from marketbars.functions import aggregates
from marketbars.functions.dates import timestamp_literal
from marketbars.functions.values import relative_change
from marketbars.operators.baskets import Baskets
from marketbars.operators.indicators import Bars
from marketbars.schema import PRICES

# Growth factors below this are summed as decimals, so a gain and its reversal cancel exactly.
_LARGEST_EXACT_GROWTH = 1e9
_EXACT_DECIMAL_TYPE = "decimal(31, 22)"


def adjust_prices(bars: Bars) -> DataFrame:
    """Adjust high, low, open and close for splits and dividends by ``adj_close / close``.

    If either price is missing or non-positive, ``factor_filled`` is set and ``factor`` is
    forward-filled, falling back to a backfill and then to 1. ``factor_step`` is the ratio of the
    factor to that of the previous bar.
    """
    slices = Series.of(bars).slices(before=1)
    has_prices = (col("close") > 0) & (col("adj_close") > 0)
    observed = when(
        has_prices, struct("ts", try_divide("adj_close", "close").alias("factor"))
    )
    with_factors = slices.add(
        earlier=lag(observed).over(slices.window()),
        previous_ts=lag("ts").over(slices.window()),
    ).accumulate(earlier=running_max(col("earlier")), earliest=series_min(observed))

    previous_factor = coalesce("earlier.factor", "earliest.factor", lit(1.0))
    factor = coalesce(observed["factor"], previous_factor)
    return with_factors.select(
        *slices.by,
        "ts",
        *((col(name) * factor).alias(name) for name in PRICES),
        "volume",
        "adj_close",
        factor.alias("factor"),
        observed.isNull().alias("factor_filled"),
        when(isnotnull("previous_ts"), try_divide(factor, previous_factor)).alias(
            "factor_step"
        ),
    )


def risk_report(bars: Bars, tail: int = 20) -> DataFrame:
    """Compute risk metrics per symbol from the returns of its positive adjusted closes.

    ``beta`` is the regression slope against the market return, the mean of all returns at each
    timestamp. ``value_at_risk`` and ``expected_shortfall`` are the minimum and mean loss in the
    worst ``1 / tail`` of returns. ``max_drawdown`` is the largest peak-to-trough decline, reported
    with its peak, trough and recovery timestamps.
    """
    price, ts = col("adj_close"), col("ts")
    # Negate the timestamp so that max picks the earliest of tied peaks and tied drawdowns.
    tie_breaker = (timestamp_literal("1970-01-01") - ts).alias("earliness")
    drawdown = struct(
        (1 - price / col("peak.adj_close")).alias("depth"), tie_breaker, ts, "peak"
    )
    with_drawdowns = (
        _with_previous_price(
            bars, peak=running_max(when(price > 0, struct(price, tie_breaker, ts)))
        )
        .with_totals(worst=series_max(drawdown))
        .frame()
        .where(isnotnull("previous"))
        .withColumn("return", relative_change(col("previous.adj_close"), price))
    )
    returns = checkpoint_to_parquet(
        with_drawdowns.select("symbol", ts, price, "return", "worst"), "returns"
    )

    symbol_return = col("return")
    market_return = col("market")
    max_drawdown = col("worst")
    market_returns = checkpoint(
        returns.groupBy(ts).agg(avg(symbol_return).alias("market"))
    )
    has_drawdown = max_drawdown["depth"] > 0
    is_recovered = (
        has_drawdown
        & (ts > max_drawdown["ts"])
        & (price >= max_drawdown["peak"]["adj_close"])
    )
    beta = try_divide(covar_pop(symbol_return, market_return), var_pop(market_return))
    metrics = (
        skew_aware_join(returns, market_returns, ["ts"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            aggregates.sample_stddev(symbol_return).alias("return_stddev"),
            when(aggregates.is_non_constant(market_return), beta).alias("beta"),
            F.max(max_drawdown["depth"]).alias("max_drawdown"),
            F.max(when(has_drawdown, max_drawdown["peak"]["ts"])).alias("peak_ts"),
            F.max(when(has_drawdown, max_drawdown["ts"])).alias("trough_ts"),
            F.min(when(is_recovered, ts)).alias("recovery_ts"),
        )
    )
    return metrics.join(_tail_losses(returns, tail), "symbol").select(
        *metrics.columns[:4],
        "value_at_risk",
        "expected_shortfall",
        *metrics.columns[4:],
    )


def portfolio_value(bars: Bars, baskets: Baskets) -> DataFrame:
    """Value an equal-weight buy-and-hold portfolio per basket, whenever any member has a price.

    Each position tracks the member's positive adjusted closes and carries its value forward over
    gaps. Only deltas are summed, so a member needs no row at timestamps where it has no bar.
    """
    series = Series.of(bars)
    positions = _with_previous_price(series, first=series_min(_price_point())).frame()
    growth = col("adj_close") / col("first.adj_close")
    previous_growth = coalesce(
        col("previous.adj_close") / col("first.adj_close"), lit(1.0)
    )
    parts = _split_growth(growth)
    prev_parts = _split_growth(previous_growth)
    deltas = positions.select(
        "symbol",
        "ts",
        *((parts[name] - prev_parts[name]).alias(name) for name in parts),
    )
    basket_deltas = (
        baskets.expand_by_time(deltas, baskets.count_expanded(series.rows))
        .groupBy("basket_id", "n_members", "ts")
        .agg(
            F.count("*").alias("n_priced"), *(F.sum(name).alias(name) for name in parts)
        )
    )

    value = col("value")
    n_members = col("n_members")
    outlier_sum = when(col("n_outsized") > 0, col("outsized")).otherwise(0.0)
    # Reduce the precision first, or Spark would lower the scale of the sum in the addition.
    exact_sum = col("exact").cast("decimal(37, 22)") + n_members.cast("int")
    basket_values = (
        Series(checkpoint_to_parquet(basket_deltas, "basket-steps"), by=["basket_id"])
        .slices()
        .accumulate(**{name: running_sum(col(name)) for name in parts})
        .select(
            "basket_id",
            "ts",
            "n_priced",
            ((exact_sum + outlier_sum) / n_members).alias("value"),
        )
    )
    slices = Series(
        checkpoint_to_parquet(basket_values, "basket-values"), by=["basket_id"]
    ).slices(before=1)
    with_returns = slices.add(
        value_return=relative_change(lag(value).over(slices.window()), value)
    )
    return with_returns.accumulate(peak=running_max(value)).select(
        *basket_values.columns,
        "value_return",
        (1 - try_divide(value, "peak")).alias("drawdown"),
    )


def backtest_strategy(
    predictions: DataFrame,
    min_predicted_return: float = 1e-6,
    bars: Series | None = None,
) -> DataFrame:
    """Backtest a strategy that holds each symbol only when its ``prediction`` exceeds its close.

    Each held day multiplies equity by ``label / close``, ignoring transaction costs. Days are
    dropped unless both values are positive. ``hold_return`` is the buy-and-hold return, and
    ``n_trades`` counts runs of consecutive held days. Pass the ``bars`` that the predictions were
    made for to avoid recomputing the series statistics.
    """
    close = col("close")
    label = col("label")
    is_held = col("held")
    buy_signal = coalesce(
        col("prediction") > close * (1 + min_predicted_return), lit(False)
    )
    days = predictions.where((close > 0) & (label > 0)).select(
        "symbol", "ts", close, label, buy_signal.alias("held")
    )
    log_return = log(label) - log(close)
    log_wealth = col("log_wealth")
    strategy_log_return = when(is_held, log_return).otherwise(0.0)
    series = (
        bars.part(days, "trading-days")
        if bars
        else Series(checkpoint_to_parquet(days, "trading-days"))
    )
    slices = series.slices(before=1)
    equity_curve = (
        slices.add(enters=is_held & ~lag(is_held, default=False).over(slices.window()))
        .with_totals(log_wealth=running_sum(strategy_log_return))
        .accumulate(log_peak=running_max(greatest(log_wealth, lit(0.0))))
    )
    return equity_curve.groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        count_if(is_held).alias("n_held"),
        count_if("enters").alias("n_trades"),
        try_divide(count_if(is_held & (label > close)), count_if(is_held)).alias(
            "hit_rate"
        ),
        expm1(F.sum(strategy_log_return)).alias("strategy_return"),
        expm1(F.sum(log_return)).alias("hold_return"),
        (1 - exp(F.min(log_wealth - col("log_peak")))).alias("max_drawdown"),
    )


def _price_point() -> Column:
    return when(col("adj_close") > 0, struct("ts", "adj_close"))


def _with_previous_price(bars: Bars, **totals: Total) -> Slices:
    """Keep bars with a positive adjusted close, adding the ``previous`` such bar and ``totals``."""
    slices = Series.of(bars).slices(before=1)
    return (
        slices.add(previous=lag(_price_point()).over(slices.window()))
        .keep("adj_close", "previous")
        .with_totals(previous=running_max(col("previous")), **totals)
        .where(col("adj_close") > 0)
    )


def _split_growth(growth: Column) -> dict[str, Column]:
    """Separate outlier growth factors so they leave no rounding error in the sum once they revert."""
    is_outlier = growth >= _LARGEST_EXACT_GROWTH
    return {
        "exact": when(is_outlier, 0).otherwise(growth).cast(_EXACT_DECIMAL_TYPE),
        "outsized": when(is_outlier, least(growth, lit(sys.float_info.max))).otherwise(
            0.0
        ),
        "n_outsized": is_outlier.cast("int"),
    }


def _tail_losses(returns: DataFrame, tail: int) -> DataFrame:
    """Compute value at risk and expected shortfall per symbol.

    Equal returns are aggregated before ranking, so even a very large tie takes only one row.
    """
    symbol_return = col("return")
    count = col("count")
    ranked = (
        Series(returns.groupBy("symbol", symbol_return).count(), order="return")
        .slices()
        .accumulate(n_so_far=running_sum(count), n_returns=series_sum(count))
    )
    n_in_tail = least(count, ceil(col("n_returns") / tail) - (col("n_so_far") - count))
    return (
        ranked.where(n_in_tail > 0)
        .groupBy("symbol")
        .agg(
            (0 - F.max(symbol_return)).alias("value_at_risk"),
            (0 - F.sum(symbol_return * n_in_tail) / F.sum(n_in_tail)).alias(
                "expected_shortfall"
            ),
        )
    )
