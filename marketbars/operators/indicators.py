"""Technical indicators, added as columns to every bar.

``bars`` is a DataFrame that is unique by symbol and ts, or a `Series`, e.g. from `to_bar_series`.
Each call shuffles the bars once, so batch multiple indicators into one `add_indicators` call.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from marketbars.distributed.series import Series, Slices, with_run_start
from marketbars.functions import indicators as formulas
from marketbars.functions.indicators import Indicator
from marketbars.operators import bar_figures

Bars = DataFrame | Series

STANDARD_INDICATORS = ("moving_average", "momentum", "volatility", "rsi", "imi", "mfi")


def standard_indicators(*names: str) -> dict[str, Indicator]:
    """Return the named `STANDARD_INDICATORS` (all by default) with their default window sizes."""
    by_name = {
        "moving_average": formulas.moving_average(),
        "momentum": formulas.momentum(),
        "volatility": formulas.volatility(),
        "rsi": formulas.relative_strength(),
        "imi": formulas.intraday_momentum(),
        "mfi": formulas.money_flow(),
    }
    return {name: by_name[name] for name in names or STANDARD_INDICATORS}


def max_lookback(indicators: dict[str, Indicator]) -> int:
    """Return the maximum number of preceding bars that any of the indicators reads."""
    return max(indicator.before for indicator in indicators.values())


def add_indicators_to_slices(bars: Bars, **indicators: Indicator) -> Slices:
    """Like `add_indicators`, but return `Slices` so that further windows avoid another shuffle."""
    lookahead = max(indicator.after for indicator in indicators.values())
    slices = Series.of(bars).slices(max_lookback(indicators), lookahead)
    windows = {False: slices.window(), True: slices.window(year("ts"))}
    return slices.add(
        **{
            name: indicator.over(windows[indicator.resets_yearly])
            for name, indicator in indicators.items()
        }
    )


def add_indicators(bars: Bars, **indicators: Indicator) -> DataFrame:
    """Add one column per named indicator."""
    return add_indicators_to_slices(bars, **indicators).frame()


def indicator_table(bars: Bars, **extra: Indicator) -> DataFrame:
    """Return each bar's key, daily return, standard indicators and any ``extra`` indicators."""
    series = Series.of(bars)
    indicators_df = bar_figures.daily_return(
        add_indicators(series, **standard_indicators(), **extra)
    )
    return indicators_df.select(
        *series.by, "ts", *extra, "daily_return", *STANDARD_INDICATORS
    )


def day_change(bars: Bars, *columns: str, reverse: bool = False) -> DataFrame:
    """Add ``<column>_change`` from the previous bar; ``reverse`` makes decreases positive."""
    changes = {
        f"{name}_change": formulas.change(name, reverse=reverse) for name in columns
    }
    return add_indicators(bars, **changes)


def moving_average(bars: Bars, column: str = "close", n: int = 5) -> DataFrame:
    """Add ``moving_average``: the column's mean over the last ``n`` bars."""
    return add_indicators(bars, moving_average=formulas.moving_average(column, n))


def momentum(bars: Bars, n: int = 5, method: str = "diff") -> DataFrame:
    """Add ``momentum``: the ``n``-bar change in close (``diff``) or moving average (``sma``)."""
    return add_indicators(bars, momentum=formulas.momentum(n, method))


def rolling_volatility(bars: Bars, n: int = 4, reset_yearly: bool = False) -> DataFrame:
    """Add ``volatility``: the population standard deviation of the last ``n`` closes."""
    return add_indicators(bars, volatility=formulas.volatility(n).yearly(reset_yearly))


def relative_strength_index(bars: Bars, n: int = 14) -> DataFrame:
    """Add ``rsi`` over the last ``n`` price changes, from 0 (no gains) to 100 (no losses)."""
    return add_indicators(bars, rsi=formulas.relative_strength(n))


def intraday_momentum_index(bars: Bars, n: int = 14) -> DataFrame:
    """Add gain, loss and ``imi``: the share of gains over the current and ``n`` preceding bars."""
    return bar_figures.with_gain_loss(
        add_indicators(bars, imi=formulas.intraday_momentum(n))
    )


def money_flow_index(bars: Bars, n: int = 14) -> DataFrame:
    """Add money flow, plus ``mfi`` and ``mfi_inverted`` over the current and ``n`` prior bars."""
    mfi = formulas.money_flow(n)
    mfi_inverted = formulas.money_flow(n, inverted=True)
    return bar_figures.with_money_flow(
        add_indicators(bars, mfi=mfi, mfi_inverted=mfi_inverted)
    )


def rsi_streaks(
    bars: Bars, n: int = 14, oversold: float = 30, overbought: float = 70
) -> DataFrame:
    """One row per unbroken run of bars whose relative strength index stays beyond a threshold.

    The index is kept to six decimals, so that float noise cannot carry it over a threshold.
    """
    rsi_indicator = formulas.relative_strength(n)
    slices = Series.of(bars).slices(before=rsi_indicator.before + 1)
    rsi = col("rsi")
    slices_with_zone = slices.add(
        rsi=F.round(rsi_indicator.over(slices.window()), 6)
    ).add(zone=when(rsi > overbought, "overbought").when(rsi < oversold, "oversold"))
    extreme_rsi = when(col("zone") == "overbought", F.max(rsi)).otherwise(F.min(rsi))
    return (
        with_run_start(slices_with_zone, "zone")
        .where(col("zone").isNotNull())
        .groupBy(*slices.by, col("run_start").alias("start_ts"), "zone")
        .agg(
            F.max("ts").alias("end_ts"),
            count("*").alias("n_bars"),
            extreme_rsi.alias("extreme_rsi"),
        )
        .select(*slices.by, "start_ts", "end_ts", "zone", "n_bars", "extreme_rsi")
    )
